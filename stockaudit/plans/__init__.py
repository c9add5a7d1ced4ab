"""Jobs and table-level entry points.

Each function here takes a session and a folder of Parquet tables, loads
the tables it needs and applies the operators. The stage jobs
(:func:`stockaudit.plans.ingest.run_ingest`,
:func:`stockaudit.plans.audit.run_audit_reports`,
:func:`stockaudit.plans.dashboard.compute_panels`) are the library's
end-to-end entry points.
"""
