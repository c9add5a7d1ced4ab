"""Lazy DataFrame operators: cleaning, profiling, audit reports, dashboard
slices, anomaly scoring, approximate summaries and ranking helpers."""
