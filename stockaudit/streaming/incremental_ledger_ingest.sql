-- Once every line has arrived: the clean lines of both extracts.
-- include: ingest_clean_ledgers
