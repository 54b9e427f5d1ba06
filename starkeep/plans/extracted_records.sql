-- The distinct source records as they come back from CSV, where empty text is null.
SELECT DISTINCT CASE WHEN COLUMNS(*)::VARCHAR <> '' THEN COLUMNS(*) END FROM (${source_records})
