WITH profiles AS (
    SELECT {
        'null_count': count(*) - count(COLUMNS(*)),
        'distinct_count': count(DISTINCT COLUMNS(*)),
        'kind': typeof(any_value(COLUMNS(*))),
        'blanks': count(CASE WHEN trim(COLUMNS(*)::VARCHAR, ' ') = '' THEN 1 END),
        'longest': max(length(COLUMNS(*)::VARCHAR)),
        'numbers': list(DISTINCT try_cast(COLUMNS(*)::VARCHAR AS DOUBLE))
    }
    FROM churn_staging
)
SELECT
    column_name, p.null_count, p.distinct_count,
    CASE WHEN p.kind = 'VARCHAR' THEN p.blanks END AS blank_count,
    CASE WHEN p.kind = 'VARCHAR' THEN p.longest END AS max_length,
    CASE WHEN p.kind <> 'VARCHAR' THEN list_min([x FOR x IN p.numbers IF isfinite(x)]) END
        AS min_value,
    CASE WHEN p.kind <> 'VARCHAR' THEN list_max([x FOR x IN p.numbers IF isfinite(x)]) END
        AS max_value
FROM profiles UNPIVOT (p FOR column_name IN (COLUMNS(*)))
