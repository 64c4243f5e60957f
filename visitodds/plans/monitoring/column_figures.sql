-- One row per column of `profiled`.
SELECT column_name, unnest(figures)
FROM (
    SELECT {
        'n': count(*),
        'nulls': count(*) - count(COLUMNS(*)),
        'placeholders': count(CASE WHEN COLUMNS(*)::VARCHAR IN ('(none)', '(not set)') THEN 1 END),
        'distinct_values': count(DISTINCT COLUMNS(*)),
        'max_length': max(CASE WHEN typeof(COLUMNS(*)) = 'VARCHAR' THEN length(COLUMNS(*)::VARCHAR) END)::INT
    }
    FROM profiled
)
UNPIVOT (figures FOR column_name IN (COLUMNS(*)))
