-- The rows of `lines` with their verdict and their fields by name, for the columns listed in `declared`.
WITH split AS (
    SELECT *,
        CASE WHEN regexp_full_match(line, '("([^"]|"")*"|[^",]*)(,("([^"]|"")*"|[^",]*))*') THEN [
            if(field LIKE '"%', replace(field[2:-2], '""', '"'), field)
            FOR field IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",]*),', 1)
        ] END AS fields
    FROM lines
), bound AS (
    SELECT split.*, header, NOT coalesce(list_has_all(header, (SELECT names FROM declared)), false) AS refused
    FROM split LEFT JOIN (SELECT file_name, fields AS header FROM split WHERE line_no = 1) USING (file_name)
)
SELECT file_name, line_no, refused,
    line_no != 1 AND line != '' AS is_data,
    is_data AND NOT refused AND coalesce(len(fields) <= len(header), false) AS loaded,
    len(fields) < len(header) AS is_short,
    map(names, [
        -- Texts that exporting tools write for a missing value.
        if(field IN (
            '', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN',
            '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'
        ), NULL, field)
        FOR field IN [fields[list_position(header, name)] FOR name IN names]
    ]) AS record,
    record[counter] AS counter_text,
    CASE WHEN regexp_full_match(counter_text, ' *[+-]?[0-9]+ *') THEN try_cast(counter_text AS BIGINT) END AS number
FROM bound, declared
