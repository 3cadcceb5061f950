WITH files AS (
    SELECT file_id, list_filter(regexp_split_to_array(try(decode(file_bytes)), '\r?\n'), lambda x: x != '') AS lines
    FROM inbox_files WHERE lower(ltrim(file_name, '.')) LIKE '%.data'
), fields AS (
    SELECT file_id, generate_subscripts(lines, 1) AS line_no, string_split(unnest(lines), ',') AS f FROM files
)
SELECT file_id, line_no, try_cast(f[1] AS DOUBLE) AS sepal_length, try_cast(f[2] AS DOUBLE) AS sepal_width,
       try_cast(f[3] AS DOUBLE) AS petal_length, try_cast(f[4] AS DOUBLE) AS petal_width,
       CASE WHEN f[5] NOT IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan') THEN f[5] END AS class
FROM fields WHERE len(f) <= 5
