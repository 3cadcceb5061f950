WITH typed AS (
    SELECT 'firm_survey' AS table_name, {'kind': typeof(COLUMNS(*)), 'text': COLUMNS(*)::VARCHAR} FROM firm_survey
    UNION ALL BY NAME
    SELECT 'meter_readings' AS table_name, {'kind': typeof(COLUMNS(*)), 'text': COLUMNS(*)::VARCHAR} FROM meter_readings
), cells AS (
    SELECT table_name, column_name,
           coalesce(cell.kind != 'VARCHAR' AND cell.text IN ('0', '0.0', '-0.0', 'false'), false) AS is_zero,
           CASE WHEN is_zero THEN '0' WHEN cell.kind != 'DOUBLE' OR cell.text NOT LIKE '%nan' THEN cell.text END AS x
    FROM typed UNPIVOT (cell FOR column_name IN (COLUMNS(* EXCLUDE (table_name))))
)
SELECT table_name, column_name, count(DISTINCT x) AS n_distinct, count_if(NOT is_zero)::BIGINT AS n_nonzero,
       10 * n_distinct > 9 * count(*) AS is_high_cardinality, 100 * n_nonzero < count(*) AS is_sparse
FROM cells GROUP BY table_name, column_name
