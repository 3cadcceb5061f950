WITH known AS (
    SELECT 'firm_survey' AS table_name, count(*) AS n_rows,
           count_if(COLUMNS(*) IS NOT NULL AND (typeof(COLUMNS(*)) != 'DOUBLE' OR COLUMNS(*)::VARCHAR NOT LIKE '%nan'))
    FROM firm_survey
    UNION ALL BY NAME
    SELECT 'grid_load' AS table_name, count(*) AS n_rows,
           count_if(COLUMNS(*) IS NOT NULL AND (typeof(COLUMNS(*)) != 'DOUBLE' OR COLUMNS(*)::VARCHAR NOT LIKE '%nan'))
    FROM grid_load
    UNION ALL BY NAME
    SELECT 'meter_readings' AS table_name, count(*) AS n_rows,
           count_if(COLUMNS(*) IS NOT NULL AND (typeof(COLUMNS(*)) != 'DOUBLE' OR COLUMNS(*)::VARCHAR NOT LIKE '%nan'))
    FROM meter_readings
)
SELECT table_name, column_name, n_rows, (n_rows - n_known)::BIGINT AS n_missing, n_missing / n_rows AS missing_rate
FROM known UNPIVOT (n_known FOR column_name IN (COLUMNS(* EXCLUDE (table_name, n_rows))))
