WITH texts AS (
    SELECT COLUMNS(['measured_at', 'grid_state', 'inspected_on'])::VARCHAR,
           (if(isnan(COLUMNS('frequency_hz|spot_price|wind_mw|reserve_mw|shed_mw')), NULL,
              COLUMNS('frequency_hz|spot_price|wind_mw|reserve_mw|shed_mw')) + 0)::VARCHAR
    FROM grid_load
)
SELECT column_name,
       CASE WHEN 10 * count(DISTINCT x) > 9 * count(*) THEN 'high_cardinality'
            WHEN 100 * count_if(x IS DISTINCT FROM '0.0') < count(*) THEN 'sparse' END AS reason
FROM texts UNPIVOT INCLUDE NULLS (x FOR column_name IN (COLUMNS(*)))
GROUP BY column_name HAVING reason IS NOT NULL
