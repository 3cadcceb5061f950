WITH cells AS (
    SELECT read_at::DATE AS read_on, column_name, if(isnan(raw), NULL, raw) AS x
    FROM meter_readings UNPIVOT INCLUDE NULLS (
        raw FOR column_name IN (energy_kwh, voltage, temp_c, reactive_kvarh, alarm_count))
    WHERE read_at IS NOT NULL
)
SELECT read_on, column_name, count(*) AS n_rows, count(*) - count(x) AS n_missing, avg(x) AS mean,
       stddev_samp(x) AS stddev, min(x) AS min_value, max(x) AS max_value
FROM cells GROUP BY ALL
