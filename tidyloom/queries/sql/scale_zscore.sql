WITH cells AS (
    SELECT reading_id, firm_id, name, if(isnan(raw), NULL, raw) AS x
    FROM meter_readings UNPIVOT INCLUDE NULLS (raw FOR name IN (voltage, temp_c))
), scaled AS (
    SELECT reading_id, firm_id, name,
           if(min(x) OVER w = max(x) OVER w, x - x, (x - avg(x) OVER w) / stddev_pop(x) OVER w) AS x
    FROM cells WINDOW w AS (PARTITION BY firm_id, name)
)
SELECT * FROM scaled PIVOT (max(x) FOR name IN ('voltage', 'temp_c'))
