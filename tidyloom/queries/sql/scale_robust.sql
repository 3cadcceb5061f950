WITH cells AS (
    SELECT reading_id, firm_id, name, if(isnan(raw), NULL, raw) AS x,
           quantile_cont(if(isnan(raw), NULL, raw), [0.25, 0.5, 0.75]) OVER (PARTITION BY firm_id, name) AS q
    FROM meter_readings UNPIVOT INCLUDE NULLS (raw FOR name IN (energy_kwh, voltage))
)
SELECT * FROM (SELECT reading_id, firm_id, name, (x - q[2]) / if(q[1] = q[3], 1, q[3] - q[1]) AS x FROM cells)
PIVOT (max(x) FOR name IN ('energy_kwh', 'voltage'))
