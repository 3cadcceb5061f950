WITH cells AS (
    SELECT reading_id, firm_id, read_at, name, if(isnan(raw), NULL, raw) AS x,
           row_number() OVER (PARTITION BY firm_id, name ORDER BY read_at NULLS LAST, reading_id) AS i
    FROM meter_readings UNPIVOT INCLUDE NULLS (raw FOR name IN (energy_kwh, voltage, temp_c))
), neighbours AS (
    SELECT *, lag(x IGNORE NULLS) OVER w AS a, lag(i + 0 * x IGNORE NULLS) OVER w AS p,
           lead(x IGNORE NULLS) OVER w AS b, lead(i + 0 * x IGNORE NULLS) OVER w AS q
    FROM cells WINDOW w AS (PARTITION BY firm_id, name ORDER BY i)
), filled AS (
    SELECT reading_id, firm_id, read_at, name, coalesce(x, a + (b - a) * (i - p) / (q - p), a, b) AS x FROM neighbours
)
SELECT * FROM filled PIVOT (max(x) FOR name IN ('energy_kwh', 'voltage', 'temp_c'))
