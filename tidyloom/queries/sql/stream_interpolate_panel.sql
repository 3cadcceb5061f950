WITH cells AS (
    SELECT reading_id, firm_id, read_at, if(isnan(energy_kwh), NULL, energy_kwh) AS x,
           row_number() OVER (PARTITION BY firm_id ORDER BY read_at NULLS LAST, reading_id) AS i
    FROM meter_readings
), neighbours AS (
    SELECT *, lag(x IGNORE NULLS) OVER w AS a, lag(i + 0 * x IGNORE NULLS) OVER w AS p,
           lead(x IGNORE NULLS) OVER w AS b, lead(i + 0 * x IGNORE NULLS) OVER w AS q
    FROM cells WINDOW w AS (PARTITION BY firm_id ORDER BY i)
)
SELECT reading_id, firm_id, read_at, coalesce(a + (b - a) * (i - p) / (q - p), a, b) AS filled_kwh
FROM neighbours WHERE x IS NULL
