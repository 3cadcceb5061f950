WITH cells AS (
    SELECT tick_id, measured_at, name, if(isnan(raw), NULL, raw) AS x,
           row_number() OVER (PARTITION BY name ORDER BY measured_at NULLS LAST, tick_id) AS i
    FROM grid_load UNPIVOT INCLUDE NULLS (raw FOR name IN (load_mw, spot_price, wind_mw))
), neighbours AS (
    SELECT *, lag(x IGNORE NULLS) OVER w AS a, lag(i + 0 * x IGNORE NULLS) OVER w AS p,
           lead(x IGNORE NULLS) OVER w AS b, lead(i + 0 * x IGNORE NULLS) OVER w AS q
    FROM cells WINDOW w AS (PARTITION BY name ORDER BY i)
), filled AS (
    SELECT tick_id, measured_at, name, coalesce(x, a + (b - a) * (i - p) / (q - p), a, b) AS x FROM neighbours
)
SELECT * FROM filled PIVOT (max(x) FOR name IN ('load_mw', 'spot_price', 'wind_mw'))
