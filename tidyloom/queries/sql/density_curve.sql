WITH cells AS (
    SELECT column_name, v
    FROM grid_load UNPIVOT (v FOR column_name IN (load_mw, frequency_hz, spot_price, wind_mw, reserve_mw, shed_mw))
    WHERE NOT isnan(v)
), stats AS (
    SELECT column_name, min(v) AS low, max(v) AS high, stddev_samp(v) * count(*) ^ -0.2 AS h
    FROM cells GROUP BY column_name HAVING min(v) < max(v)
), points AS (
    SELECT *, low + (point_no - 1) * (high - low) / 199 AS x
    FROM (SELECT *, unnest(range(1, 201))::INT AS point_no FROM stats)
)
SELECT column_name, point_no, x, avg(exp(-pow((x - v) / h, 2) / 2) / (h * sqrt(2 * pi()))) AS density
FROM points JOIN cells USING (column_name) GROUP BY ALL
