WITH cells AS (
    SELECT tick_id, column_name, measured_at, cell_value, coalesce(measured_at < '2024-02-01', false) AS is_history
    FROM grid_load UNPIVOT (cell_value FOR column_name IN (load_mw, frequency_hz, spot_price, wind_mw))
    WHERE NOT isnan(cell_value)
), quartiles AS (
    SELECT column_name, quantile_cont(cell_value, 0.25) AS q1, quantile_cont(cell_value, 0.75) AS q3
    FROM cells WHERE is_history GROUP BY column_name
)
SELECT tick_id, column_name, measured_at, cell_value,
       q1 - 1.5 * (q3 - q1) AS lower_bound, q3 + 1.5 * (q3 - q1) AS upper_bound
FROM cells JOIN quartiles USING (column_name)
WHERE NOT is_history AND greatest(lower_bound - cell_value, cell_value - upper_bound) > 1e-9 * (q3 - q1)
