WITH cells AS (
    SELECT reading_id, column_name, cell_value,
           quantile_cont(cell_value, 0.25) OVER w AS q1, quantile_cont(cell_value, 0.75) OVER w AS q3
    FROM meter_readings UNPIVOT (
        cell_value FOR column_name IN (energy_kwh, voltage, temp_c, reactive_kvarh, alarm_count))
    WHERE NOT isnan(cell_value)
    WINDOW w AS (PARTITION BY column_name)
)
SELECT reading_id, column_name, cell_value, q1 - 1.5 * (q3 - q1) AS lower_bound, q3 + 1.5 * (q3 - q1) AS upper_bound
FROM cells WHERE greatest(lower_bound - cell_value, cell_value - upper_bound) > 1e-9 * (q3 - q1)
