SELECT tick_id, measured_at,
       last_value(inspected_on IGNORE NULLS) OVER (ORDER BY measured_at NULLS LAST, tick_id) AS inspected_on
FROM grid_load
