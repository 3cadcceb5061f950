SELECT tick_id, measured_at,
       if(isnan(COLUMNS('load_mw|frequency_hz|spot_price|wind_mw|reserve_mw|shed_mw')), NULL,
          COLUMNS('load_mw|frequency_hz|spot_price|wind_mw|reserve_mw|shed_mw')),
       grid_state, inspected_on
FROM grid_load
