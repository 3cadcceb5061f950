SELECT reading_id, firm_id, read_at,
       if(isnan(COLUMNS('energy_kwh|voltage|temp_c|reactive_kvarh')), NULL,
          COLUMNS('energy_kwh|voltage|temp_c|reactive_kvarh')),
       alarm_count, tariff, calibrated_on
FROM meter_readings ORDER BY reading_id LIMIT 5
