SELECT min(reading_id) AS reading_id, firm_id, read_at, energy_kwh, count(*) AS n_copies
FROM (SELECT reading_id, firm_id, read_at, alarm_count, tariff, calibrated_on,
             if(isnan(COLUMNS('energy_kwh|voltage|temp_c|reactive_kvarh')), NULL,
                COLUMNS('energy_kwh|voltage|temp_c|reactive_kvarh'))
      FROM meter_readings)
GROUP BY firm_id, read_at, energy_kwh, voltage, temp_c, reactive_kvarh, alarm_count, tariff, calibrated_on
