SELECT response_id, s.firm_id, count(reading_id) AS n_readings,
       sum(if(isnan(energy_kwh), NULL, energy_kwh)) AS total_energy_kwh,
       avg(if(isnan(voltage), NULL, voltage)) AS mean_voltage, max(read_at) AS last_read_at
FROM firm_survey AS s LEFT JOIN meter_readings AS m ON s.firm_id IS NOT DISTINCT FROM m.firm_id
GROUP BY ALL
