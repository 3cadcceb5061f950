SELECT reading_id, m.firm_id, read_at, if(isnan(energy_kwh), NULL, energy_kwh) AS energy_kwh, response_id, sector, staff
FROM meter_readings AS m LEFT JOIN firm_survey AS s ON m.firm_id IS NOT DISTINCT FROM s.firm_id
