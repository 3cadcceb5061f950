SELECT reading_id, firm_id, voltage, avg(voltage) OVER firm AS firm_mean, stddev_samp(voltage) OVER firm AS firm_stddev
FROM meter_readings WHERE NOT isnan(voltage)
WINDOW firm AS (PARTITION BY firm_id)
QUALIFY min(voltage) OVER firm < max(voltage) OVER firm AND abs(voltage - firm_mean) > (3 + 1e-9) * firm_stddev
