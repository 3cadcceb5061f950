SELECT reading_id, firm_id,
       coalesce(voltage, avg(voltage) OVER firm) AS voltage, coalesce(temp_c, avg(temp_c) OVER firm) AS temp_c
FROM (SELECT reading_id, firm_id,
             if(isnan(COLUMNS('voltage|temp_c')), NULL, COLUMNS('voltage|temp_c')) FROM meter_readings)
WINDOW firm AS (PARTITION BY firm_id)
