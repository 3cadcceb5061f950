WITH commonest AS (
    SELECT firm_id, tariff FROM meter_readings WHERE tariff IS NOT NULL GROUP BY firm_id, tariff
    QUALIFY row_number() OVER (PARTITION BY firm_id ORDER BY count(*) DESC, tariff) = 1
)
SELECT reading_id, m.firm_id, coalesce(m.tariff, c.tariff) AS tariff
FROM meter_readings AS m LEFT JOIN commonest AS c ON m.firm_id IS NOT DISTINCT FROM c.firm_id
