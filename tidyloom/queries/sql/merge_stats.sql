WITH filed AS (
    SELECT f.* FROM meter_readings AS m LEFT JOIN firm_filings AS f ON m.firm_id IS NOT DISTINCT FROM f.firm_id
), known AS (
    SELECT 1 AS step, 'firm_filings' AS table_name, (SELECT count(*) FROM meter_readings) AS rows_before,
           count(*) AS rows_after, count(COLUMNS(['fiscal_year', 'district_code', 'sector', 'filed_on'])),
           count(if(isnan(COLUMNS('assets|tax_paid')), NULL, COLUMNS('assets|tax_paid')))
    FROM filed
    UNION ALL BY NAME
    SELECT 2 AS step, 'districts' AS table_name, (SELECT count(*) FROM filed) AS rows_before,
           count(*) AS rows_after, count(COLUMNS(['district_name', 'province', 'population'])),
           count(if(isnan(area_km2), NULL, area_km2)) AS area_km2
    FROM filed LEFT JOIN districts AS d ON filed.district_code IS NOT DISTINCT FROM d.district_code
)
SELECT step, table_name, column_name, rows_before, rows_after, rows_after - n_known AS n_missing
FROM known UNPIVOT (n_known FOR column_name IN (COLUMNS(* EXCLUDE (step, table_name, rows_before, rows_after))))
