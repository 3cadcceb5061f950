SELECT response_id, s.firm_id, s.fiscal_year, s.sector, if(isnan(revenue), NULL, revenue) AS revenue, f.district_code,
       if(isnan(assets), NULL, assets) AS assets, if(isnan(tax_paid), NULL, tax_paid) AS tax_paid, filed_on,
       district_name, province, population, if(isnan(area_km2), NULL, area_km2) AS area_km2
FROM firm_survey AS s
LEFT JOIN firm_filings AS f
    ON s.firm_id IS NOT DISTINCT FROM f.firm_id AND s.fiscal_year IS NOT DISTINCT FROM f.fiscal_year
LEFT JOIN districts AS d ON f.district_code IS NOT DISTINCT FROM d.district_code
