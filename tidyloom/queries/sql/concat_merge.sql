SELECT 'firm_survey' AS source_table, response_id, firm_id, fiscal_year, firm_name, sector, is_exporter, founded_on,
       if(isnan(COLUMNS('audit_score|margin_pct|payroll|floor_area|revenue|capital')), NULL,
          COLUMNS('audit_score|margin_pct|payroll|floor_area|revenue|capital')), staff,
       if(isnan(COLUMNS('subsidy|rd_spend|export_share')), NULL, COLUMNS('subsidy|rd_spend|export_share')), remarks
FROM firm_survey
UNION ALL BY NAME
SELECT 'firm_filings' AS source_table,
       * REPLACE (if(isnan(assets), NULL, assets) AS assets, if(isnan(tax_paid), NULL, tax_paid) AS tax_paid)
FROM firm_filings
