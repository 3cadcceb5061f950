SELECT response_id, firm_id, fiscal_year, nullif(COLUMNS(['firm_name', 'sector']), ''), is_exporter, founded_on,
       if(isnan(COLUMNS('audit_score|margin_pct|payroll|floor_area|revenue|capital')), NULL,
          COLUMNS('audit_score|margin_pct|payroll|floor_area|revenue|capital')), staff,
       if(isnan(COLUMNS('subsidy|rd_spend|export_share')), NULL, COLUMNS('subsidy|rd_spend|export_share')),
       nullif(remarks, '') AS remarks
FROM firm_survey
