SELECT response_id, sector, firm_name, if(isnan(revenue), NULL, revenue) AS revenue FROM firm_survey
