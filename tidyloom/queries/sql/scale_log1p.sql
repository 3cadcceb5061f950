SELECT response_id,
       CASE WHEN payroll > -1 AND NOT isnan(payroll) THEN ln(1 + payroll) END AS payroll,
       CASE WHEN floor_area > -1 AND NOT isnan(floor_area) THEN ln(1 + floor_area) END AS floor_area,
       CASE WHEN revenue > -1 AND NOT isnan(revenue) THEN ln(1 + revenue) END AS revenue
FROM firm_survey
