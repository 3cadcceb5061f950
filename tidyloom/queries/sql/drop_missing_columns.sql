WITH rates AS (
    SELECT avg((COLUMNS(*) IS NULL OR typeof(COLUMNS(*)) = 'DOUBLE' AND COLUMNS(*)::VARCHAR LIKE '%nan')::INT)
    FROM firm_survey
), places AS (
    SELECT column_name, (row_number() OVER ())::INT AS column_no FROM (DESCRIBE firm_survey)
)
SELECT column_name, column_no, missing_rate,
       CASE WHEN column_no IN (1, 2) OR column_name = 'remarks' THEN 'excluded'
            WHEN missing_rate > 0.3 THEN 'drop' WHEN missing_rate > 0 THEN 'fill' ELSE 'complete' END AS decision
FROM (FROM rates UNPIVOT (missing_rate FOR column_name IN (COLUMNS(*)))) JOIN places USING (column_name)
