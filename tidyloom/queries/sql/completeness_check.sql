WITH known AS (
    SELECT count(*) AS n_rows, count(grade) AS grade,
           count(if(isnan(COLUMNS('assay_')), NULL, COLUMNS('assay_'))) FROM specimen_assays
)
SELECT column_name, n_rows, n_rows - n_known AS n_missing, n_missing / n_rows AS missing_rate
FROM known UNPIVOT (n_known FOR column_name IN (COLUMNS(* EXCLUDE (n_rows))))
WHERE n_known < n_rows
