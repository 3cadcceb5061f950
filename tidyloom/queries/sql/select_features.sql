WITH cells AS (
    SELECT grade, column_name, x, avg(x) OVER (PARTITION BY column_name) AS overall, avg(x) OVER peers AS own,
           min(x) OVER peers < max(x) OVER peers AS varies
    FROM specimen_assays UNPIVOT (x FOR column_name IN (COLUMNS('assay_')))
    WHERE grade IS NOT NULL AND NOT isnan(x)
    WINDOW peers AS (PARTITION BY column_name, grade)
), ratios AS (
    SELECT column_name, count(*) AS n, count(DISTINCT grade) AS k,
           CASE WHEN k > 1 AND bool_or(varies)
                THEN sum((own - overall) ^ 2) / (k - 1) / (sum((x - own) ^ 2) / (n - k)) END AS f_value
    FROM cells GROUP BY column_name
)
SELECT column_name, n, f_value,
       f_value IS NOT NULL AND row_number() OVER (ORDER BY f_value DESC NULLS LAST, column_name) <= 5 AS is_selected
FROM ratios
