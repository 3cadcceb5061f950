WITH cells AS (
    SELECT specimen_id, name, if(isnan(x), NULL, x) AS x
    FROM specimen_assays UNPIVOT INCLUDE NULLS (x FOR name IN (COLUMNS('assay_')))
)
SELECT a.name AS column_a, b.name AS column_b, count(a.x + b.x) AS n_pairs,
       if(isnan(corr(a.x, b.x)), NULL, corr(a.x, b.x)) AS correlation
FROM cells AS a JOIN cells AS b USING (specimen_id) GROUP BY ALL
