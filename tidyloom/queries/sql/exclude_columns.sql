WITH cells AS (
    SELECT specimen_id, grade, name, raw, if(isnan(raw), NULL, raw) AS x
    FROM specimen_assays UNPIVOT INCLUDE NULLS (raw FOR name IN (COLUMNS('assay_')))
), scaled AS (
    SELECT specimen_id, grade, name,
           if(name IN ('assay_01', 'assay_05'), raw,
              (x - min(x) OVER w) / coalesce(nullif(max(x) OVER w - min(x) OVER w, 0), 1)) AS x
    FROM cells WINDOW w AS (PARTITION BY name)
)
SELECT * FROM scaled PIVOT (max(x) FOR name IN (
    'assay_01', 'assay_02', 'assay_03', 'assay_04', 'assay_05', 'assay_06',
    'assay_07', 'assay_08', 'assay_09', 'assay_10', 'assay_11', 'assay_12'))
