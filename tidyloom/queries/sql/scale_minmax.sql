SELECT specimen_id,
       (COLUMNS('assay_') - min(COLUMNS('assay_')) OVER ())
           / coalesce(nullif(max(COLUMNS('assay_')) OVER () - min(COLUMNS('assay_')) OVER (), 0), 1)
FROM (SELECT specimen_id, if(isnan(COLUMNS('assay_')), NULL, COLUMNS('assay_')) FROM specimen_assays)
