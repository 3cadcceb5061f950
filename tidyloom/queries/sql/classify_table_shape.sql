WITH counts (table_name, n_ids, n_times) AS (
    SELECT 'firm_survey', count(DISTINCT firm_id), NULL::BIGINT FROM firm_survey
    UNION ALL SELECT 'firm_filings', count(DISTINCT firm_id), count(DISTINCT fiscal_year) FROM firm_filings
    UNION ALL SELECT 'meter_readings', count(DISTINCT firm_id), count(DISTINCT read_at) FROM meter_readings
    UNION ALL SELECT 'grid_load', NULL, count(DISTINCT measured_at) FROM grid_load
    UNION ALL SELECT 'specimen_assays', NULL, NULL
)
SELECT *, CASE WHEN n_ids IS NULL AND n_times IS NULL THEN 'undecided'
               WHEN n_ids > 1 AND n_times > 1 THEN 'panel'
               WHEN n_times > 1 AND (n_ids IS NULL OR n_ids = 1) THEN 'time_series'
               ELSE 'cross_sectional' END AS shape
FROM counts
