WITH measures AS (
    SELECT 'firm_survey' AS table_name, audit_score, margin_pct, payroll, floor_area, revenue, capital,
           staff::DOUBLE AS staff, subsidy, rd_spend, export_share
    FROM firm_survey
    UNION ALL BY NAME
    SELECT 'meter_readings' AS table_name, energy_kwh, voltage, temp_c, reactive_kvarh,
           alarm_count::DOUBLE AS alarm_count
    FROM meter_readings
), cells AS (
    SELECT * FROM measures UNPIVOT (x FOR column_name IN (COLUMNS(* EXCLUDE (table_name)))) WHERE NOT isnan(x)
), centered AS (
    SELECT *, avg(x) OVER w AS center, median(x) OVER w AS middle FROM cells WINDOW w AS (PARTITION BY column_name)
), spread AS (
    SELECT *, avg(abs(x - center)) OVER (PARTITION BY column_name) AS distance FROM centered
)
SELECT table_name, column_name, count(*) AS n, avg(x) AS mean, min(x) AS min_value,
       quantile_cont(x, 0.25) AS q1, median(x) AS median, quantile_cont(x, 0.75) AS q3, max(x) AS max_value,
       stddev_samp(x) AS stddev, CASE WHEN min(x) < max(x) THEN skewness(x) WHEN n > 2 THEN 0 END AS skewness,
       max(distance) AS mean_abs_dev, count_if(abs(x - middle) > 6 * distance)::BIGINT AS n_extreme
FROM spread GROUP BY table_name, column_name
