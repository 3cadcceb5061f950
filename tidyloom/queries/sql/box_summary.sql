WITH cells AS (
    SELECT sector, column_name, x, quantile_cont(x, 0.25) OVER w AS q1, quantile_cont(x, 0.75) OVER w AS q3
    FROM firm_survey UNPIVOT (x FOR column_name IN (
        audit_score, margin_pct, payroll, floor_area, revenue, capital, staff, subsidy, rd_spend, export_share))
    WHERE sector IS NOT NULL AND NOT isnan(x)
    WINDOW w AS (PARTITION BY sector, column_name)
), judged AS (
    SELECT *, greatest(q1 - x, x - q3) > (1.5 + 1e-9) * (q3 - q1) AS is_flier FROM cells
)
SELECT sector, column_name, count(*) AS n, min(x) FILTER (NOT is_flier) AS whisker_low, q1, median(x) AS median, q3,
       max(x) FILTER (NOT is_flier) AS whisker_high, count_if(is_flier)::BIGINT AS n_fliers
FROM judged GROUP BY ALL
