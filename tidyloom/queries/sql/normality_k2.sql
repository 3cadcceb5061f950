WITH cells AS (
    SELECT sector, column_name, x, x - avg(x) OVER (PARTITION BY sector, column_name) AS d
    FROM firm_survey UNPIVOT (x FOR column_name IN (
        audit_score, margin_pct, payroll, floor_area, revenue, capital, staff, subsidy, rd_spend, export_share))
    WHERE sector IS NOT NULL AND NOT isnan(x)
), moments AS (
    SELECT sector, column_name, count(*)::DOUBLE AS n,
           CASE WHEN min(x) < max(x) THEN avg(d ^ 3) / avg(d ^ 2) ^ 1.5 END AS g1,
           CASE WHEN min(x) < max(x) THEN avg(d ^ 4) / avg(d ^ 2) ^ 2 END AS b2
    FROM cells GROUP BY sector, column_name HAVING count(*) >= 20
), terms AS (
    SELECT *, g1 * sqrt((n + 1) * (n + 3) / (6 * (n - 2))) AS y,
           3 * (n * n + 27 * n - 70) * (n + 1) * (n + 3) / ((n - 2) * (n + 5) * (n + 7) * (n + 9)) AS beta,
           sqrt(2 * (beta - 1)) - 1 AS w2,
           (b2 - 3 * (n - 1) / (n + 1)) / sqrt(24 * n * (n - 2) * (n - 3) / ((n + 1) ^ 2 * (n + 3) * (n + 5))) AS u,
           6 * (n * n - 5 * n + 2) / ((n + 7) * (n + 9)) * sqrt(6 * (n + 3) * (n + 5) / (n * (n - 2) * (n - 3))) AS r,
           6 + 8 / r * (2 / r + sqrt(1 + 4 / r ^ 2)) AS a
    FROM moments
), scores AS (
    SELECT *, asinh(y * sqrt((w2 - 1) / 2)) / sqrt(ln(w2) / 2) AS z1,
           (1 - 2 / (9 * a) - cbrt((1 - 2 / a) / (1 + u * sqrt(2 / (a - 4))))) / sqrt(2 / (9 * a)) AS z2
    FROM terms
)
SELECT sector, column_name, n::BIGINT AS n, z1 ^ 2 + z2 ^ 2 AS k2, exp(-k2 / 2) AS p_value,
       coalesce(p_value > 0.05, false) AS is_normal
FROM scores
