WITH pairs AS (
    SELECT s.firm_id, s.fiscal_year, f.district_code, s.sector AS kept, f.sector AS passed_over
    FROM firm_survey s
    LEFT JOIN firm_filings f
        ON s.firm_id IS NOT DISTINCT FROM f.firm_id AND s.fiscal_year IS NOT DISTINCT FROM f.fiscal_year
),
evidence (table_name, firm_id, fiscal_year, district_code, is_left, is_right, is_conflict, is_unused) AS (
    SELECT 'firm_filings', firm_id, fiscal_year, NULL::VARCHAR, true, false, false, false FROM firm_survey
    UNION ALL SELECT 'firm_filings', firm_id, fiscal_year, NULL, false, true, false, false FROM firm_filings
    UNION ALL SELECT 'firm_filings', firm_id, fiscal_year, NULL, false, false,
        coalesce(kept <> passed_over, false), kept IS NULL AND passed_over IS NOT NULL FROM pairs
    UNION ALL SELECT 'districts', NULL, NULL, district_code, true, false, false, false FROM pairs
    UNION ALL SELECT 'districts', NULL, NULL, district_code, false, true, false, false FROM districts
)
SELECT
    table_name, firm_id, fiscal_year, district_code,
    CASE WHEN NOT bool_or(is_right) THEN 'left_only' WHEN NOT bool_or(is_left) THEN 'right_only' ELSE 'matched' END
        AS status,
    count_if(is_left)::BIGINT AS n_left,
    count_if(is_right)::BIGINT AS n_right,
    count_if(is_conflict)::BIGINT AS n_conflicts,
    count_if(is_unused)::BIGINT AS n_unused
FROM evidence
GROUP BY table_name, firm_id, fiscal_year, district_code
