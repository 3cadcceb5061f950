WITH filings AS (
    SELECT * REPLACE (if(isnan(assets), NULL, assets) AS assets, if(isnan(tax_paid), NULL, tax_paid) AS tax_paid)
    FROM firm_filings
), counts AS (
    SELECT count(*) AS n_rows, count(DISTINCT COLUMNS(*)) FROM filings
)
SELECT column_name, n_rows, n_distinct, 10 * n_distinct > 9 * n_rows AS is_high_cardinality
FROM counts UNPIVOT (n_distinct FOR column_name IN (COLUMNS(* EXCLUDE (n_rows))))
