SELECT column_name, count(*) AS n_rows, count_if(x IS DISTINCT FROM 0)::BIGINT AS n_nonzero,
       100 * n_nonzero < n_rows AS is_sparse
FROM grid_load UNPIVOT INCLUDE NULLS (
    x FOR column_name IN (load_mw, frequency_hz, spot_price, wind_mw, reserve_mw, shed_mw))
GROUP BY column_name
