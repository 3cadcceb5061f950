WITH cells AS (
    SELECT column_name, x
    FROM meter_readings UNPIVOT (x FOR column_name IN (energy_kwh, voltage, temp_c, reactive_kvarh, alarm_count))
    WHERE NOT isnan(x)
), stats AS (
    SELECT column_name, count(*) AS n, min(x) AS low, max(x) - min(x) AS span,
           quantile_cont(x, 0.75) - quantile_cont(x, 0.25) AS iqr
    FROM cells GROUP BY column_name
), layout AS (
    SELECT column_name,
           if(span = 0, 1, ceil(greatest(log2(n) + 1, span * cbrt(n) / (2 * nullif(iqr, 0)))))::BIGINT AS n_bins,
           if(span = 0, low - 0.5, low) AS origin, if(span = 0, 1, span / n_bins) AS width
    FROM stats
), binned AS (
    SELECT *, least(floor((x - origin) / width + 1e-9) + 1, n_bins)::BIGINT AS bin_no
    FROM cells JOIN layout USING (column_name)
)
SELECT column_name, bin_no, n_bins, origin + (bin_no - 1) * width AS bin_low, origin + bin_no * width AS bin_high,
       count(*) AS n_values
FROM binned GROUP BY ALL
