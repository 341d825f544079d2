WITH durations AS (
    SELECT carrier, strftime(shipped_ts, '%Y%m')::INT AS month_key,
           if(delivered_ts >= shipped_ts, (epoch_us(delivered_ts) - epoch_us(shipped_ts)) / 3600e6, NULL) AS hours
    FROM silver_shipments
)
SELECT carrier, month_key, count(*) AS shipments_count, count(hours) AS delivered_count, avg(hours) AS mean_hours,
       quantile_cont(hours, 0.5) AS median_hours, quantile_cont(hours, 0.9) AS p90_hours
FROM durations
GROUP BY ALL
