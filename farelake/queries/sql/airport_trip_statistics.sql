SELECT metric, count(amount) AS value_count, favg(amount) AS mean_value, stddev_samp(amount) AS std_dev,
       min(amount) AS min_value,
       quantile_cont(amount, 0.25) AS p25, quantile_cont(amount, 0.5) AS p50,
       quantile_cont(amount, 0.75) AS p75, quantile_cont(amount, 0.99) AS p99,
       max(amount) AS max_value
FROM (SELECT unnest(['distance_km', 'price_per_km']) AS metric)
LEFT JOIN (
    SELECT unnest(['distance_km', 'price_per_km']) AS metric, unnest([distance_km, price_per_km]) AS amount
    FROM ($airport_trips)
) USING (metric)
GROUP BY metric
