WITH boroughs AS (SELECT locationid, min(borough) AS borough FROM zone_lookup GROUP BY ALL)
SELECT origin.borough AS pickup_borough, destination.borough AS dropoff_borough, count(*) AS trip_count,
       round(sum(fare_amount::DECIMAL(24, 8)), 2)::DOUBLE AS total_revenue,
       100 * count(*) / sum(count(*)) OVER (PARTITION BY origin.borough) AS share_pct
FROM ($bronze_trips)
LEFT JOIN boroughs AS origin ON origin.locationid = pulocationid
LEFT JOIN boroughs AS destination ON destination.locationid = dolocationid
GROUP BY origin.borough, destination.borough
