WITH ranks AS (
    SELECT date_trunc('month', lpep_pickup_datetime)::DATE AS pickup_month, pulocationid AS pickup_location_id,
           round(sum(fare_amount::DECIMAL(24, 8)), 2)::DOUBLE AS total_revenue,
           row_number() OVER (PARTITION BY pickup_month ORDER BY total_revenue DESC, pulocationid)::INT AS revenue_rank
    FROM ($bronze_trips)
    WHERE pulocationid IS NOT NULL
    GROUP BY pickup_month, pulocationid
)
SELECT now.pickup_month, now.revenue_rank, now.pickup_location_id, now.total_revenue,
       earlier.revenue_rank AS previous_rank
FROM ranks AS now
LEFT JOIN ranks AS earlier
    ON earlier.pickup_location_id = now.pickup_location_id
   AND earlier.pickup_month = now.pickup_month - INTERVAL 1 MONTH
WHERE now.revenue_rank <= 10
