WITH fares AS (
    SELECT *, round(fare_amount::VARCHAR::DECIMAL(38, 20) * 100)::DOUBLE AS cents FROM ($bronze_trips)
), routes AS (
    SELECT pulocationid, dolocationid, count(*) AS route_trips,
           quantile_cont(cents, 0.25) AS q1, quantile_cont(cents, 0.75) AS q3
    FROM fares
    GROUP BY ALL
)
SELECT lpep_pickup_datetime, lpep_dropoff_datetime, pulocationid, dolocationid, fare_amount,
       route_trips, q1 / 100 AS fare_q1, q3 / 100 AS fare_q3
FROM fares JOIN routes USING (pulocationid, dolocationid)
WHERE route_trips >= 20 AND cents > q3 + 3 * (q3 - q1)
