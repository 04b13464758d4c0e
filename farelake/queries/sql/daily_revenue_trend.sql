WITH daily AS (
    SELECT lpep_pickup_datetime::DATE AS pickup_date, count(*) AS trip_count,
           sum(fare_amount::DECIMAL(24, 8)) AS revenue
    FROM ($bronze_trips)
    GROUP BY ALL
)
SELECT pickup_date, trip_count, round(revenue, 2)::DOUBLE AS total_revenue,
       round(sum(revenue) OVER past_week, 2)::DOUBLE AS revenue_7d,
       round(sum(revenue) OVER week_before, 2)::DOUBLE AS revenue_week_before
FROM daily
WINDOW past_week AS (ORDER BY pickup_date RANGE INTERVAL 6 DAYS PRECEDING),
       week_before AS (ORDER BY pickup_date RANGE BETWEEN INTERVAL 7 DAYS PRECEDING AND INTERVAL 7 DAYS PRECEDING)
