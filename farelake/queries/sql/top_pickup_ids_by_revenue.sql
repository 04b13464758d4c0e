SELECT row_number() OVER (
           ORDER BY round(fsum(fare_amount), 2) DESC, pickup_location_id NULLS LAST
       )::INT AS revenue_rank,
       pickup_location_id, fsum(fare_amount) AS total_revenue
FROM ($gold_trips)
GROUP BY pickup_location_id
QUALIFY revenue_rank <= 10
