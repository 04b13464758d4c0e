-- The ten listed zones with the most revenue in a relation named trips.
SELECT row_number() OVER (
           ORDER BY round(fsum(fare_amount), 2) DESC, locationid NULLS LAST, zone NULLS LAST
       )::INT AS revenue_rank,
       locationid, zone, fsum(fare_amount) AS total_revenue
FROM trips LEFT JOIN zone_lookup ON locationid = pickup_location_id
GROUP BY locationid, zone
QUALIFY revenue_rank <= 10
