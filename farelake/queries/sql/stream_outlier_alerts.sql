WITH trips AS (
    SELECT upload_no, vendorid, pickup_datetime, dropoff_datetime, pickup_location_id, dropoff_location_id,
           duration_min, distance_km, price_per_km
    FROM ($measured_uploads)
)
SELECT 'distance' AS alert, * FROM trips WHERE distance_km > 150
UNION ALL
SELECT 'price', * FROM trips WHERE price_per_km > 50 AND distance_km > 1 AND duration_min > 5
