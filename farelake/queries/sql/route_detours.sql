WITH centres AS (
    FROM ($zone_centroids)
    WHERE x IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY locationid ORDER BY shape_id) = 1
)
SELECT a.locationid AS pickup_id, b.locationid AS dropoff_id,
       count(*) AS trip_count, favg(distance_km) AS avg_distance_km,
       sqrt((a.x - b.x) ^ 2 + (a.y - b.y) ^ 2) / 1000 / cosh((a.y + b.y) / 2 / 6378137) AS straight_km,
       avg_distance_km / nullif(straight_km, 0) AS detour_ratio
FROM ($plausible_trips)
JOIN centres AS a ON a.locationid = pickup_location_id
JOIN centres AS b ON b.locationid = dropoff_location_id
WHERE pickup_location_id <> dropoff_location_id
GROUP BY a.locationid, a.x, a.y, b.locationid, b.x, b.y
