WITH zones AS (
    SELECT locationid, sum(area / cosh(y / 6378137) ^ 2) / 1e6 AS area_km2
    FROM zone_shapes LEFT JOIN (FROM ($zone_areas) WHERE area >= 1) USING (shape_id)
    GROUP BY ALL
), densities AS (
    SELECT locationid, area_km2, count(pulocationid) AS trip_count, round(trip_count / area_km2, 1) AS trips_per_km2
    FROM zones LEFT JOIN ($bronze_trips) ON pulocationid = locationid
    GROUP BY locationid, area_km2
), amounts AS (
    SELECT 0 AS series, round(trips_per_km2 * 10)::BIGINT AS amount FROM densities WHERE trips_per_km2 IS NOT NULL
)
SELECT densities.*, class_no
FROM densities LEFT JOIN ($classes_of_amounts) ON amount = round(trips_per_km2 * 10)
