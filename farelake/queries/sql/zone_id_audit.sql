WITH trips AS ($bronze_trips), ids AS (
    SELECT locationid FROM zone_lookup UNION SELECT locationid FROM zone_shapes
    UNION SELECT pulocationid FROM trips UNION SELECT dolocationid FROM trips
), counts AS (
    SELECT locationid,
           (SELECT count(*) FROM zone_lookup WHERE zone_lookup.locationid = ids.locationid) AS lookup_rows,
           (SELECT count(*) FROM zone_shapes WHERE zone_shapes.locationid = ids.locationid) AS shape_rows,
           (SELECT count(*) FROM trips WHERE pulocationid = ids.locationid) AS pickups,
           (SELECT count(*) FROM trips WHERE dolocationid = ids.locationid) AS dropoffs
    FROM ids
    WHERE locationid IS NOT NULL
)
SELECT *, lookup_rows = 1 AND shape_rows = 1 AS is_sound
FROM counts
