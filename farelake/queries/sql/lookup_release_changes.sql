WITH trips AS ($bronze_trips),
earlier AS (SELECT locationid, zone FROM zone_lookup),
later AS (SELECT locationid, zone FROM ($land_lookup_csv)),
changed AS (SELECT DISTINCT locationid AS id FROM ((FROM earlier EXCEPT ALL FROM later) UNION (FROM later EXCEPT ALL FROM earlier))),
removed AS (SELECT locationid AS id, list(zone ORDER BY zone NULLS FIRST) AS names FROM (FROM earlier EXCEPT FROM later) GROUP BY 1),
added AS (SELECT locationid AS id, list(zone ORDER BY zone NULLS FIRST) AS names FROM (FROM later EXCEPT FROM earlier) GROUP BY 1),
counted AS (
    SELECT id,
           (SELECT count(*) FROM earlier WHERE locationid = id) AS rows_before,
           (SELECT count(*) FROM later WHERE locationid = id) AS rows_after
    FROM changed
)
SELECT id AS locationid,
       CASE WHEN rows_before = 0 THEN 'added'
            WHEN rows_after = 0 THEN 'withdrawn'
            WHEN coalesce(removed.names, added.names) IS NOT NULL THEN 'renamed'
            ELSE 'recounted' END AS change,
       to_json(coalesce(removed.names, []))::VARCHAR AS removed_zones,
       to_json(coalesce(added.names, []))::VARCHAR AS added_zones,
       rows_before, rows_after,
       (SELECT count(*) FROM trips WHERE pulocationid = id) AS pickups,
       (SELECT count(*) FROM trips WHERE dolocationid = id) AS dropoffs
FROM counted LEFT JOIN removed USING (id) LEFT JOIN added USING (id)
