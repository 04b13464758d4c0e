WITH RECURSIVE neighbours AS MATERIALIZED ($zone_neighbours),
rings AS (
    SELECT DISTINCT locationid AS origin, 0 AS steps, [locationid] AS newest, [locationid] AS seen FROM neighbours
    UNION ALL
    SELECT origin, steps + 1, list(DISTINCT neighbour_id), seen || list(DISTINCT neighbour_id)
    FROM (SELECT origin, steps, seen, unnest(newest) AS locationid FROM rings) JOIN neighbours USING (locationid)
    WHERE NOT list_contains(seen, neighbour_id)
    GROUP BY origin, steps, seen
)
SELECT pulocationid AS pickup_id, if(pulocationid = dolocationid, 0, steps) AS zones_away,
       count(*) AS trip_count, round(fsum(fare_amount), 2) AS total_revenue,
       100 * trip_count / sum(trip_count) OVER (PARTITION BY pickup_id) AS share_pct
FROM ($bronze_trips)
LEFT JOIN (SELECT origin, unnest(newest) AS reached, steps FROM rings) ON origin = pulocationid AND reached = dolocationid
GROUP BY 1, 2
