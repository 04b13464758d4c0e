WITH points AS ($zone_centroids)
SELECT 'airport_by_name' AS marker_set, * FROM points
WHERE zone IN ('Newark Airport', 'JFK Airport', 'LaGuardia Airport')
UNION ALL SELECT 'airport_by_id', * FROM points WHERE locationid IN (1, 132, 138)
UNION ALL SELECT 'not_airport', * FROM points WHERE locationid NOT IN (1, 132, 138)
UNION ALL SELECT 'listed', * FROM points WHERE locationid IN (74, 75, 166, 82, 95, 43, 41, 65, 244, 97)
