SELECT DISTINCT airport_id, shape_id, locationid, zone, x, y
FROM ($top_pickups_per_airport) JOIN ($zone_centroids) ON locationid = pickup_id
