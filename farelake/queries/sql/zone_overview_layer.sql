SELECT *, locationid IN (1, 132, 138) AS is_airport,
       coalesce(locationid IN (SELECT locationid FROM ($top_zones_by_revenue)), false) AS is_top_revenue
FROM ($zone_centroids)
