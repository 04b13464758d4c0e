FROM ($silver_trips)
WHERE price_per_km > 50 AND distance_km > 1 AND duration_min > 5
