FROM ($silver_trips)
WHERE distance_km > 150
