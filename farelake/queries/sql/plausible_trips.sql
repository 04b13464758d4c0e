-- The silver trips that look like real rides.
FROM ($silver_trips)
WHERE duration_min >= 5 AND fare_amount >= 5 AND distance_km < 150
