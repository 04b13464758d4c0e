SELECT DISTINCT pickup_id || coalesce('_' || pickup_zone, '') AS pickup_id_zone, pickup_id, pickup_zone
FROM ($airport_trips)
WHERE pickup_id IS NOT NULL
