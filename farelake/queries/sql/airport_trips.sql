WITH gold AS ($gold_trips)
FROM ($airport_trips_of_gold)
