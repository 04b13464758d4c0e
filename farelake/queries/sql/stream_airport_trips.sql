WITH bronze AS ($complete_uploads), lookup AS (FROM zone_lookup), gold AS ($gold_of_bronze)
FROM ($airport_trips_of_gold)
