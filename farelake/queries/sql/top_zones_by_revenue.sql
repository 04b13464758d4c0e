WITH trips AS ($gold_trips)
FROM ($top_zones_of_trips)
