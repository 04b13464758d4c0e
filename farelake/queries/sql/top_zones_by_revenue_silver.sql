WITH trips AS ($silver_trips)
FROM ($top_zones_of_trips)
