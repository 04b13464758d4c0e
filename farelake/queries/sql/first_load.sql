FROM ($gold_trips)
