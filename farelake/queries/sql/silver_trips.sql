WITH bronze AS ($bronze_trips)
FROM ($silver_of_bronze)
