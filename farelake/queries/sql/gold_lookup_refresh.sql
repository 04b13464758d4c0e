WITH bronze AS ($bronze_trips), lookup AS ($land_lookup_csv)
FROM ($gold_of_bronze)
