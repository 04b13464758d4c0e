WITH bronze AS ($bronze_trips), lookup AS (FROM zone_lookup)
FROM ($gold_of_bronze)
