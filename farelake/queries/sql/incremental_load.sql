WITH bronze AS ($merge_bronze_trips), lookup AS (FROM zone_lookup)
FROM ($gold_of_bronze)
