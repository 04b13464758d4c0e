WITH lines AS (FROM zone_lookup_lines)
SELECT try_cast(fields[1] AS BIGINT) AS locationid, fields[2] AS borough, fields[3] AS zone, fields[4] AS service_zone
FROM ($fields_of_lines)
WHERE len(fields) = 4 AND regexp_full_match(fields[1], '[0-9]+') AND locationid IS NOT NULL
