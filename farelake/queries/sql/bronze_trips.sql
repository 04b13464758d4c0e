-- The complete rows of the first upload.
WITH raw AS (FROM trips_raw)
FROM ($bronze_of_raw)
