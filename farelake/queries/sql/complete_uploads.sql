-- The complete rows of the later uploads.
WITH raw AS (FROM trip_uploads)
FROM ($bronze_of_raw)
