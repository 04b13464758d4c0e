-- The complete rows of all uploads, with their place in the order of arrival.
SELECT *, coalesce(upload_no::DOUBLE, '-infinity'::DOUBLE) AS arrival
FROM (FROM ($complete_uploads) UNION ALL BY NAME FROM ($bronze_trips))
