SELECT upload_no, outcome AS reason, * EXCLUDE (upload_no, outcome)
FROM ($upload_outcomes)
WHERE outcome IN ('correction', 'other_trip')
