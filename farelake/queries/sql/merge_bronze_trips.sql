SELECT * EXCLUDE (upload_no, arrival)
FROM ($merged_history)
