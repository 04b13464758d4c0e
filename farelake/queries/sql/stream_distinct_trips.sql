SELECT DISTINCT * EXCLUDE (upload_no)
FROM ($complete_uploads)
