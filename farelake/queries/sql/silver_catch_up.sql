WITH bronze AS (FROM ($merged_history) WHERE upload_no IS NOT NULL)
FROM ($silver_of_bronze)
