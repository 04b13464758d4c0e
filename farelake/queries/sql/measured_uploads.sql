-- The complete rows of the later uploads, with the derived measures.
WITH bronze AS ($complete_uploads)
FROM ($measured_bronze)
