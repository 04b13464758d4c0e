"""Landing folder readers and the catalog tables written by the jobs."""
