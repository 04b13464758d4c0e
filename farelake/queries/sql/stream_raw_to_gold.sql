FROM ($incremental_load)
