"""Jobs and reports for the trip domain, built from the operators and sources."""
