"""Sales data marts for reporting, built from the star schema."""
