"""Jobs that validate landed data and write it to tables."""
