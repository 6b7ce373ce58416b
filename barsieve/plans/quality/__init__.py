"""Jobs that detect data quality issues that would cause false signals."""
