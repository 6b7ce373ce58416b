"""Jobs that process the spot quote feed."""
