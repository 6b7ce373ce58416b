"""Jobs that analyse how the rules behave historically and across the market."""
