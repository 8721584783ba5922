"""Jobs that process marketing contacts and prospect CSV files."""
