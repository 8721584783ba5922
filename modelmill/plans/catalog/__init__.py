"""Jobs that profile all training tables together."""
