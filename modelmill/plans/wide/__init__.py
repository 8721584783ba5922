"""Jobs on the wide numeric table of 150 features."""
