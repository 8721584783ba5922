"""Model fitting and scoring. Rows stay on executors; only parameters and aggregates are sent."""
