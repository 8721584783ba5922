"""Readers and writers for tables, CSV, shards, folds, checkpoints and synthetic data."""
