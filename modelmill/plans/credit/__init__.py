"""Jobs for the credit card accounts dataset, where the label indicates default in the next month."""
