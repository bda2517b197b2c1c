"""Models trained on the datasets' history. Each is evaluated on held-out data."""
