"""Jobs that score, evaluate and explain saved loan models."""
