"""Jobs that process incoming CSV files."""
