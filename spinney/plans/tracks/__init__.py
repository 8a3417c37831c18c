"""Jobs that fetch track attributes from the lookup service and its response log."""
