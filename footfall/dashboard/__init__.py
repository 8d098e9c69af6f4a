"""Shop dashboard metrics and charts, computed exactly or approximated with sketches."""
