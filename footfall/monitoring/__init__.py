"""Counter rates, gauge values and alerts for database, broker and scheduler metrics."""
