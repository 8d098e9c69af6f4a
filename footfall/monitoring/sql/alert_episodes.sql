SELECT * EXCLUDE (target, began) FROM breach_runs WHERE firing_at IS NOT NULL
