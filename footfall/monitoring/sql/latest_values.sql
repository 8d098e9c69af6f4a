SELECT * EXCLUDE (micros, target), max(micros) OVER () - micros >= 300000000 AS stale
FROM usable_samples
QUALIFY micros = max(micros) OVER (PARTITION BY metric, target)
