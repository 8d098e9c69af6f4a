-- Every check of every rule and series that has a value.
SELECT alert_rules.*, reading.* EXCLUDE (metric),
       CASE rule_kind WHEN 'gauge' THEN reading.level WHEN 'rate' THEN reading.per_second
                      WHEN 'percent' THEN 100 * reading.level / nullif(divisor.level, 0) END AS value,
       CASE comparison WHEN '>' THEN value > threshold WHEN '<' THEN value < threshold ELSE false END
           AS breach
FROM alert_rules
JOIN series_readings AS reading
  ON reading.metric = alert_rules.metric AND reading.step = interval_seconds AND reading.window_seconds = 300
LEFT JOIN series_readings AS divisor
  ON divisor.metric = divisor_metric AND divisor.step = interval_seconds AND divisor.window_seconds = 300
 AND divisor.target = reading.target AND divisor.checked = reading.checked
WHERE value IS NOT NULL
