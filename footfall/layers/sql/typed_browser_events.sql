SELECT * EXCLUDE (age) FROM browser_versions WHERE age = 1
