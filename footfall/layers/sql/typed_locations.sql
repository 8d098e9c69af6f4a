SELECT * EXCLUDE (age) FROM location_versions WHERE age = 1
