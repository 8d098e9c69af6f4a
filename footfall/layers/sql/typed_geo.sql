SELECT * EXCLUDE (age) FROM geo_versions WHERE age = 1
