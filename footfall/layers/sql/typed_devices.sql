SELECT * EXCLUDE (age) FROM device_versions WHERE age = 1
