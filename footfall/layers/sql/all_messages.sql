-- Every raw row, with its JSON object if it is one, and the object's string fields as a map.
WITH deliveries AS (
    SELECT 'browser_raw' AS table_name, * FROM browser_raw
    UNION ALL SELECT 'location_raw', * FROM location_raw
    UNION ALL SELECT 'device_raw', * FROM device_raw
    UNION ALL SELECT 'geo_raw', * FROM geo_raw
), objects AS (
    -- DuckDB accepts trailing commas, NaN and Infinity; strict JSON does not.
    SELECT *, CASE WHEN json_valid(raw) AND regexp_matches(raw, '^\s*\{') AND NOT regexp_matches(
                  regexp_replace(raw, '"(\\.|[^"\\])*"', '""', 'g'), '(?i),\s*[\]}]|nan|inf')
              THEN raw END AS object
    FROM deliveries
)
SELECT *, map_from_entries([
           (name, json_extract_string(object, '/' || name))
           FOR name IN list_distinct(json_keys(object))
           IF json_type(object, '/' || name) = 'VARCHAR']) AS texts
FROM objects
