-- A side counts only if its newest message came in the visit's last load.
WITH device AS (
    SELECT *, src_ingest_ts >= TIMESTAMP '2025-03-01' AS is_second FROM typed_devices
), geo AS (
    SELECT *, src_ingest_ts >= TIMESTAMP '2025-03-01' AS is_second FROM typed_geo
)
SELECT click_id, user_domain_id, user_custom_id, device_type, device_is_mobile, os_name, os, os_timezone,
       geo_country, geo_region_name, geo_timezone, geo_latitude, geo_longitude, ip_address,
       if(is_second, TIMESTAMP '2025-03-12', TIMESTAMP '2025-03-01') AS dds_update_ts,
       coalesce(device.parse_errors, ['device_not_found'])
           || if(geo_country IS NULL, ['geo_not_found', 'geo_country_missing'], []) AS ods_parse_errors
FROM device FULL JOIN geo USING (click_id, is_second)
QUALIFY is_second = max(is_second) OVER (PARTITION BY click_id)
