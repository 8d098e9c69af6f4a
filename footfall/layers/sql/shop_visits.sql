SELECT click_id, user_domain_id, user_custom_id, device_type, device_is_mobile, os_name, os, os_timezone,
       geo_country, geo_region_name, geo_timezone, geo_latitude, geo_longitude, ip_address,
       TIMESTAMP '2025-03-12' AS dds_update_ts,
       coalesce(typed_devices.parse_errors, ['device_not_found'])
           || if(geo_country IS NULL, ['geo_not_found', 'geo_country_missing'], []) AS ods_parse_errors
FROM typed_devices FULL JOIN typed_geo USING (click_id)
