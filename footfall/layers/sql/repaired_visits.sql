-- arg_min passes over rows in which its first argument is null.
SELECT shop_visits.* REPLACE (known_user AS user_domain_id, known_flag AS device_is_mobile,
                         known_latitude AS geo_latitude, known_longitude AS geo_longitude)
FROM shop_visits
LEFT JOIN (SELECT click_id, arg_min(user_domain_id, age) AS known_user,
                  arg_min(device_is_mobile, age)::SMALLINT AS known_flag
           FROM device_versions GROUP BY ALL) USING (click_id)
LEFT JOIN (SELECT click_id, arg_min(geo_latitude, age) AS known_latitude,
                  arg_min(geo_longitude, age) AS known_longitude
           FROM geo_versions GROUP BY ALL) USING (click_id)
