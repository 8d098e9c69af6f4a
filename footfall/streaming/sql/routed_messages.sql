SELECT table_name, ingest_ts, kafka_partition, kafka_offset, business_key,
       coalesce(array_to_string(parse_errors, ','), '') AS error_reason,
       business_key IS NOT NULL AS in_typed, parse_errors <> [] AS in_quarantine
FROM typed_messages
