SELECT DISTINCT * FROM decoded_records
