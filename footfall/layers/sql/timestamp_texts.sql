-- Every distinct event time as written, with the instant that it names.
WITH written AS (
    SELECT coalesce(texts['event_timestamp'], '') AS ts_text, count(*) AS messages
    FROM all_messages WHERE table_name = 'browser_raw' GROUP BY ALL
), split AS (
    SELECT *, regexp_extract(
        ts_text,
        '^(\d{4}-\d\d-\d\d)(?:[ T](\d\d):([0-5]\d):([0-5]\d)(?:\.(\d{1,9}))?(?:Z|([+-])(\d\d):([0-5]\d))?)?$',
        ['day', 'hh', 'mm', 'ss', 'fraction', 'sign', 'zone_hh', 'zone_mm']) AS part
    FROM written
), numbers AS (
    SELECT *, try_cast(part.day AS DATE) AS day,
           ('0' || part.hh)::BIGINT * 3600 + ('0' || part.mm)::INT * 60 + ('0' || part.ss)::INT AS clock,
           ('0' || part.zone_hh)::INT * 3600 + ('0' || part.zone_mm)::INT * 60 AS shift
    FROM split
)
SELECT ts_text,
       CASE WHEN regexp_full_match(ts_text, '\d{10}') THEN make_timestamp(ts_text::BIGINT * 1000000)
            WHEN year(day) BETWEEN 1900 AND 2299 AND clock < 86400 AND shift <= 18 * 3600
            THEN make_timestamp(epoch_us(day) + (clock + if(part.sign = '-', shift, -shift)) * 1000000
                                + left(part.fraction || '000000', 6)::BIGINT)
       END AS event_ts,
       messages
FROM numbers
