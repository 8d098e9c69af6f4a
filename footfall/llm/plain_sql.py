"""DuckDB reference implementations of the corpus queries expressible in SQL, used to validate Spark's results."""

from footfall.llm.url_filter import DEFAULT_BLOCKLIST

# Each page's host, path and verdict, with the longest matching site rule, falling back to the longest matching
# blocklist glob. Assumes URLs are already canonical.
URL_VERDICTS = f"""
WITH addresses AS (
    SELECT page_id,
        translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
),
rules (site, prefix, ruling) AS (
    VALUES ('net', '/', 'block'), ('example.net', '/en/', 'allow'), ('example.com', '/de/', 'block'),
        ('org', '/fr/', 'allow')
),
globs AS (
    SELECT pattern, split_part(pattern, '/', 1) AS for_host, regexp_extract(pattern, '/.*') AS for_path
    FROM unnest({list(DEFAULT_BLOCKLIST)}) AS unwanted (pattern)
)
SELECT page_id, host, path, site || prefix AS rule, coalesce(ruling, if(pattern IS NULL, 'allow', 'block')) AS verdict,
    if(site IS NULL, pattern, NULL) AS "glob"
FROM addresses
LEFT JOIN rules ON ends_with('.' || host, '.' || site) AND starts_with(path, prefix)
LEFT JOIN globs ON (host GLOB for_host) AND (for_path = '' OR (path GLOB for_path))
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC, length(pattern) DESC, pattern) = 1
"""

# Each page's payload size, base32 digest and WARC record type, plus the original page for revisit records.
ARCHIVE_RECORDS = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, unhex(sha1(coalesce(html, '')))::BIT::VARCHAR AS bits,
        nullif(min(page_id) OVER (PARTITION BY coalesce(html, '')), page_id) AS refers_to
    FROM pages
)
SELECT page_id, payload_bytes,
    array_to_string([
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[('0b' || substr(bits, 5 * place + 1, 5))::INTEGER + 1]
        FOR place IN range(32)], '') AS payload_digest,
    if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
FROM payloads
"""

# Each document's word count and the total word count of its source.
SOURCE_SIZES = r"""
WITH sizes AS (
    SELECT doc_id, source, len(regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')) AS size FROM documents
)
SELECT doc_id, size, sum(size) OVER (PARTITION BY source)::BIGINT AS source_size FROM sizes
"""
