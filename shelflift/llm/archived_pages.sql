WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha1(coalesce(html, '')) AS digits,
           max(page_id) OVER (PARTITION BY coalesce(html, '')) AS original
    FROM pages
)
SELECT page_id, payload_bytes,
       -- Five hexadecimal digits make four in base 32.
       array_to_string(list_transform(range(32), lambda n: substr(
           'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567',
           ((('0x' || substr(digits, n // 4 * 5 + 1, 5))::BIGINT >> (15 - n % 4 * 5)) & 31) + 1, 1
       )), '') AS payload_digest,
       CASE WHEN page_id IS DISTINCT FROM original THEN 'revisit' ELSE 'response' END AS record_type,
       CASE WHEN page_id IS DISTINCT FROM original THEN original END AS refers_to
FROM payloads
