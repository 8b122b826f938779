"""Reference implementations of some of the corpus queries in DuckDB SQL."""

EXACT_DUPLICATES = r"""
WITH normalised AS (
    SELECT doc_id,
           length(coalesce(text, '')) AS n_chars,
           regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS content
    FROM documents
), grouped AS (
    SELECT doc_id,
           first_value(doc_id) OVER (PARTITION BY content ORDER BY n_chars DESC, doc_id) AS keep_id,
           count(*) OVER (PARTITION BY content) AS group_size,
           sha256(content) AS text_sha256
    FROM normalised
)
SELECT doc_id, keep_id, group_size, doc_id = keep_id AS kept, text_sha256 FROM grouped
"""

ARCHIVED_PAGES = """
WITH payloads AS (
    SELECT page_id,
           strlen(coalesce(html, '')) AS payload_bytes,
           sha256(coalesce(html, '')) AS payload_digest,
           min(page_id) OVER (PARTITION BY coalesce(html, '')) AS first_id
    FROM pages
), referred AS (
    SELECT *, CASE WHEN payload_bytes >= 100 AND page_id <> first_id THEN first_id END AS refers_to
    FROM payloads
)
SELECT page_id, payload_bytes, payload_digest,
       CASE WHEN refers_to IS NULL THEN 'response' ELSE 'revisit' END AS record_type,
       refers_to
FROM referred
"""
