"""DuckDB reference queries for the corpus reports that can be expressed in SQL."""

EXACT_DUPLICATES = """
WITH digests AS (
    SELECT doc_id,
           sha256(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')) AS digest
    FROM documents
)
SELECT doc_id,
       max(doc_id) OVER same_text AS keep_id,
       count(*) OVER same_text AS group_size,
       row_number() OVER (PARTITION BY digest ORDER BY doc_id DESC NULLS LAST) = 1 AS kept,
       digest AS text_sha256
FROM digests
WINDOW same_text AS (PARTITION BY digest)
"""

ARCHIVED_PAGES = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha1(coalesce(html, '')) AS payload_digest,
           max(page_id) OVER (PARTITION BY coalesce(html, '')) AS original
    FROM pages
), records AS (
    SELECT *, payload_bytes >= 1000 AND page_id IS DISTINCT FROM original AS revisits FROM payloads
)
SELECT page_id, payload_bytes, payload_digest,
       if(revisits, 'revisit', 'response') AS record_type,
       if(revisits, original, NULL) AS refers_to
FROM records
"""
