"""Brute-force DuckDB SQL reference implementations of the corpus jobs, for small tables with unique ids."""

_ASCII_LOWER_SQL = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_NORMALIZED_WORDS_SQL = (
    rf"regexp_extract_all({_ASCII_LOWER_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)

BENCHMARK_CONTAMINATION = f"""
WITH docs AS (SELECT doc_id, {_NORMALIZED_WORDS_SQL} AS words FROM documents),
items AS (SELECT item_id::VARCHAR AS item, {_NORMALIZED_WORDS_SQL} AS words, least(len(words), 13) AS width FROM benchmark),
windows AS (
    SELECT item, width, unnest([words[i : i + width - 1] FOR i IN range(1, len(words) - width + 2)]) AS content
    FROM items WHERE width > 0
),
places AS (
    SELECT doc_id, unnest([{{start: i, ahead: words[i : i + 12]}} FOR i IN range(1, len(words) + 1)], max_depth := 2)
    FROM docs
),
passages AS (SELECT *, unnest((SELECT list(DISTINCT width) FROM windows)) AS width FROM places),
hits AS (
    SELECT doc_id, item, unnest(range(start, start + w.width)) AS place
    FROM passages p JOIN windows w ON p.width = w.width AND p.ahead[1 : p.width] = w.content
),
found AS (SELECT doc_id, count(DISTINCT place) AS hit, list_sort(list(DISTINCT item)) AS ids FROM hits GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, coalesce(hit, 0) AS n_hit, coalesce(len(ids), 0) AS n_items,
    sha256(coalesce(array_to_string(ids, ','), '')) AS items_sha256, n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM docs LEFT JOIN found USING (doc_id)
"""


def _build_span_dedup_sql(symbols_sql: str, window_size: int, separator: str) -> str:
    """Build a query for each document's symbol count, duplicate symbol and span counts, and remaining symbols."""
    return f"""
    WITH cells AS (
        SELECT doc_id, unnest(symbols) AS symbol, generate_subscripts(symbols, 1) AS place, len(symbols) AS size
        FROM (SELECT doc_id, {symbols_sql} AS symbols FROM documents)
    ),
    windows AS (
        SELECT *, string_agg(symbol, ' ') OVER (
            PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND {window_size - 1} FOLLOWING
        ) AS content FROM cells
    ),
    repeats AS (
        SELECT doc_id, place, symbol, place + {window_size - 1} <= size
            AND row_number() OVER (PARTITION BY content ORDER BY doc_id, place) > 1 AS again
        FROM windows
    ),
    marked AS (
        SELECT *, bool_or(again) OVER (PARTITION BY doc_id ORDER BY place ROWS {window_size - 1} PRECEDING) AS covered
        FROM repeats
    ),
    runs AS (SELECT *, covered > lag(covered, 1, false) OVER (PARTITION BY doc_id ORDER BY place) AS opens FROM marked)
    SELECT doc_id, count(place) AS size, count(*) FILTER (covered) AS n_removed, count(*) FILTER (opens) AS n_spans,
        coalesce(string_agg(symbol, '{separator}' ORDER BY place) FILTER (NOT covered), '') AS kept
    FROM documents LEFT JOIN runs USING (doc_id) GROUP BY doc_id
    """


_WORDS_SQL = r"regexp_extract_all(text, '[^\x20\x09-\x0D]+')"
_HEX_BYTES_SQL = "regexp_extract_all(hex(encode(text)), '..')"

REPEATED_WORD_SPANS = f"""
SELECT doc_id, size AS n_words, n_removed, sha256(kept) AS kept_sha256 FROM ({_build_span_dedup_sql(_WORDS_SQL, 20, " ")})
"""

REPEATED_BYTE_SPANS = f"""
SELECT doc_id, size AS n_bytes, n_removed, n_spans, sha256(unhex(kept)) AS kept_sha256
FROM ({_build_span_dedup_sql(_HEX_BYTES_SQL, 100, "")})
"""

ARCHIVED_PAGES = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload, min(page_id) OVER (PARTITION BY coalesce(html, '')) AS first_page,
        unhex(sha1(payload))::BIT::VARCHAR AS bits
    FROM pages
)
SELECT page_id, strlen(payload) AS payload_bytes,
    array_to_string(
        [substr('ABCDEFGHIJKLMNOPQRSTUVWXYZ234567', ('0b' || bits[i : i + 4])::INT + 1, 1) FOR i IN range(1, 160, 5)],
        ''
    ) AS payload_digest,
    IF(page_id = first_page, 'response', 'revisit') AS record_type, nullif(first_page, page_id) AS refers_to
FROM payloads
"""
