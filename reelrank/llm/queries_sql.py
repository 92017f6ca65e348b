"""Simple DuckDB reference queries for the corpus jobs that can be expressed in SQL."""

_LOWERED = "translate(coalesce({0}, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_TERMS = (
    rf"regexp_extract_all({_LOWERED.format('text')}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)
_HOST = _LOWERED.format("regexp_extract(url, '://([^/?#]*)', 1)")

URL_VERDICTS = f"""
WITH urls AS (
    SELECT page_id, {_HOST} AS host, coalesce(regexp_extract(url, '://[^/?#]*([^?#]*)', 1), '') AS path FROM pages
),
rules(pattern, host_like, path_like, verdict, priority) AS (VALUES
    ('org/', 'org', '/%', 'allow', 1),
    ('example.org/es/', 'example.org', '/es/%', 'block', 1),
    ('example.org/en/1', 'example.org', '/en/1%', 'block', 1),
    ('com/fr/', 'com', '/fr/%', 'allow', 1),
    ('com/de/', 'com', '/de/%', 'block', 1),
    ('casino-*', 'casino-%', '%', 'block', 0),
    ('*-casino.*', '%-casino.%', '%', 'block', 0),
    ('xxx', 'xxx', '%', 'block', 0),
    ('*/wp-admin/', '%', '/wp-admin/%', 'block', 0),
    ('*/wp-login.php', '%', '/wp-login.php%', 'block', 0),
    ('*/checkout/', '%', '/checkout/%', 'block', 0),
    ('*/*.exe$', '%', '/%.exe', 'block', 0)
)
SELECT page_id, host, path, CASE WHEN priority = 1 THEN pattern END AS rule,
       coalesce(verdict, 'allow') AS verdict, pattern
FROM urls LEFT JOIN rules ON '.' || host LIKE '%.' || host_like AND path LIKE path_like
QUALIFY row_number() OVER (
    PARTITION BY page_id ORDER BY priority DESC, length(pattern) DESC, rules.verdict DESC, pattern DESC
) = 1
"""

BENCHMARK_OVERLAP = f"""
WITH docs AS (SELECT doc_id, {_TERMS} AS words FROM documents),
items AS (SELECT coalesce(item_id::VARCHAR, '') AS item, {_TERMS} AS words FROM benchmark),
windows AS (
    SELECT item, least(len(words), 10) AS size, array_to_string(words[place:place + 9], ' ') AS phrase
    FROM (SELECT *, unnest(range(1, greatest(len(words) - 8, 2))) AS place FROM items WHERE len(words) > 0)
),
runs AS (
    SELECT doc_id, place, array_to_string(words[place:place + size - 1], ' ') AS phrase
    FROM (SELECT *, unnest(range(1, len(words) - size + 2)) AS place FROM docs, (SELECT DISTINCT size FROM windows))
),
hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, list_sort(list(DISTINCT item)) AS quoted
    FROM (SELECT doc_id, item, unnest(range(place, place + size)) AS word FROM runs JOIN windows USING (phrase))
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(quoted), 0) AS n_items,
       sha256(coalesce(array_to_string(quoted, ','), '')) AS items_sha256, quoted IS NOT NULL AS contaminated
FROM docs LEFT JOIN hits USING (doc_id)
"""

ARCHIVED_PAGES = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha256(coalesce(html, '')) AS payload_digest,
           CASE WHEN strlen(html) >= 100 THEN nullif(min(page_id) OVER (PARTITION BY html), page_id) END AS refers_to
    FROM pages
)
SELECT page_id, payload_bytes, payload_digest, if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
FROM payloads
"""

EXACT_DUPLICATE_GROUPS = f"""
SELECT doc_id, max(doc_id) OVER equal AS keep_id, count(*) OVER equal AS group_size,
       doc_id = max(doc_id) OVER equal AS kept, sha256(content) AS text_sha256
FROM (SELECT doc_id, {_LOWERED.format("text")} AS content FROM documents)
WINDOW equal AS (PARTITION BY content)
"""

REPEATED_PASSAGE_REMOVAL = r"""
WITH docs AS (SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents),
windows AS (
    SELECT doc_id, place, array_to_string(words[place:place + 12], ' ') AS passage
    FROM (SELECT *, unnest(range(1, len(words) - 11)) AS place FROM docs)
    QUALIFY doc_id > min(doc_id) OVER (PARTITION BY passage)
),
removed AS (SELECT doc_id, unnest(range(place, place + 13)) AS word_no FROM windows),
kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY word_no) AS kept_text
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS word_no FROM docs)
    ANTI JOIN removed USING (doc_id, word_no)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(kept_text, '')) AS kept_sha256
FROM docs LEFT JOIN kept USING (doc_id)
"""
