"""DuckDB reference queries for the jobs in `corpus_jobs` that can be fully expressed in SQL."""

from string import ascii_lowercase, ascii_uppercase


def _words_sql(table: str, id_col: str, pattern: str) -> str:
    """Build a query with one row per `word` of each text, its 1-based position `place` and the text's `n_words`."""
    words_expr = f"regexp_extract_all(translate(text, '{ascii_uppercase}', '{ascii_lowercase}'), '{pattern}')"
    return f"""SELECT {id_col}, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place
               FROM (SELECT {id_col}, {words_expr} AS words FROM {table})"""


def _ngrams_sql(words_table: str, id_col: str) -> str:
    """Build a query with one row per n-gram (`phrase`) of `width` words and its start position."""
    window_spec = f"PARTITION BY {id_col}, width ORDER BY place ROWS BETWEEN CURRENT ROW AND width - 1 FOLLOWING"
    return f"""SELECT {id_col}, place, width, string_agg(word, ' ') OVER ({window_spec}) AS phrase
               FROM {words_table} QUALIFY place + width - 1 <= n_words"""


_BARE_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_SPACED_WORD = r"[^\x20\x09-\x0D]+"

BENCHMARK_OVERLAP = f"""
WITH words AS ({_words_sql("documents", "doc_id", _BARE_WORD)}),
item_words AS (SELECT *, least(n_words, 13) AS width FROM ({_words_sql("benchmark", "item_id", _BARE_WORD)})),
windows AS ({_ngrams_sql("item_words", "item_id")}),
phrases AS ({_ngrams_sql("words, (SELECT DISTINCT width FROM windows)", "doc_id")}),
hit_words AS (
    SELECT doc_id, item_id::VARCHAR AS item, unnest(range(phrases.place, phrases.place + width)) AS hit
    FROM phrases JOIN windows USING (phrase, width)),
hits AS (
    SELECT doc_id, count(DISTINCT hit) AS hit_count, list_sort(list_distinct(list(item))) AS items
    FROM hit_words GROUP BY doc_id),
sizes AS (SELECT doc_id, count(*) AS word_count FROM words GROUP BY doc_id)
SELECT doc_id, coalesce(word_count, 0) AS n_words, coalesce(hit_count, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
       n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM documents LEFT JOIN sizes USING (doc_id) LEFT JOIN hits USING (doc_id)
"""

CLOSE_DUPLICATE_GROUPS = f"""
WITH RECURSIVE words AS (SELECT *, least(n_words, 3) AS width FROM ({_words_sql("documents", "doc_id", _SPACED_WORD)})),
shingles AS MATERIALIZED (SELECT DISTINCT doc_id, phrase FROM ({_ngrams_sql("words", "doc_id")})),
sizes AS (SELECT doc_id, count(phrase) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
shared AS (
    SELECT one.doc_id AS a, other.doc_id AS b, count(*) AS common
    FROM shingles AS one JOIN shingles AS other USING (phrase) GROUP BY a, b),
links AS MATERIALIZED (
    SELECT a, b FROM shared JOIN sizes AS one ON one.doc_id = a JOIN sizes AS other ON other.doc_id = b
    WHERE 100 * common >= 90 * (one.n_shingles + other.n_shingles - common)),
paths(doc_id, reached) AS (
    SELECT doc_id, doc_id FROM documents UNION SELECT doc_id, b FROM paths JOIN links ON reached = a),
degrees AS (SELECT a AS doc_id, count(*) AS degree FROM links WHERE a != b GROUP BY a)
SELECT doc_id, n_shingles, min(reached) AS component_id, coalesce(degree, 0) AS n_links
FROM sizes JOIN paths USING (doc_id) LEFT JOIN degrees USING (doc_id) GROUP BY ALL
"""
