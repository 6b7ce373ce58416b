"""Brute-force DuckDB reference queries for the corpus jobs that have exact results."""

from string import ascii_lowercase, ascii_uppercase

_LOWERED = f"translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}')"
_WHITESPACE_WORDS = rf"regexp_extract_all({_LOWERED}, '[^\x20\x09-\x0D]+')"
_ALPHANUMERIC_WORDS = (
    rf"regexp_extract_all({_LOWERED}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)


def _ngrams_sql(ngram_size: str) -> str:
    """Build SQL that explodes `words` into n-grams (`run`) and their start positions (`place`)."""
    starts = f"range(1, len(words) - {ngram_size} + 2)"
    ngrams = f"[array_to_string(words[i:i + {ngram_size} - 1], ' ') FOR i IN {starts}]"
    return f"unnest({starts}) AS place, unnest({ngrams}) AS run"


NEAR_DUPLICATE_GROUPS_SQL = f"""
WITH RECURSIVE shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id, run FROM (
        SELECT doc_id, {_ngrams_sql("least(3, len(words))")}
        FROM (SELECT doc_id, {_WHITESPACE_WORDS} AS words FROM documents) WHERE len(words) > 0
    )
), sizes AS MATERIALIZED (
    SELECT doc_id, count(run) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), links AS MATERIALIZED (
    SELECT one, other FROM (
        SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS common
        FROM shingles a JOIN shingles b USING (run) GROUP BY ALL
    ) JOIN sizes a ON one = a.doc_id JOIN sizes b ON other = b.doc_id
    WHERE 100 * common >= 85 * (a.n + b.n - common)
), reach AS (
    SELECT doc_id, doc_id AS reached FROM documents
    UNION
    SELECT doc_id, other FROM reach JOIN links ON reached = one
)
SELECT doc_id, n AS n_shingles, min(reached) AS component_id, doc_id = min(reached) AS kept
FROM reach JOIN sizes USING (doc_id) GROUP BY doc_id, n
"""

CONTAMINATION_SQL = f"""
WITH texts AS MATERIALIZED (SELECT doc_id, {_ALPHANUMERIC_WORDS} AS words FROM documents),
windows AS MATERIALIZED (
    SELECT item_id::VARCHAR AS item, least(10, len(words)) AS width,
           {_ngrams_sql("least(10, len(words))")}
    FROM (SELECT item_id, {_ALPHANUMERIC_WORDS} AS words FROM benchmark) WHERE len(words) > 0
), hits AS (
    SELECT doc_id, item, unnest(range(place, place + width)) AS word_no
    FROM (SELECT doc_id, {_ngrams_sql("width")} FROM texts, (SELECT DISTINCT width FROM windows))
    JOIN (SELECT DISTINCT item, width, run FROM windows) USING (run)
)
SELECT doc_id, n_words, count(DISTINCT word_no) AS n_hit, count(DISTINCT item) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
       count(word_no) > 0 AS contaminated
FROM (SELECT doc_id, len(words) AS n_words FROM texts) LEFT JOIN hits USING (doc_id)
GROUP BY doc_id, n_words
"""

TOP_DOCUMENTS_SQL = f"""
WITH counts AS MATERIALIZED (
    SELECT doc_id, term, count(*) AS tf, sum(count(*)) OVER (PARTITION BY doc_id) AS n
    FROM (SELECT doc_id, unnest({_ALPHANUMERIC_WORDS}) AS term FROM documents) GROUP BY doc_id, term
), corpus AS (
    SELECT count(DISTINCT doc_id) AS n_docs, sum(tf) AS n_terms FROM counts
), gains AS (
    SELECT doc_id, term,
           floor(1000 * ln((2 * n_docs + 2) / (2 * count(*) OVER (PARTITION BY term) + 1)))::BIGINT
           * (1000000000 * tf // (1000 * tf + 8 * (25 + 75 * n * n_docs // n_terms))) AS gain
    FROM counts, corpus
)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INT AS rank,
       doc_id, score
FROM (
    SELECT item_id, doc_id, sum(gain)::BIGINT AS score
    FROM (SELECT item_id, unnest({_ALPHANUMERIC_WORDS}) AS term FROM benchmark) JOIN gains USING (term)
    GROUP BY item_id, doc_id HAVING score > 0
) QUALIFY rank <= 10
"""
