"""Corpus queries that can be expressed in DuckDB SQL, run against views named after the tables."""

from string import ascii_lowercase, ascii_uppercase

from ebbwatch.llm.lexical_search import TERM_PATTERN

_LOWERCASE_TEXT_SQL = f"translate(text, '{ascii_uppercase}', '{ascii_lowercase}')"
_TERMS_SQL = (
    f"unnest(regexp_extract_all({_LOWERCASE_TEXT_SQL}, '{TERM_PATTERN}')) AS term"
)

BENCHMARK_MATCHES = f"""
WITH postings AS (
  SELECT doc_id, term, count(*) AS tf FROM (SELECT doc_id, {_TERMS_SQL} FROM documents) GROUP BY 1, 2
), corpus AS (
  SELECT count(DISTINCT doc_id) AS size, sum(tf) AS terms FROM postings
), weights AS (
  SELECT term, floor(1000 * ln((2 * size + 2) / (2 * count(*) + 1)))::BIGINT AS w
  FROM postings, corpus GROUP BY term, size
), lengths AS (
  SELECT doc_id, 10 + 90 * sum(tf) * size // terms AS m
  FROM postings, corpus GROUP BY doc_id, size, terms
), scores AS (
  SELECT item_id, doc_id, sum(w * (1000000000 * tf // (1000 * tf + 8 * m)))::BIGINT AS score
  FROM (SELECT DISTINCT item_id, {_TERMS_SQL} FROM benchmark WHERE item_id IS NOT NULL)
  JOIN weights USING (term) JOIN postings USING (term) JOIN lengths USING (doc_id) GROUP BY 1, 2
)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INT AS rank,
       doc_id, score
FROM scores WHERE score > 0 QUALIFY rank <= 10"""
