"""Plain DuckDB statements of the queries whose results are exact, by methods other than the operators' own."""

from giftferry.llm.queries import SITE_RULES

_LOWERED = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

NEAR_DUPLICATE_COMPONENTS = rf"""
WITH RECURSIVE words AS (
    SELECT doc_id, regexp_extract_all({_LOWERED}, '[^\x20\x09-\x0D]+') AS w FROM documents
), shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id, unnest([concat_ws(' ', w[i], w[i + 1], w[i + 2], w[i + 3])
                                    FOR i IN generate_series(1, greatest(len(w) - 3, 1))]) AS shingle
    FROM words WHERE len(w) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), links AS MATERIALIZED (
    SELECT a, b
    FROM (SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS shared
          FROM shingles x JOIN shingles y USING (shingle) GROUP BY ALL)
    JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * shared >= 85 * (x.n + y.n - shared)
), reached (doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents UNION SELECT doc_id, b FROM reached JOIN links ON a = other
)
SELECT doc_id, n AS n_shingles, min(other) AS component_id FROM reached JOIN sizes USING (doc_id) GROUP BY ALL
"""

_WORDS = rf"regexp_extract_all({_LOWERED}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"

BENCHMARK_OVERLAP = f"""
WITH doc_words AS MATERIALIZED (
    SELECT doc_id, {_WORDS} AS w FROM documents
), windows AS MATERIALIZED (
    SELECT item_id::VARCHAR AS item, least(len(w), 10) AS width,
           unnest([w[i : i + 9] FOR i IN generate_series(1, greatest(len(w) - 9, 1))]) AS phrase
    FROM (SELECT item_id, {_WORDS} AS w FROM benchmark) WHERE len(w) > 0
), onward AS (
    SELECT doc_id, i, list(word) OVER (PARTITION BY doc_id ORDER BY i ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS w
    FROM (SELECT doc_id, unnest(w) AS word, generate_subscripts(w, 1) AS i FROM doc_words)
), hits AS (
    SELECT doc_id, item, unnest(range(i, i + width)) AS word
    FROM (SELECT doc_id, i, w, unnest((SELECT list(DISTINCT width) FROM windows)) AS n FROM onward)
    JOIN windows ON width = n AND phrase = w[1 : n]
), totals AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
           sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256
    FROM documents LEFT JOIN hits USING (doc_id) GROUP BY doc_id
)
SELECT doc_id, len(w) AS n_words, n_hit, n_items, items_sha256, n_hit > 0 AS contaminated
FROM doc_words JOIN totals USING (doc_id)
"""

# All links, of which the operator may miss a few that barely reach the threshold.
NEAR_DUPLICATE_EMBEDDINGS = """
WITH RECURSIVE usable AS MATERIALIZED (
    SELECT vec_id, embedding::DOUBLE[] AS v FROM embeddings
    WHERE list_bool_and([coalesce(isfinite(x), false) FOR x IN embedding]) AND list_bool_or([x <> 0 FOR x IN embedding])
), links AS MATERIALIZED (
    SELECT x.vec_id AS a, y.vec_id AS b FROM usable x JOIN usable y ON x.vec_id <> y.vec_id
    WHERE list_cosine_similarity(x.v, y.v) >= 0.95
), reached (vec_id, other) AS (
    SELECT vec_id, vec_id FROM embeddings UNION SELECT vec_id, b FROM reached JOIN links ON a = other
)
SELECT vec_id, (SELECT count(*) FROM links WHERE a = vec_id) AS n_links, min(other) AS component_id,
       min(other) = vec_id AS kept
FROM reached GROUP BY vec_id
"""

# Over ``marked_pages``, which says of each ``page_id`` and ``url`` whether some spelling of it is ``listed``.
PAGE_VERDICTS = f"""
SELECT page_id, host, path, domain || prefix AS rule,
       coalesce(ruling, CASE WHEN listed THEN 'block' ELSE 'allow' END) AS verdict, listed
FROM (SELECT page_id, listed, regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path,
             translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                       'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host
      FROM marked_pages)
LEFT JOIN (VALUES {", ".join(map(str, SITE_RULES))}) AS rules (domain, prefix, ruling)
  ON ends_with('.' || host, '.' || domain) AND starts_with(path, prefix)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
"""
