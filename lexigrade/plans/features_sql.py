"""DuckDB reference SQL for the feature queries."""

from lexigrade.plans.inputs_sql import (
    ARTICLE_NGRAMS,
    COMPOUNDS,
    ENTITIES,
    SCORE_ARGMAX,
    REVIEWS,
    TAGGED_REVIEWS,
    ngrams,
)


def _weights(occurrences: str, documents: str, key: str) -> str:
    """Build CTEs for the training ``vocabulary`` and per-document TF-IDF ``weights`` from term occurrences."""
    return f"""
counts AS (SELECT {key}, corpus, term, count(*) AS n FROM {occurrences} GROUP BY ALL),
vocabulary AS (
    SELECT term, row_number() OVER (ORDER BY term) - 1 AS term_id, count(*) AS df, sum(n)::BIGINT AS cf
    FROM counts WHERE corpus = 'train' GROUP BY term),
weights AS (
    SELECT *, raw / sqrt(sum(raw * raw) OVER (PARTITION BY {key})) AS weight
    FROM (SELECT *, n * (ln(((SELECT count(*) FROM {documents} WHERE corpus = 'train') + 1) / (df + 1)) + 1) AS raw
          FROM counts JOIN vocabulary USING (term)))"""


_ARTICLE_WEIGHTS = (
    f"{ARTICLE_NGRAMS}, {_weights('article_ngrams', 'complete', 'row_id')}"
)

ARTICLE_VOCABULARY = f"WITH {_ARTICLE_WEIGHTS} SELECT * FROM vocabulary"

ARTICLE_TFIDF = f"WITH {_ARTICLE_WEIGHTS} SELECT row_id, term, weight FROM weights"

REVIEW_TOKEN_COUNTS = f"""
WITH {REVIEWS}, {_weights("(SELECT line_id, corpus, unnest(tokens) AS term FROM reviews)", "reviews", "line_id")}
SELECT line_id, term_id, term, n FROM weights"""

COUNTS_WITH_TFIDF = f"""
WITH {TAGGED_REVIEWS}, {_weights(f"({ngrams('tagged')})", "reviews", "line_id")}
SELECT line_id, term_id AS feature_id, 'count' AS block, term, n::DOUBLE AS weight FROM weights
UNION ALL
SELECT line_id, term_id + (SELECT count(*) FROM vocabulary), 'tfidf', term, weight FROM weights"""

RELATION_LABEL_INDEX = f"""
WITH {COMPOUNDS}
SELECT label, row_number() OVER (ORDER BY label) - 1 AS label_id, count(*) AS n
FROM compounds WHERE corpus = 'train' GROUP BY label"""

ENTITY_ONE_HOT = f"""
WITH {ENTITIES},
classes AS (SELECT tag, (row_number() OVER (ORDER BY tag) - 1)::INT AS label_id, count(*) OVER () AS width
            FROM entities GROUP BY tag)
SELECT line_id, tag AS label, label_id, list_transform(range(width), lambda i: (i = label_id)::INT) AS one_hot
FROM entities JOIN classes USING (tag)"""

PREDICTED_RELATIONS = f"""
WITH {COMPOUNDS},
classes AS (SELECT label, row_number() OVER (ORDER BY label) - 1 AS number
            FROM compounds WHERE corpus = 'train' GROUP BY label)
SELECT * EXCLUDE (number)
FROM (SELECT DISTINCT score_id, run_id, line_id, {SCORE_ARGMAX} AS class_index FROM run_scores)
LEFT JOIN classes ON class_index = number"""
