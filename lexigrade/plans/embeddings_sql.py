"""DuckDB reference SQL for the word embedding queries."""

from lexigrade.plans.inputs_sql import COMPOUNDS, ENTITIES, lower

_UNK_VECTOR = "(SELECT vector FROM word_vectors WHERE word = 'UNK')"

ENTITY_VECTORS = f"""
WITH {ENTITIES}
SELECT line_id, e.word, v.word IS NOT NULL AS known, coalesce(vector, {_UNK_VECTOR}) AS vector
FROM entities e LEFT JOIN word_vectors v ON v.word = {lower("e.word")}"""

COMPOUND_VECTORS = f"""
WITH {COMPOUNDS}
SELECT line_id, corpus, label, (a.word IS NULL)::INT + (b.word IS NULL)::INT AS n_unknown,
       coalesce(a.vector, {_UNK_VECTOR}) || coalesce(b.vector, {_UNK_VECTOR}) AS features
FROM compounds
LEFT JOIN word_vectors a ON a.word = {lower("word1")}
LEFT JOIN word_vectors b ON b.word = {lower("word2")}"""

UNKNOWN_WORDS_BY_TAG = f"""
WITH {ENTITIES}
SELECT tag, count(*) AS n, count(*) FILTER (missing) AS n_unknown, avg(missing::INT) AS unknown_share,
       count(DISTINCT lowered) AS n_words, count(DISTINCT lowered) FILTER (missing) AS n_unknown_words
FROM (SELECT *, lowered NOT IN (SELECT word FROM word_vectors) AS missing
      FROM (SELECT tag, {lower("word")} AS lowered FROM entities))
GROUP BY tag"""

NEAREST_WORDS = """
WITH directed AS (SELECT * FROM word_vectors WHERE list_dot_product(vector, vector) > 0)
SELECT probe, row_number() OVER (PARTITION BY probe ORDER BY round(similarity, 9) DESC, word)::INT AS place,
       word, similarity
FROM (SELECT p.word AS probe, w.word, list_cosine_similarity(p.vector, w.vector) AS similarity
      FROM directed p JOIN directed w ON p.word <> w.word
      WHERE p.word IN ('airplane', 'cat', 'government', 'ocean', 'church'))
QUALIFY place <= 10"""
