"""DuckDB reference SQL for the export queries."""

from lexigrade.plans.inputs_sql import (
    CURRENT_PREDICTIONS,
    INGESTED_VECTORS,
    SCORE_ARGMAX,
)

PREDICTION_LINES = f"""
WITH {CURRENT_PREDICTIONS}
SELECT run_id, row_number() OVER (PARTITION BY run_id ORDER BY row_id) - 1 AS pos, row_id,
       article_id || ' ' || flag_guess || ' ' || bias_guess AS out_line
FROM paired JOIN articles USING (row_id)
WHERE out_line IS NOT NULL"""

LAST_ATTEMPTS = f"""
SELECT run_id, line_id, attempt, {SCORE_ARGMAX} AS class_index
FROM (SELECT * FROM run_scores QUALIFY attempt = max(attempt) OVER (PARTITION BY run_id))
QUALIFY row_number() OVER (PARTITION BY run_id, line_id ORDER BY score_id DESC) = 1"""

MERGED_DICTIONARY = f"""
WITH {INGESTED_VECTORS}
SELECT word, vector, file_id
FROM (SELECT * FROM word_vectors UNION ALL BY NAME SELECT * FROM delivered)
QUALIFY row_number() OVER (PARTITION BY word ORDER BY file_id DESC NULLS LAST) = 1"""
