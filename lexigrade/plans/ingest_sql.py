"""DuckDB SQL equivalents of the ingest queries."""

from lexigrade.plans.inputs_sql import (
    COMPLETE_ARTICLES,
    COMPOUNDS,
    INGESTED_VECTORS,
    ENTITIES,
    REVIEWS,
)

PARSED_REVIEWS = f"""
WITH {REVIEWS}
SELECT * REPLACE (array_to_string(tokens, ' ') AS tokens), len(tokens)::INT AS n_tokens FROM reviews"""

PARSED_ENTITIES = f"""
WITH {ENTITIES}
SELECT *, if(tag IN ('GPE', 'LOC'), 'LOCATION', 'NON-LOCATION') AS coarse_label FROM entities"""

PARSED_COMPOUNDS = f"WITH {COMPOUNDS} SELECT * FROM compounds"

SENTENCE_TEXTS = """
SELECT line_id, split_part(raw_line, chr(9), 2) AS text FROM sentence_lines WHERE contains(raw_line, chr(9))"""

VALID_VECTORS = f"WITH {INGESTED_VECTORS} SELECT * FROM delivered"

ARTICLE_TARGETS = f"""
WITH {COMPLETE_ARTICLES}
SELECT row_id, corpus, article_id, if(hyperp, 'True', 'False') AS flag_label, bias AS bias_label,
       flag_label || ' ' || bias AS joint_label, text
FROM complete"""
