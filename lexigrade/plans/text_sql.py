"""DuckDB SQL equivalents of the text queries."""

from string import ascii_lowercase, ascii_uppercase

from lexigrade.plans.inputs_sql import (
    ARTICLE_NGRAMS,
    ARTICLE_TOKENS,
    LEXICON,
    NORMALIZED_REVIEWS,
    TAGGED_REVIEWS,
    lower,
)

NORMALIZED_TEXTS = f"""
WITH {NORMALIZED_REVIEWS}
SELECT line_id, {lower("genre")} AS genre, {lower("sentiment")} AS sentiment,
       array_to_string(tokens, ' ') AS tokens, len(tokens)::INT AS n_tokens
FROM normalized"""

CONTENT_WORDS = f"""
WITH {ARTICLE_TOKENS}
SELECT row_id, n_words, array_to_string(tokens, ' ') AS tokens, len(tokens)::INT AS n_tokens FROM article_tokens"""

MOST_FREQUENT_TAGS = f"WITH {LEXICON} SELECT * FROM lexicon"

TAGGED_TEXTS = f"""
WITH {TAGGED_REVIEWS}
SELECT line_id, array_to_string(tokens, ' ') AS tagged, len(tokens)::INT AS n_tokens, n_unknown FROM tagged"""

NGRAM_COUNTS = f"WITH {ARTICLE_NGRAMS} SELECT row_id, term, n_words, count(*) AS n FROM article_ngrams GROUP BY ALL"

FOLDED_TERM_COUNTS = rf"""
SELECT doc_id, term, count(*) AS n
FROM (SELECT doc_id, unnest(regexp_extract_all(regexp_replace(folded, '[0-9]', '0', 'g'), '[\pL\pN]+')) AS term
      FROM (SELECT doc_id, translate(text, '{ascii_uppercase}', '{ascii_lowercase}') AS folded FROM documents))
GROUP BY ALL"""
