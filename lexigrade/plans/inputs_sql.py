"""DuckDB common table expressions for the parsed corpora, shared by the other ``_sql`` modules."""

SPACE = r"\t-\r\x1c-\x20\x85\p{Z}"


def lower(text: str) -> str:
    """Build SQL for full Unicode lowercasing, which differs from DuckDB's for dotted I and final sigma."""
    final_sigma = rf"regexp_replace({text}, '(\pL)Σ(\PL|$)', '\1ς\2', 'g')"
    return f"lower(replace({final_sigma}, 'İ', 'i' || chr(775)))"


def fields(text: str) -> str:
    return f"regexp_extract_all({text}, '[^{SPACE}]+')"


def ngrams(documents: str) -> str:
    """Build SQL that explodes ``tokens`` into 1- to 3-grams, keeping the other columns of ``documents``."""
    return f"""
    SELECT * EXCLUDE (grams), grams[n_words] AS term
    FROM (
        SELECT * EXCLUDE (a, b, c), [a, a || ' ' || b, a || ' ' || b || ' ' || c] AS grams, unnest([1, 2, 3]) AS n_words
        FROM (SELECT * EXCLUDE (tokens), unnest(tokens) AS a, unnest(tokens[2:]) AS b, unnest(tokens[3:]) AS c
              FROM {documents}))
    WHERE term IS NOT NULL"""


def train_test_split_sql(sort_key: str) -> str:
    return f"if(row_number() OVER (ORDER BY {sort_key}) <= floor(0.75 * count(*) OVER ()), 'train', 'test')"


REVIEWS = f"""
reviews AS (
    SELECT line_id, corpus, f[1] AS genre, f[2] AS sentiment, f[3] AS review_id, f[4:] AS tokens
    FROM (SELECT *, {fields("raw_line")} AS f FROM review_lines)
    WHERE len(f) >= 2)"""

NORMALIZED_REVIEWS = f"""{REVIEWS},
normalized AS (
    SELECT * EXCLUDE (text), {fields("regexp_replace(text, '[[:punct:]]', '', 'g')")} AS tokens
    FROM (SELECT * EXCLUDE (tokens), {lower("array_to_string(tokens, ' ')")} AS text FROM reviews))"""

ENTITIES = f"""
entities AS (
    SELECT line_id, f[1] AS word, f[2] AS tag
    FROM (SELECT *, {fields("raw_line")} AS f FROM entity_lines)
    WHERE len(f) >= 2)"""

COMPOUNDS = f"""
compounds AS (
    SELECT line_id, corpus, f[1] AS word1, f[2] AS word2, if(corpus = 'train', f[3], NULL) AS label
    FROM (SELECT *, string_split(regexp_replace(raw_line, '^[{SPACE}]+|[{SPACE}]+$', '', 'g'), chr(9)) AS f
          FROM compound_lines)
    WHERE len(f) >= if(corpus = 'train', 3, 2))"""

LEXICON = f"""
lexicon AS (
    SELECT word, first(tag ORDER BY n DESC, tag) AS tag, sum(n)::BIGINT AS n, max(n) AS n_tag
    FROM (
        SELECT {lower("token")} AS word, tag, count(*) AS n
        FROM (SELECT unnest(tokens) AS token, unnest(tags) AS tag FROM tagged_sentences WHERE len(tokens) = len(tags))
        WHERE token IS NOT NULL AND tag IS NOT NULL
        GROUP BY ALL)
    GROUP BY word)"""

TAGGED_REVIEWS = f"""{NORMALIZED_REVIEWS}, {LEXICON},
tagged AS (
    SELECT line_id, corpus, coalesce(t.tokens, []) AS tokens, coalesce(n_unknown, 0)::INT AS n_unknown
    FROM normalized LEFT JOIN (
        SELECT line_id, list(word || '_POS-' || coalesce(tag, 'NN') ORDER BY place) AS tokens,
               count(*) - count(tag) AS n_unknown
        FROM (SELECT line_id, unnest(tokens) AS word, generate_subscripts(tokens, 1) AS place FROM normalized)
        LEFT JOIN lexicon USING (word)
        GROUP BY line_id) t USING (line_id))"""

ARTICLE_TOKENS = r"""
article_tokens AS (
    SELECT row_id, len(words)::INT AS n_words, list_filter(words, lambda w: NOT list_contains(stop_list, w)) AS tokens
    FROM (SELECT row_id, regexp_extract_all(coalesce(text, ''), '[\pL\pN_]{2,}') AS words,
                 (SELECT coalesce(list(word), []) FROM stop_words) AS stop_list
          FROM articles))"""

COMPLETE_ARTICLES = "complete AS (SELECT * FROM articles WHERE COLUMNS(*) IS NOT NULL)"

ARTICLE_NGRAMS = f"""{ARTICLE_TOKENS}, {COMPLETE_ARTICLES},
article_ngrams AS ({ngrams("(SELECT row_id, corpus, tokens FROM complete JOIN article_tokens USING (row_id))")})"""

INGESTED_VECTORS = """
delivered AS (
    SELECT file_id, word, value::DOUBLE[] AS vector
    FROM (
        SELECT file_id, word, arg_max(value, place) AS value
        FROM (SELECT file_id, unnest(words) AS word, unnest(lists) AS value, generate_subscripts(words, 1) AS place
              FROM (SELECT file_id, json_keys(object) AS words, json_extract(object, '$.*') AS lists
                    FROM (SELECT file_id, if(json_valid(payload), payload, '{}') AS object FROM vector_files)))
        GROUP BY ALL)
    WHERE regexp_full_match(value::VARCHAR, '\\[[-+.,0-9eE]+\\]') AND json_array_length(value) = 50
      AND list_bool_and(list_transform(try_cast(value AS DOUBLE[]), lambda x: isfinite(x))))"""

CURRENT_PREDICTIONS = """
current_guesses AS (
    SELECT * FROM run_guesses
    QUALIFY row_number() OVER (PARTITION BY run_id, task, row_id ORDER BY guess_id DESC) = 1),
answered AS (SELECT * FROM current_guesses WHERE gold IS NOT NULL AND guess IS NOT NULL),
paired AS (
    SELECT run_id, row_id,
           max(gold) FILTER (task = 'hyperp') AS flag_gold, max(guess) FILTER (task = 'hyperp') AS flag_guess,
           max(gold) FILTER (task = 'bias') AS bias_gold, max(guess) FILTER (task = 'bias') AS bias_guess
    FROM current_guesses GROUP BY ALL)"""

SCORE_ARGMAX = "if(list_max(scores) IS NULL, NULL, list_position(scores, list_max(scores)) - 1)::INT"
