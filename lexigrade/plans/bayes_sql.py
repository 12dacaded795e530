"""DuckDB reference SQL for the Naive Bayes queries."""

from lexigrade.plans.evaluation_sql import class_scores_sql
from lexigrade.plans.inputs_sql import (
    ARTICLE_NGRAMS,
    REVIEWS,
    fields,
    train_test_split_sql,
    lower,
)

# Fits and applies one model per ``trial``. Expects the CTEs ``examples`` (trial, id, trains, scored, gold), ``counts``
# (id, term, n) and ``settings`` (alpha, prior_kind), and defines ``posteriors`` and ``winners``.
_FIT_AND_SCORE = """
masses AS (
    SELECT trial, gold AS label, term, sum(n) AS k FROM examples JOIN counts USING (id) WHERE trains GROUP BY ALL),
vocabulary AS (SELECT DISTINCT trial, term FROM masses),
sizes AS (SELECT trial, count(*) AS n_terms FROM vocabulary GROUP BY ALL),
classes AS (
    SELECT *, members / sum(members) OVER (PARTITION BY trial) AS share, count(*) OVER (PARTITION BY trial) AS n_classes
    FROM (SELECT trial, gold AS label, count(*) AS members FROM examples WHERE trains GROUP BY ALL)
    LEFT JOIN (SELECT trial, label, sum(k) AS t FROM masses GROUP BY ALL) USING (trial, label)
    LEFT JOIN sizes USING (trial)),
evidence AS (
    SELECT trial, id, label, alpha, sum(n * ln((coalesce(k, 0) + alpha) / (coalesce(t, 0) + alpha * n_terms))) AS logs
    FROM (SELECT trial, id FROM examples WHERE scored) JOIN counts USING (id) JOIN vocabulary USING (trial, term)
    JOIN classes USING (trial) LEFT JOIN masses USING (trial, label, term), (SELECT DISTINCT alpha FROM settings)
    GROUP BY ALL),
scores AS (
    SELECT trial, id, trains, gold, label, alpha, prior_kind,
           ln(if(prior_kind = 'equal', 1 / n_classes, share)) + coalesce(logs, 0) AS score
    FROM (FROM examples JOIN classes USING (trial), settings WHERE scored)
    LEFT JOIN evidence USING (trial, id, label, alpha)),
posteriors AS (
    SELECT *, exp(behind) / sum(exp(behind)) OVER (PARTITION BY trial, id, alpha, prior_kind) AS probability
    FROM (SELECT *, score - max(score) OVER (PARTITION BY trial, id, alpha, prior_kind) AS behind FROM scores)),
winners AS (
    SELECT trial, id, alpha, prior_kind, gold, min(label) AS guess, arg_min(probability, label) AS probability
    FROM posteriors WHERE behind >= -1e-9 GROUP BY ALL)"""

NAIVE_BAYES = f"counts AS (SELECT id, term, count(*) AS n FROM terms GROUP BY ALL), {_FIT_AND_SCORE}"

REVIEW_TERMS = (
    f"{REVIEWS}, terms AS (SELECT line_id AS id, unnest(tokens) AS term FROM reviews)"
)
FITTED_PRIORS = "settings AS (SELECT 1::DOUBLE AS alpha, 'fitted' AS prior_kind)"
_EQUAL_PRIORS = "settings AS (SELECT 1::DOUBLE AS alpha, 'equal' AS prior_kind)"


def _ordered_split_examples(
    source: str, key: str, label_col: str, score_predicate: str = "NOT trains"
) -> str:
    return f"""examples AS (
    SELECT *, {score_predicate} AS scored
    FROM (SELECT 0 AS trial, {key} AS id, {train_test_split_sql(key)} = 'train' AS trains, {label_col} AS gold
          FROM {source}))"""


HELD_OUT_SENTIMENTS = f"""
WITH {REVIEW_TERMS}, {_ordered_split_examples("reviews", "line_id", "sentiment")}, {_EQUAL_PRIORS}, {NAIVE_BAYES}
SELECT id AS line_id, gold, guess AS predicted, probability FROM winners"""

HELD_OUT_SENTIMENTS_BY_TFIDF = f"""
WITH {REVIEW_TERMS}, {_ordered_split_examples("reviews", "line_id", "sentiment")}, {_EQUAL_PRIORS},
rarity AS (
    SELECT term, ln(((SELECT count(*) FROM examples WHERE trains) + 1) / (count(DISTINCT id) + 1)) + 1 AS idf
    FROM terms JOIN examples USING (id) WHERE trains GROUP BY term),
counts AS (
    SELECT id, term, raw / sqrt(sum(raw * raw) OVER (PARTITION BY id)) AS n
    FROM (SELECT id, term, sum(idf) AS raw FROM terms JOIN rarity USING (term) GROUP BY ALL)),
{_FIT_AND_SCORE}
SELECT id AS line_id, gold, guess AS predicted, probability FROM winners"""

HELD_OUT_TOPIC_SCORES = f"""
WITH {REVIEW_TERMS}, {_ordered_split_examples("reviews", "line_id", "genre")}, {FITTED_PRIORS}, {NAIVE_BAYES}
{class_scores_sql("winners")}"""

TOPIC_POSTERIORS = f"""
WITH {REVIEW_TERMS}, {_ordered_split_examples("reviews", "line_id", "genre", "true")}, {FITTED_PRIORS}, {NAIVE_BAYES}
SELECT id AS line_id, label, if(trains, 'train', 'test') AS side,
       if(probability < 1e-300, 0, probability) AS probability
FROM posteriors"""

HELD_OUT_LANGUAGE_SCORES = f"""
WITH terms AS (SELECT doc_id AS id, unnest({fields("text")}) AS term FROM documents),
{_ordered_split_examples("documents WHERE lang IS NOT NULL", "doc_id", "lang")}, {FITTED_PRIORS}, {NAIVE_BAYES}
{class_scores_sql("winners")}"""

SENTIMENT_FOLD_ACCURACY = f"""
WITH {REVIEW_TERMS}, {_EQUAL_PRIORS},
examples AS (
    SELECT trial, id, fold <> trial AS trains, fold = trial AS scored, gold
    FROM (SELECT line_id AS id, {lower("sentiment")} AS gold, ntile(10) OVER (ORDER BY line_id) - 1 AS fold
          FROM reviews WHERE corpus = 'train'), range(10) trials(trial)),
{NAIVE_BAYES}
SELECT trial::INT AS fold_no, n, n_correct, coalesce(n_terms, 0) AS n_terms, n_correct / n AS accuracy,
       avg(n_correct / n) OVER () AS mean_accuracy
FROM (SELECT trial, count(*) AS n, count(*) FILTER (gold = guess) AS n_correct FROM winners GROUP BY ALL)
LEFT JOIN sizes USING (trial)"""

SMOOTHING_ACCURACY = f"""
WITH {REVIEW_TERMS},
settings AS (
    SELECT unnest([0.1, 0.1, 1, 1])::DOUBLE AS alpha, unnest(['equal', 'fitted', 'equal', 'fitted']) AS prior_kind),
examples AS (
    SELECT trial, id, fold NOT IN (trial, 5) AS trains, fold = trial AS scored, gold
    FROM (SELECT *, if(corpus = 'test', 5, ntile(5) OVER (PARTITION BY corpus, gold ORDER BY id) - 1) AS fold
          FROM (SELECT line_id AS id, corpus, {lower("genre")} AS gold FROM reviews)), range(6) trials(trial)),
{NAIVE_BAYES},
candidates AS (
    SELECT alpha, prior_kind, avg(accuracy) FILTER (trial < 5) AS mean_accuracy,
           max(accuracy) FILTER (trial = 5) AS tested
    FROM (SELECT alpha, prior_kind, trial, avg((gold = guess)::INT) AS accuracy FROM winners GROUP BY ALL)
    GROUP BY ALL)
SELECT * EXCLUDE (tested), if(best, tested, NULL) AS test_accuracy
FROM (SELECT *, row_number() OVER (ORDER BY round(mean_accuracy, 9) DESC, alpha, prior_kind) = 1 AS best
      FROM candidates)"""

PAIRED_ARTICLE_LABELS = f"""
WITH {ARTICLE_NGRAMS}, {FITTED_PRIORS},
terms AS (SELECT row_id AS id, term FROM article_ngrams),
examples AS (
    SELECT unnest([0, 1]) AS trial, row_id AS id, corpus = 'train' AS trains, corpus = 'test' AS scored,
           unnest([if(hyperp, 'True', 'False'), bias]) AS gold
    FROM complete),
{NAIVE_BAYES}
SELECT id AS row_id, string_agg(gold, ' ' ORDER BY trial) AS gold, string_agg(guess, ' ' ORDER BY trial) AS predicted
FROM winners GROUP BY id"""
