"""DuckDB SQL equivalents of the streaming queries' final results."""

from lexigrade.plans.bayes_sql import FITTED_PRIORS, NAIVE_BAYES, REVIEW_TERMS
from lexigrade.plans.inputs_sql import CURRENT_PREDICTIONS, REVIEWS

TEST_TOPICS = f"""
WITH {REVIEW_TERMS}, {FITTED_PRIORS},
examples AS (
    SELECT 0 AS trial, line_id AS id, corpus = 'train' AS trains, corpus = 'test' AS scored, genre AS gold
    FROM reviews),
{NAIVE_BAYES}
SELECT id AS line_id, guess AS predicted, probability FROM winners"""

SENTIMENT_LIKELIHOODS = f"""
WITH {REVIEWS},
training AS (SELECT sentiment AS label, tokens FROM reviews WHERE corpus = 'train'),
counts AS (SELECT label, term, count(*) AS n FROM (SELECT label, unnest(tokens) AS term FROM training) GROUP BY ALL)
SELECT label, term, n, n_reviews,
       ln((n + 1) / (sum(n) OVER (PARTITION BY label) + (SELECT count(DISTINCT term) FROM counts))) AS log_likelihood
FROM counts JOIN (SELECT label, count(*) AS n_reviews FROM training GROUP BY ALL) USING (label)"""

LATEST_PREDICTIONS = f"WITH {CURRENT_PREDICTIONS} SELECT run_id, task, row_id, guess_id, gold, guess FROM current_guesses"

DAILY_ACCURACY = """
SELECT run_id, task, scored_at::DATE AS scored_on, count(*) AS n, count(*) FILTER (gold = guess) AS n_correct,
       avg((gold = guess)::INT) AS accuracy
FROM (SELECT DISTINCT * FROM run_guesses)
WHERE gold IS NOT NULL AND guess IS NOT NULL AND scored_at IS NOT NULL
GROUP BY ALL"""
