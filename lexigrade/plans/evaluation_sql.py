"""DuckDB reference SQL for the evaluation queries."""

from lexigrade.plans.inputs_sql import CURRENT_PREDICTIONS

SCORES = """
    if(n_correct = 0, 0, n_correct / n_predicted) AS precision_score,
    if(n_correct = 0, 0, n_correct / support) AS recall_score,
    if(n_correct = 0, 0, 2 / (n_predicted / n_correct + support / n_correct)) AS f1"""


def class_scores_sql(source: str, group_by: str = "") -> str:
    """Build SQL for per-class metrics from ``gold`` and ``guess``. Each ``group_by`` column needs a trailing comma."""
    return f"""
    SELECT *, {SCORES}
    FROM (SELECT {group_by} label, count(*) FILTER (gold = label) AS support, count(*) FILTER (guess = label) AS n_predicted,
                 count(*) FILTER (gold = guess) AS n_correct
          FROM (SELECT *, unnest(list_distinct([gold, guess])) AS label FROM {source})
          GROUP BY ALL)"""


_CLASS_SCORES = f"{CURRENT_PREDICTIONS}, classes AS ({class_scores_sql('answered', 'run_id, task,')})"
_MACRO_AVERAGES = (
    "avg(precision_score), avg(recall_score), avg(f1), sum(support)::BIGINT"
)
_WEIGHTED_AVERAGES = """
    sum(precision_score * support) / greatest(sum(support), 1), sum(recall_score * support) / greatest(sum(support), 1),
    sum(f1 * support) / greatest(sum(support), 1), sum(support)::BIGINT"""
_ACCURACY = "avg((gold = guess)::INT)"

ALIGNED_PREDICTIONS = f"""
WITH {CURRENT_PREDICTIONS}
SELECT run_id, p.row_id, article_id, flag_guess, bias_guess,
       CASE WHEN a.row_id IS NULL THEN 'no_article' WHEN flag_guess IS NULL THEN 'no_flag'
            WHEN bias_guess IS NULL THEN 'no_bias' ELSE 'ok' END AS status
FROM paired p LEFT JOIN articles a ON p.row_id = a.row_id"""

FOLD_ACCURACY = f"""
WITH {CURRENT_PREDICTIONS}
SELECT run_id, task, fold_no, count(*) AS n, count(*) FILTER (gold = guess) AS n_correct, {_ACCURACY} AS accuracy
FROM answered GROUP BY ALL"""

RUN_REPORTS = f"""
WITH {_CLASS_SCORES}
SELECT run_id, task, 'class' AS row_kind, label, precision_score, recall_score, f1, support FROM classes
UNION ALL SELECT run_id, task, 'macro', '', {_MACRO_AVERAGES} FROM classes GROUP BY ALL
UNION ALL SELECT run_id, task, 'weighted', '', {_WEIGHTED_AVERAGES} FROM classes GROUP BY ALL
UNION ALL SELECT run_id, task, 'accuracy', '', {_ACCURACY}, {_ACCURACY}, {_ACCURACY}, count(*)
          FROM answered GROUP BY ALL"""

RUN_AVERAGES = f"""
WITH {_CLASS_SCORES}
SELECT run_id, task, sum(support)::BIGINT AS n, sum(n_correct) / sum(support) AS accuracy, accuracy AS micro_f1,
       avg(f1) AS macro_f1, sum(f1 * support) / sum(support) AS weighted_f1
FROM classes GROUP BY run_id, task"""

FOLD_MEANS = f"""
WITH {CURRENT_PREDICTIONS}
SELECT run_id, task, count(*)::INT AS n_folds, avg(accuracy) AS mean_accuracy, avg(macro_f1) AS mean_macro_f1
FROM (SELECT run_id, task, fold_no, sum(n_correct) / sum(support) AS accuracy, avg(f1) AS macro_f1
      FROM ({class_scores_sql("answered", "run_id, task, fold_no,")}) WHERE fold_no IS NOT NULL GROUP BY ALL)
GROUP BY ALL"""

JOINT_REPORTS = f"""
WITH {CURRENT_PREDICTIONS},
joint AS (
    SELECT run_id, flag_gold || ' ' || bias_gold AS gold, flag_guess || ' ' || bias_guess AS guess
    FROM paired WHERE gold IS NOT NULL AND guess IS NOT NULL),
counts AS (
    SELECT run_id, label, count(*) FILTER (gold = label) AS support, count(*) FILTER (guess = label) AS n_predicted,
           count(*) FILTER (gold = label AND guess = label) AS n_correct
    FROM (SELECT *, unnest(['True left', 'True right', 'False left-center', 'False least', 'False right-center'])
                    AS label FROM joint)
    GROUP BY ALL),
classes AS (SELECT run_id, label, {SCORES}, support FROM counts)
SELECT * FROM classes
UNION ALL SELECT run_id, 'macro', {_MACRO_AVERAGES} FROM classes GROUP BY ALL
UNION ALL SELECT run_id, 'weighted', {_WEIGHTED_AVERAGES} FROM classes GROUP BY ALL
UNION ALL SELECT run_id, 'micro', {SCORES}, support
          FROM (SELECT run_id, sum(support)::BIGINT AS support, sum(n_predicted) AS n_predicted,
                       sum(n_correct) AS n_correct FROM counts GROUP BY ALL)
UNION ALL SELECT run_id, 'accuracy', {_ACCURACY}, {_ACCURACY}, {_ACCURACY}, count(*)
          FROM joint GROUP BY ALL"""

CONFUSION_MATRICES = f"""
WITH {_CLASS_SCORES}
SELECT run_id, task, gold, guess, count(guess_id) AS n
FROM (SELECT run_id, task, a.label AS gold, b.label AS guess FROM classes a JOIN classes b USING (run_id, task))
LEFT JOIN answered USING (run_id, task, gold, guess)
GROUP BY ALL"""

BIAS_DISTRIBUTIONS = f"""
WITH {CURRENT_PREDICTIONS},
biases AS (SELECT unnest(['left', 'left-center', 'least', 'right-center', 'right']) AS label),
kept AS (SELECT * FROM answered WHERE task = 'bias' AND gold IN (FROM biases) AND guess IN (FROM biases))
SELECT *, n / nullif(sum(n) OVER (PARTITION BY run_id, gold), 0) AS gold_share
FROM (SELECT run_id, gold, guess, count(guess_id) AS n
      FROM (SELECT DISTINCT run_id, a.label AS gold, b.label AS guess FROM kept, biases a, biases b)
      LEFT JOIN kept USING (run_id, gold, guess)
      GROUP BY ALL)"""

FREQUENT_ERRORS = f"""
WITH {CURRENT_PREDICTIONS}
SELECT run_id, task, gold, guess, count(*) AS n FROM answered WHERE gold <> guess GROUP BY ALL HAVING n > 2"""

MAJORITY_LABELS = f"""
WITH {CURRENT_PREDICTIONS}
SELECT task, row_id, first(guess ORDER BY n DESC, earliest) AS label, max(n) AS votes, sum(n)::BIGINT AS n_votes
FROM (SELECT task, row_id, guess, count(*) AS n, min(guess_id) AS earliest
      FROM current_guesses WHERE guess IS NOT NULL GROUP BY ALL)
GROUP BY ALL"""

PUBLISHER_ACCURACY = f"""
WITH {CURRENT_PREDICTIONS}
SELECT task, coalesce(publisher, '') AS publisher, count(*) AS n, count(DISTINCT row_id) AS n_articles,
       {_ACCURACY} AS accuracy
FROM answered JOIN articles USING (row_id)
GROUP BY ALL"""

PAIRED_RUNS = f"""
WITH {CURRENT_PREDICTIONS},
outcomes AS (SELECT task, row_id, run_id, gold = guess AS hit FROM answered),
counted AS (
    SELECT task, a.run_id AS run_a, b.run_id AS run_b, count(*) AS n,
           avg(a.hit::INT) AS accuracy_a, avg(b.hit::INT) AS accuracy_b,
           count(*) FILTER (a.hit AND NOT b.hit) AS only_a, count(*) FILTER (b.hit AND NOT a.hit) AS only_b
    FROM outcomes a JOIN outcomes b USING (task, row_id) WHERE a.run_id < b.run_id GROUP BY ALL),
splits AS (
    SELECT *, only_a + only_b AS tosses, unnest(range(least(only_a, only_b) + 1)) AS heads
    FROM (SELECT DISTINCT only_a, only_b FROM counted)),
tails AS (
    SELECT only_a, only_b,
           2 * sum(exp(lgamma(tosses + 1) - lgamma(heads + 1) - lgamma(tosses - heads + 1) - tosses * ln(2))) AS chance
    FROM splits GROUP BY ALL)
SELECT counted.*, if(chance < 1e-300, 0, least(chance, 1)) AS p_value FROM counted JOIN tails USING (only_a, only_b)"""
