"""DuckDB SQL equivalents of the dataset split queries."""

from lexigrade.plans.inputs_sql import COMPOUNDS, REVIEWS, train_test_split_sql, lower

REVIEW_SPLITS = f"""
WITH {REVIEWS}
SELECT line_id, row_number() OVER (ORDER BY line_id) - 1 AS pos, {train_test_split_sql("line_id")} AS side
FROM reviews"""

COMPOUND_SPLITS = f"""
WITH {COMPOUNDS}
SELECT line_id, row_number() OVER (ORDER BY line_id) - 1 AS pos,
       if(row_number() OVER (ORDER BY line_id DESC) <= 3066, 'dev', 'train') AS side
FROM compounds WHERE corpus = 'train'"""

CONTIGUOUS_FOLDS = f"""
WITH {REVIEWS}
SELECT line_id, (ntile(10) OVER (ORDER BY line_id) - 1)::INT AS fold_no FROM reviews WHERE corpus = 'train'"""

STRATIFIED_FOLDS = f"""
WITH {REVIEWS}
SELECT *, (ntile(5) OVER (PARTITION BY label ORDER BY line_id) - 1)::INT AS fold_no
FROM (SELECT line_id, {lower("sentiment")} AS label FROM reviews WHERE corpus = 'train')"""

HELD_OUT_SHARES = f"""
WITH {REVIEWS},
held_out AS (SELECT * FROM reviews QUALIFY {train_test_split_sql("line_id")} = 'test')
SELECT task, label, count(*) AS n, count(*) / (SELECT count(*) FROM held_out) AS class_share
FROM (SELECT unnest(['genre', 'sentiment']) AS task, unnest([genre, sentiment]) AS label FROM held_out)
GROUP BY task, label"""
