"""Pairwise significance testing of runs, using McNemar's exact test on the items both runs scored."""

import math
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexigrade.operators.joins import lookup_join
from lexigrade.runtime.storage import materialize

# Items scored by more runs than this are salted to spread their comparisons across tasks.
RUNS_PER_BUCKET = 256

MIN_P_VALUE = 1e-300

_ITEM_KEY = ["task", "row_id"]


def compare_runs(
    outcomes: DataFrame, runs_per_stripe: int = RUNS_PER_BUCKET
) -> DataFrame:
    """Run McNemar's exact test for each ``task`` and pair of runs that share at least one item.

    ``outcomes`` has one row per ``run_id``, ``task`` and ``row_id``. Of a pair's ``n`` shared items, ``only_a`` and
    ``only_b`` count those that are correct (``right``) in that run only, and ``p_value`` is the two-sided p-value under
    the null hypothesis of equal accuracy. Pairs come from a self-join on the item key that is aggregated directly.
    """
    materialized = materialize(outcomes.select(*_ITEM_KEY, "run_id", "right"))
    bucket_counts = materialized.groupBy(*_ITEM_KEY).agg(
        F.ceil(F.count("*") / runs_per_stripe).alias("stripes")
    )
    with_bucket_counts = lookup_join(
        materialized, materialize(bucket_counts.filter("stripes > 1")), _ITEM_KEY
    ).fillna({"stripes": 1})
    salted = with_bucket_counts.selectExpr(
        *_ITEM_KEY,
        "pmod(xxhash64(run_id), stripes) AS stripe",
        "run_id AS run_a",
        "`right` AS a"
    )
    replicated = with_bucket_counts.selectExpr(
        *_ITEM_KEY,
        "explode(sequence(0, stripes - 1)) AS stripe",
        "run_id AS run_b",
        "`right` AS b"
    )
    pairs = salted.join(replicated.hint("merge"), [*_ITEM_KEY, "stripe"]).filter(
        "run_a < run_b"
    )
    a, b = F.col("a"), F.col("b")
    pair_stats = pairs.groupBy("task", "run_a", "run_b").agg(
        F.count("*").alias("n"),
        (F.count_if(a) / F.count("*")).alias("accuracy_a"),
        (F.count_if(b) / F.count("*")).alias("accuracy_b"),
        F.count_if(a & ~b).alias("only_a"),
        F.count_if(b & ~a).alias("only_b"),
    )

    @F.arrow_udf("double")
    def compute_p_values(only_a: pa.Array, only_b: pa.Array) -> pa.Array:
        return pa.array(
            map(cache(sign_test), only_a.to_pylist(), only_b.to_pylist()), pa.float64()
        )

    return pair_stats.withColumn("p_value", compute_p_values("only_a", "only_b"))


def sign_test(wins: int, losses: int) -> float:
    """Return the two-sided sign test p-value: twice the smaller tail of Binomial(wins + losses, 0.5), capped at 1."""
    min_count, max_count = sorted((wins, losses))
    if max_count - min_count <= 1:
        return 1.0
    # Each term is the previous one times a ratio. Terms beyond twelve standard deviations no longer affect the sum.
    steps = np.arange(min(min_count, 6 * math.isqrt(wins + losses) + 6))
    relative_tail = 1 + np.cumprod((min_count - steps) / (max_count + 1 + steps)).sum()
    p_value = math.exp(
        _binomial_log_pmf(min_count, max_count) + math.log(2 * relative_tail)
    )
    return min(p_value, 1.0) if p_value >= MIN_P_VALUE else 0.0


def _binomial_log_pmf(successes: int, failures: int) -> float:
    """Return the binomial log-PMF for p = 0.5, in a form that is numerically stable at any size (Loader, 2000)."""
    if not successes:
        return -failures * math.log(2)
    n = successes + failures
    deviance = successes * math.log1p(
        (successes - failures) / n
    ) + failures * math.log1p((failures - successes) / n)
    correction = (
        _stirling_error(n) - _stirling_error(successes) - _stirling_error(failures)
    )
    return correction - deviance + math.log(n / (math.tau * successes * failures)) / 2


def _stirling_error(n: int) -> float:
    if n < 100:
        return math.lgamma(n + 1) - (n * math.log(n) - n + math.log(math.tau * n) / 2)
    return 1 / (12 * n) - 1 / (360 * n**3) + 1 / (1260 * n**5)
