"""Check the sign test against exact arithmetic, and pairwise comparisons on an item scored by every run."""

import math
from fractions import Fraction
from itertools import combinations, product

import pytest

from lexigrade.operators.significance import compare_runs, sign_test
from tests.support import collect_sorted_tuples


def test_p_values_are_exact_for_small_and_large_counts():
    for wins, losses in [
        *product(range(30), repeat=2),
        (99, 140),
        (700, 800),
        (1, 990),
        (0, 997),
        (300, 2_200),
    ]:
        tail_count = sum(
            math.comb(wins + losses, k) for k in range(min(wins, losses) + 1)
        )
        exact_p_value = float(min(Fraction(2 * tail_count, 2 ** (wins + losses)), 1))
        assert sign_test(wins, losses) == pytest.approx(
            exact_p_value * (exact_p_value >= 1e-300), rel=1e-10, abs=0
        )
    # For a trillion trials, the normal approximation with continuity correction is accurate to twelve digits.
    normal_approx = math.erfc((2 * 10**6 - 1) / math.sqrt(2 * 10**12))
    assert sign_test(5 * 10**11 - 10**6, 5 * 10**11 + 10**6) == pytest.approx(
        normal_approx, rel=1e-8
    )


def test_each_run_pair_is_compared_once_for_hot_key(spark):
    outcomes_df = spark.range(30).selectExpr(
        "'bias' AS task", "7 AS row_id", "id AS run_id", "id % 2 = 0 AS `right`"
    )
    comparisons = collect_sorted_tuples(
        compare_runs(outcomes_df, runs_per_stripe=4), "run_a", "run_b", "n", "only_a"
    )
    assert comparisons == [
        (a, b, 1, a % 2 < b % 2) for a, b in combinations(range(30), 2)
    ]
