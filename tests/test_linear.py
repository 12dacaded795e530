"""Test the distributed solver against exact dual solvers on dense matrices."""

import random
import tracemalloc
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from lexigrade.models.linear import (
    HINGE,
    LOGISTIC,
    SQUARED_HINGE,
    LinearTask,
    NotConverged,
    fit_linear,
    load_model,
    model,
    search,
    validation,
)
from lexigrade.plans import linear
from lexigrade.runtime.blocks import Blocks
from lexigrade.sources.tables import create_local_table
from tests import brute_force
from tests.support import LARGE_TABLE_CONF, session_settings, collect_sorted_tuples

SCHEMA = "id bigint, part int, gold string, tokens array<string>"
FEATURE_BLOCKS = ("count", "tfidf")


@pytest.fixture(scope="module")
def corpus():
    """Generate Zipf-distributed, label-correlated text, plus empty documents and duplicates with conflicting labels."""
    rng, rows = random.Random(0), []
    for doc_id in range(150):
        gold = rng.choice("ab")
        ranks = [int(rng.paretovariate(0.35)) for _ in range(rng.randint(1, 25))]
        rows.append(
            (
                doc_id,
                doc_id % 3,
                gold,
                [f"{rank}{gold if rng.random() < 0.15 else ''}" for rank in ranks],
            )
        )
    return rows + [
        (150, 0, "a", []),
        (151, 2, "b", []),
        (152, 0, "b", rows[0][3]),
        (153, 0, "a", rows[0][3]),
        (154, 2, "a", rows[2][3]),
    ]


@pytest.fixture(autouse=True)
def several_blocks(monkeypatch):
    monkeypatch.setattr(model, "SMALLEST_BLOCK", 15_000)


def build_feature_matrix(corpus, task):
    term_counts = [Counter(tokens) for *_, tokens in corpus]
    train_mask = np.array([part in task.parts for _, part, *_ in corpus])
    doc_freq = Counter(
        term
        for document, is_train in zip(term_counts, train_mask)
        if is_train
        for term in document
    )
    vectors = {
        "count": [
            {term: n for term, n in document.items() if term in doc_freq}
            for document in term_counts
        ],
        "tfidf": [
            brute_force.tfidf(document, doc_freq, train_mask.sum())
            for document in term_counts
        ],
    }
    signs = np.array(
        [1.0 if gold == task.positive else -1.0 for _, _, gold, _ in corpus]
    )
    return (
        np.hstack(
            [
                brute_force.to_dense_matrix(vectors[block], doc_freq)
                for block in task.blocks
            ]
        ),
        train_mask,
        signs[train_mask],
    )


def newton_margins(corpus, task, loss):
    features, train_mask, signs = build_feature_matrix(corpus, task)
    gram = (features @ features[train_mask].T + 1) * signs
    signed_gram = gram[train_mask] * signs[:, None]
    multipliers = np.zeros(len(signs))
    for _ in range(100):
        margins = signed_gram @ multipliers
        if loss is LOGISTIC:
            neg_gradient = 1 / (1 + np.exp(margins))
            curvature = neg_gradient * (1 - neg_gradient)
        else:
            neg_gradient = 2 * np.maximum(1 - margins, 0)
            curvature = 2.0 * (margins < 1)
        jacobian = np.eye(len(signs)) + task.cost * curvature[:, None] * signed_gram
        multipliers += (
            np.linalg.solve(jacobian, task.cost * neg_gradient - multipliers) / 2
        )
    return gram @ multipliers


def smo_margins(gram, train_mask, signs, cost):
    coefficients, intercept = solve_smo(gram[train_mask], signs, cost)
    return gram @ coefficients + intercept


def solve_smo(gram, signs, cost):
    """Minimize hinge loss with an unregularized intercept by updating the maximal violating pair (Platt, 1998)."""
    coefficients = np.zeros(len(signs))
    lower = np.minimum(signs * cost, 0)
    upper = np.maximum(signs * cost, 0)
    while True:
        neg_gradient = signs - gram @ coefficients
        i = np.where(coefficients < upper - 1e-12, neg_gradient, -np.inf).argmax()
        j = np.where(coefficients > lower + 1e-12, neg_gradient, np.inf).argmin()
        if neg_gradient[i] - neg_gradient[j] < 1e-4:
            return coefficients, neg_gradient[i]
        unclipped_step = (neg_gradient[i] - neg_gradient[j]) / max(
            gram[i, i] + gram[j, j] - 2 * gram[i, j], 1e-9
        )
        step = min(
            unclipped_step, upper[i] - coefficients[i], coefficients[j] - lower[j]
        )
        coefficients[[i, j]] += step, -step


def collect_fitted_margins(fit):
    return np.array(
        [
            margins
            for _, margins in collect_sorted_tuples(fit.margins(), "id", "margins")
        ]
    ).T


@pytest.mark.parametrize(
    "loss", [LOGISTIC, SQUARED_HINGE], ids=["logistic", "squared_hinge"]
)
@pytest.mark.parametrize("head_weights", [12, 10_000], ids=["mostly_tail", "full_head"])
def test_smooth_losses_converge_to_optimum_for_each_task(
    spark, corpus, loss, head_weights
):
    tasks = [
        LinearTask("gold", "a", 0.3, parts=(0, 1)),
        LinearTask("gold", "b", 0.02, FEATURE_BLOCKS, parts=(1, 2)),
        LinearTask("gold", "a", 1.0, ("tfidf",), parts=(0,)),
    ]
    with session_settings(spark, LARGE_TABLE_CONF):
        fit = fit_linear(
            create_local_table(spark, corpus, SCHEMA),
            tasks,
            loss,
            tolerance=1e-5,
            head_weights=head_weights,
        )
    for task, margins in zip(tasks, collect_fitted_margins(fit), strict=True):
        np.testing.assert_allclose(
            margins, newton_margins(corpus, task, loss), atol=0.03
        )
        assert margins[2] == margins[154]


def test_duplicate_documents_do_not_cause_premature_convergence(spark, corpus):
    rng = random.Random(1)
    task = LinearTask("gold", "a", parts=(0, 1, 2))
    source_rows = [corpus[7]] * 200 + rng.choices(corpus[:20], k=250)
    duplicates = [
        (1000 + index, 0, rng.choice("aab"), row[3])
        for index, row in enumerate(source_rows)
    ]
    rows = [
        (*row[:3], list(brute_force.ngram_counts(row[3]).elements()))
        for row in corpus + duplicates
    ]
    fit = fit_linear(create_local_table(spark, rows, SCHEMA), [task], LOGISTIC)

    features, _, signs = build_feature_matrix(rows, task)
    best_margins = newton_margins(rows, task, LOGISTIC)
    best_weights = np.linalg.lstsq(
        np.column_stack([features, np.ones(len(rows))]), best_margins
    )[0]
    weights = np.array(
        [weight for (weight,) in collect_sorted_tuples(fit.model().weights(), "weight")]
    )
    objective = (
        weights @ weights / 2
        + LOGISTIC.value(signs * collect_fitted_margins(fit)[0]).sum()
    )
    assert objective < 1.01 * (
        best_weights @ best_weights / 2 + LOGISTIC.value(signs * best_margins).sum()
    )


def test_hinge_loss_does_not_regularize_intercept(spark, corpus):
    tasks = [
        LinearTask("gold", "a", cost, FEATURE_BLOCKS, parts=(0, 1)) for cost in (0.1, 5)
    ]
    fit = fit_linear(
        create_local_table(spark, corpus, SCHEMA), tasks, HINGE, tolerance=1e-3
    )
    for task, margins in zip(tasks, collect_fitted_margins(fit), strict=True):
        features, train_mask, signs = build_feature_matrix(corpus, task)
        np.testing.assert_allclose(
            margins,
            smo_margins(
                features @ features[train_mask].T, train_mask, signs, task.cost
            ),
            atol=0.03,
        )


def test_long_near_duplicates_with_conflicting_labels_converge_in_thirty_sweeps(
    spark, corpus
):
    rng, rows = random.Random(2), list(corpus)
    for group_id in range(5):
        tokens = [f"w{int(rng.paretovariate(0.2))}" for _ in range(1_500)]
        for variant, gold in enumerate("aba"[: 2 + group_id % 2]):
            rows.append(
                (
                    len(rows),
                    0,
                    gold,
                    [*tokens[:700], f"only{group_id}.{variant}", *tokens[701:]],
                )
            )
    task = LinearTask("gold", "a", 5, FEATURE_BLOCKS, parts=(0, 1))
    fit = fit_linear(
        create_local_table(spark, rows, SCHEMA), [task], HINGE, max_sweeps=30
    )

    features, train_mask, signs = build_feature_matrix(rows, task)
    gram = features[train_mask] @ features[train_mask].T
    dual_coef = solve_smo(gram, signs, task.cost)[0]
    weights = np.array(
        [
            row.weight
            for row in fit.model().weights().collect()
            if row.block in FEATURE_BLOCKS
        ]
    )
    objective = (
        weights @ weights / 2
        + task.cost
        * HINGE.value(signs * collect_fitted_margins(fit)[0, train_mask]).sum()
    )
    assert objective < 1.01 * (signs @ dual_coef - dual_coef @ gram @ dual_coef / 2)


def test_approximate_gaussian_kernel_is_close_to_exact(spark, corpus):
    tasks = [
        LinearTask("gold", "a", 5, FEATURE_BLOCKS, (0, 1), gamma)
        for gamma in ("scale", "auto", 0.004)
    ]
    fit = fit_linear(create_local_table(spark, corpus, SCHEMA), tasks, HINGE)
    features, train_mask, signs = build_feature_matrix(corpus, tasks[0])
    n_features = features.shape[1]
    gammas = [kernel.gamma for kernel in fit.kernels]
    assert gammas == pytest.approx(
        [1 / (n_features * features[train_mask].var()), 1 / n_features, 0.004], rel=1e-5
    )
    squared_distances = ((features[:, None] - features[train_mask]) ** 2).sum(axis=2)
    for gamma, margins in zip(gammas, collect_fitted_margins(fit)):
        exact_margins = smo_margins(
            np.exp(-gamma * squared_distances), train_mask, signs, 5
        )
        assert np.corrcoef(margins, exact_margins)[0, 1] > 0.95


def test_gaussian_kernel_learns_xor(spark):
    cases = [("a", []), ("b", ["x"]), ("b", ["y"]), ("a", ["x", "y"])] * 10
    rows = [(doc_id, 0, *case) for doc_id, case in enumerate(cases)]
    [margins] = collect_fitted_margins(
        fit_linear(
            create_local_table(spark, rows, SCHEMA),
            [LinearTask("gold", "a", gamma=1.0)],
            HINGE,
        )
    )
    assert [margin > 0 for margin in margins] == [gold == "a" for gold, _ in cases]


def test_reloaded_models_reproduce_fitted_margins(spark, corpus, tmp_path):
    documents = create_local_table(spark, corpus, SCHEMA)
    tasks = [
        LinearTask("gold", "a", 1, FEATURE_BLOCKS, (0, 1)),
        LinearTask("gold", "b", 0.1, FEATURE_BLOCKS, (0, 1)),
    ]
    tasks += [
        LinearTask("gold", "a", 3, FEATURE_BLOCKS, (0, 1), "scale"),
        LinearTask("gold", "a", 1, ("tfidf",), (1,), 0.5),
    ]
    fit = fit_linear(documents, tasks, HINGE, ngrams=(1, 2))
    for task_indices in ([2], [0, 1], [3]):
        fit.model(task_indices).save(str(tmp_path))
        reloaded = collect_sorted_tuples(
            load_model(spark, str(tmp_path)).margins(documents), "id", "margins"
        )
        np.testing.assert_allclose(
            [margins for _, margins in reloaded],
            collect_fitted_margins(fit)[task_indices].T,
            atol=1e-4,
        )


def test_raises_not_converged_at_sweep_limit(spark, corpus):
    with session_settings(spark, {model.MAX_SWEEPS: 1}), pytest.raises(NotConverged):
        fit_linear(
            create_local_table(spark, corpus, SCHEMA),
            [LinearTask("gold", "a", 5)],
            HINGE,
        )


def test_fit_is_independent_of_held_out_labels_and_row_order(spark, corpus):
    documents = create_local_table(spark, corpus, SCHEMA)
    masked_df = documents.withColumn(
        "gold", F.when(F.col("part") == 0, F.col("gold"))
    ).repartition(5)
    original_fit, masked_fit = (
        fit_linear(df, [LinearTask("gold", "a")], SQUARED_HINGE)
        for df in (documents, masked_df)
    )
    np.testing.assert_array_equal(
        collect_fitted_margins(original_fit), collect_fitted_margins(masked_fit)
    )


@pytest.mark.parametrize("loss", [LOGISTIC, HINGE], ids=["logistic", "hinge"])
@pytest.mark.parametrize(
    "rows, signs",
    [
        ([], []),
        ([(0, 1, "a", ["x"])], [0]),
        ([(0, 0, "a", []), (1, 0, "a", ["x"]), (2, 1, "b", ["y"])], [1, 1, 1]),
    ],
    ids=["no_documents", "no_training_documents", "one_class"],
)
def test_degenerate_corpora(spark, loss, rows, signs):
    fit = fit_linear(
        create_local_table(spark, rows, SCHEMA),
        [
            LinearTask(
                "gold",
                "a",
                blocks=FEATURE_BLOCKS,
                gamma="scale" if loss is HINGE else None,
            )
        ],
        loss,
    )
    assert np.sign(collect_fitted_margins(fit)).ravel().tolist() == signs


@pytest.mark.parametrize(
    "settings",
    [{"cost": 0}, {"blocks": ("counts",)}, {"gamma": "large"}, {"gamma": -1}],
)
def test_rejects_invalid_task_settings(settings):
    with pytest.raises(ValueError):
        LinearTask("gold", "a", **settings)


def test_near_zero_kernel_features_are_not_stored(spark):
    """With this narrow kernel, long documents with disjoint vocabularies are far from the origin and every landmark."""
    rows = [
        (doc_id, 0, "ab"[doc_id % 2], [f"w{doc_id}_{pos}" for pos in range(80)])
        for doc_id in range(300)
    ]
    fit = fit_linear(
        create_local_table(spark, rows, SCHEMA),
        [LinearTask("gold", "a", gamma=1.0)],
        HINGE,
    )
    assert all(
        (margins[0] > 0) == (gold == "a")
        for gold, margins in collect_sorted_tuples(fit.margins(), "gold", "margins")
    )
    assert (
        fit.solution.blocks.packed.rows.agg(F.sum(F.length("content"))).first()[0]
        < 300 * 256
    )


def test_head_weights_are_sent_from_driver_in_batches(spark, corpus, monkeypatch):
    create_df, row_counts = spark.createDataFrame, []
    fit = fit_linear(
        create_local_table(spark, corpus, SCHEMA),
        [LinearTask("gold", corpus[0][2])],
        LOGISTIC,
    )
    monkeypatch.setattr(
        spark,
        "createDataFrame",
        lambda rows, *args: row_counts.append(len(rows)) or create_df(rows, *args),
    )
    head = fit.solution.head["terms"][:, 0] * fit.solution.stretch
    head_terms_df = fit.model().terms.filter(F.col("term_id") < len(head))
    assert collect_sorted_tuples(head_terms_df, "term_id", "count_weights") == list(
        enumerate(head.tolist())
    )
    assert row_counts == [1] and len(head) > 1
    weights = np.arange(7_500.0).reshape(-1, 3)
    assert collect_sorted_tuples(model.build_head_table(spark, weights)) == list(
        enumerate(weights.tolist())
    )


@pytest.mark.parametrize(
    "query",
    [
        linear.article_grid_search_job,
        linear.score_saved_linear_model,
    ],
)
def test_fits_run_sequentially(spark, small_dir, monkeypatch, query):
    fit_calls = []

    def fail_fit(documents, tasks, *_):
        fit_calls.append(tasks)
        raise NotConverged

    monkeypatch.setattr(validation, "fit_linear", fail_fit)
    with pytest.raises(NotConverged):
        query(spark, small_dir)
    assert len(fit_calls) == 1


def set_slice_weights(monkeypatch, slice_weights):
    monkeypatch.setattr(search, "MAX_DRIVER_WEIGHTS", 0)
    monkeypatch.setattr(search, "SLICE_WEIGHTS", slice_weights)


def test_large_head_search_bounds_driver_memory(spark, monkeypatch):
    tokens_expr = "array_append(transform(sequence(0, 1999), place -> concat(id % 10, '_', place)), string(id)) AS tokens"
    documents = spark.range(60).selectExpr(
        "id", "0 AS part", "string(id % 10) AS gold", tokens_expr
    )
    df_class = type(documents)
    solve = model.solve
    collected_bytes = []
    peak_bytes = []
    to_arrow = df_class.toArrow

    def spy_to_arrow(df):
        collected_bytes.append((table := to_arrow(df)).nbytes)
        return table

    def profile_solve(*args):
        tracemalloc.start()
        solution = solve(*args)
        peak_bytes.append(tracemalloc.get_traced_memory()[1])
        tracemalloc.stop()
        return solution

    monkeypatch.setattr(model, "SMALLEST_BLOCK", 2**20)
    monkeypatch.setattr(model, "solve", profile_solve)
    monkeypatch.setattr(df_class, "toArrow", spy_to_arrow)
    fit = fit_linear(
        documents,
        [LinearTask("gold", str(label)) for label in range(60)],
        LOGISTIC,
        tolerance=np.inf,
    )
    head_bytes = fit.solution.head["terms"].nbytes
    assert head_bytes == 20_000 * 60 * 4
    assert peak_bytes[0] < 10 * head_bytes and sum(collected_bytes) < 1.5 * head_bytes


@pytest.mark.parametrize(
    "loss, tasks",
    [
        pytest.param(
            SQUARED_HINGE,
            [LinearTask("gold", "a", 0.02, FEATURE_BLOCKS, (0, 1))],
            id="squared_hinge",
        ),
        pytest.param(
            LOGISTIC,
            [LinearTask("gold", "a", 0.1), LinearTask("gold", "b", 0.001)],
            id="classes",
        ),
    ],
)
def test_sliced_search_matches_driver_search(spark, corpus, monkeypatch, loss, tasks):
    documents = create_local_table(spark, corpus, SCHEMA)
    expected = collect_fitted_margins(fit_linear(documents, tasks, loss))
    set_slice_weights(monkeypatch, 30)
    with session_settings(spark, {}, cores=1):
        np.testing.assert_allclose(
            collect_fitted_margins(fit_linear(documents, tasks, loss)),
            expected,
            atol=1e-4,
        )


def assert_same_first_sweep_in_slices(documents, tasks, monkeypatch):
    expected = collect_fitted_margins(
        fit_linear(documents, tasks, HINGE, tolerance=np.inf)
    )
    set_slice_weights(monkeypatch, 60)
    actual = collect_fitted_margins(
        fit_linear(documents, tasks, HINGE, tolerance=np.inf)
    )
    np.testing.assert_allclose(actual, expected, atol=1e-3)


def test_sliced_search_supports_kernel_features_and_unregularized_intercept(
    spark, corpus, monkeypatch
):
    tasks = [LinearTask("gold", "a", 1, FEATURE_BLOCKS, gamma="scale")]
    assert_same_first_sweep_in_slices(
        create_local_table(spark, corpus, SCHEMA), tasks, monkeypatch
    )


def test_sliced_search_warm_starts_from_lowest_cost(spark, corpus, monkeypatch):
    tasks = [LinearTask("gold", "a", cost, FEATURE_BLOCKS) for cost in (0.1, 0.3, 0.5)]
    assert_same_first_sweep_in_slices(
        create_local_table(spark, corpus, SCHEMA), tasks, monkeypatch
    )


def test_large_vocabulary_broadcasts_only_most_frequent_terms(
    spark, corpus, monkeypatch
):
    documents = create_local_table(spark, corpus, SCHEMA)
    tasks = [LinearTask("gold", "a", 0.1, FEATURE_BLOCKS, (0, 1))]
    full_broadcast_fit = fit_linear(
        documents, tasks, HINGE, ngrams=(1, 2), tolerance=np.inf
    )
    broadcast, row_counts = F.broadcast, []
    monkeypatch.setattr(
        F, "broadcast", lambda df: row_counts.append(df.count()) or broadcast(df)
    )
    monkeypatch.setattr("lexigrade.models.linear.design.MAX_BROADCAST_BYTES", 1_000)
    monkeypatch.setattr("lexigrade.models.linear.design.BROADCAST_TERMS", 10)
    partial_broadcast_fit = fit_linear(
        documents, tasks, HINGE, ngrams=(1, 2), tolerance=np.inf
    )
    assert row_counts == [10]
    np.testing.assert_array_equal(
        collect_fitted_margins(partial_broadcast_fit),
        collect_fitted_margins(full_broadcast_fit),
    )


def test_remaining_models_continue_on_driver_without_tail_features(
    spark, corpus, monkeypatch
):
    tasks = [
        LinearTask("gold", "a", 0.001, FEATURE_BLOCKS, gamma="scale"),
        LinearTask("gold", "b", 0.1, FEATURE_BLOCKS),
    ]
    documents = create_local_table(spark, corpus, SCHEMA)
    step = search.DriverSearch.step
    tail_counts = []
    expected = fit_linear(documents, tasks, SQUARED_HINGE, landmarks=4)

    def spy_step(self, blocks, stage):
        tail_counts.append(
            blocks.total(lambda block: {"n": "tail" in block or bool(block["dense"])})[
                "n"
            ]
        )
        step(self, blocks, stage)

    set_slice_weights(monkeypatch, 60)
    monkeypatch.setattr(
        search,
        "MAX_DRIVER_WEIGHTS",
        sum(weights.size for weights in expected.solution.head.values()) // 2,
    )
    monkeypatch.setattr(search.DriverSearch, "step", spy_step)
    actual = fit_linear(documents, tasks, SQUARED_HINGE, landmarks=4)
    assert tail_counts and not any(tail_counts)
    np.testing.assert_allclose(
        collect_fitted_margins(actual), collect_fitted_margins(expected), atol=1e-3
    )


def test_driver_collects_one_copy_of_landmarks(spark, corpus, monkeypatch):
    documents = create_local_table(spark, corpus, SCHEMA)
    collected = []
    to_arrow = type(documents).toArrow
    monkeypatch.setattr(
        type(documents),
        "toArrow",
        lambda df: collected.append(to_arrow(df)) or collected[-1],
    )
    fit = fit_linear(
        documents,
        [LinearTask("gold", "a", 1, FEATURE_BLOCKS, gamma="scale")],
        HINGE,
        tolerance=np.inf,
    )
    assert fit.solution.blocks.count > 1
    assert (
        max(table.nbytes for table in collected)
        < 1.1 * 4 * fit.kernels[0].landmarks.size
    )


def test_search_stays_distributed_after_exceeding_driver_byte_limits(
    spark, corpus, monkeypatch
):
    tasks = [
        LinearTask("gold", "a", 0.1, FEATURE_BLOCKS),
        LinearTask("gold", "b", 0.3, FEATURE_BLOCKS),
    ]
    documents = create_local_table(spark, corpus, SCHEMA)
    total = Blocks.total
    calls = []

    def spy_total(blocks, map_fn, point, large=False):
        calls.append((point["sweep"], large))
        return total(blocks, map_fn, point, large=large)

    monkeypatch.setattr(Blocks, "total", spy_total)
    expected = collect_fitted_margins(fit_linear(documents, tasks, LOGISTIC))
    n_first_sweep_calls = [sweep for sweep, _ in calls].count(0)
    assert calls[-1][0] > 1
    calls.clear()
    for limit_name in ("MAX_RECEIVED_BYTES", "MAX_UNSUMMED_BYTES"):
        monkeypatch.setattr(search, limit_name, 0, raising=False)
    monkeypatch.setattr(search, "SLICE_WEIGHTS", 60)
    np.testing.assert_allclose(
        collect_fitted_margins(fit_linear(documents, tasks, LOGISTIC)),
        expected,
        atol=1e-4,
    )
    assert calls == [(0, False), *[(0, True)] * (n_first_sweep_calls - 1), (1, True)]
