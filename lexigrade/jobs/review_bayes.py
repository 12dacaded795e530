"""Naive Bayes on raw review tokens: holdout evaluation, cross-validation and grid search."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexigrade.functions.arrays import literal_array
from lexigrade.functions.labels import GENRES
from lexigrade.functions.text import whitespace_tokens
from lexigrade.jobs.reports import (
    Tables,
    materialize_cells_with_baseline,
    build_metric_tables,
    materialize_confusion_cells,
)
from lexigrade.models.baseline import stratified_guess
from lexigrade.models.naive_bayes import (
    EQUAL,
    FITTED,
    NaiveBayes,
    Smoothing,
    explode_posteriors,
)
from lexigrade.operators import metrics
from lexigrade.operators.classes import class_counts
from lexigrade.operators.selection import first_best, mean_accuracies
from lexigrade.operators.splits import contiguous_folds, ordered_split, stratified_folds
from lexigrade.operators.terms import (
    tokenize_documents,
    estimate_ngram_count,
    term_counts,
    term_occurrences,
)
from lexigrade.operators.vocabulary import Vocabulary
from lexigrade.runtime.partitioning import (
    repartition_by_document,
    run_concurrently,
    ensure_parallelism,
)
from lexigrade.runtime.storage import materialize
from lexigrade.sources.corpora import parse_reviews
from lexigrade.sources.tables import (
    clear_stale_tables,
    create_local_table,
    write_tables,
)

# Maps each target to its prior type and confusion matrix labels. None uses the labels present in the data.
TARGETS = {"sentiment": (EQUAL, None), "genre": (FITTED, GENRES)}

SMOOTHING_GRID = tuple(
    Smoothing(alpha, prior_kind)
    for alpha in (0.1, 1.0)
    for prior_kind in (EQUAL, FITTED)
)


def run(
    lines: DataFrame,
    output: str,
    target: str = "sentiment",
    tfidf: bool = False,
    seed: int = 0,
) -> Tables:
    """Train a ``target`` classifier on the first 75% of the reviews and evaluate on the rest against a random baseline.

    A count-based model is also saved under ``model`` for scoring new reviews.
    """
    prior_kind, matrix_labels = TARGETS[target]
    reviews, rejected = parse_reviews(lines)
    documents = ordered_split(
        reviews.select("line_id", F.col(target).alias("gold"), "text"), "line_id"
    )
    is_train = F.col("side") == "train"
    features = (
        _build_tfidf_features(documents)
        if tfidf
        else build_token_features(documents, "line_id")
    )
    model = NaiveBayes.fit(features.filter(is_train), documents.filter(is_train))
    keep_cols = ["line_id", "side", "gold"]
    smoothing = Smoothing(1.0, prior_kind)
    scored, class_sizes = run_concurrently(
        lines.sparkSession,
        lambda: materialize(
            model.predict(features, keep_cols, smoothing, posteriors=True)
        ),
        lambda: class_counts(documents.filter(is_train), "gold"),
    )

    holdout = scored.filter(~is_train)
    cells = materialize_cells_with_baseline(
        holdout, "bayes", stratified_guess(class_sizes, "line_id", seed)
    )
    model_cells = cells.filter(F.col("model") == "bayes").drop("model")
    shares = metrics.class_shares(holdout.select(F.col("gold").alias(target)), [target])
    tables = {
        "predictions": holdout.select("line_id", "gold", "predicted", "probability"),
        "posteriors": explode_posteriors(scored, ["line_id", "side"]),
        "class_scores": metrics.class_scores(model_cells),
        "confusion": metrics.confusion_matrix(model_cells, labels=matrix_labels),
        "class_shares": (
            shares.filter(F.col("label").isin(*matrix_labels))
            if matrix_labels
            else shares
        ),
        "quarantine": rejected,
    }
    model_tables = {f"model/{name}": table for name, table in model.tables().items()}
    if tfidf:
        clear_stale_tables(model_tables, output)
    else:
        tables |= model_tables
    return write_tables(tables | build_metric_tables(cells, ["model"]), output)


def predict_holdout(
    documents: DataFrame, key: str, posteriors: bool = False
) -> DataFrame:
    """Fit on the first 75% of a DataFrame with ``gold`` and ``text`` columns, and predict the rest.

    With ``posteriors``, both the train and test splits are scored for every class.
    """
    split_df = ordered_split(documents, key)
    is_train = F.col("side") == "train"
    features = build_token_features(split_df, key)
    model = NaiveBayes.fit(features.filter(is_train), split_df.filter(is_train))
    features_to_score = features if posteriors else features.filter(~is_train)
    return model.predict(
        features_to_score, [key, "side", "gold"], posteriors=posteriors
    )


def cross_validate(
    documents: DataFrame,
    key: str,
    folds: int = 10,
    smoothing: Smoothing = Smoothing(1.0, EQUAL),
) -> DataFrame:
    """Return the accuracy and vocabulary size for each contiguous fold, plus the unweighted mean accuracy."""
    model, cells = _cross_validate_grid(
        contiguous_folds(documents, key, folds), key, folds, [smoothing]
    )
    fold_accuracy = metrics.accuracy(cells, ["fold_no"])
    n_terms = F.get(literal_array(model.n_terms, "bigint"), "fold_no")
    mean_accuracy = fold_accuracy.agg(F.avg("accuracy")).scalar()
    fold_metrics = fold_accuracy.withColumns(
        {"n_terms": n_terms, "mean_accuracy": mean_accuracy}
    )
    return fold_metrics.select(
        "fold_no", "n", "n_correct", "n_terms", "accuracy", "mean_accuracy"
    )


def grid_search(
    train: DataFrame,
    test: DataFrame,
    key: str,
    grid: Sequence[Smoothing] = SMOOTHING_GRID,
    folds: int = 5,
) -> DataFrame:
    """Tune smoothing by stratified cross-validation on ``train``, then refit and score the best model on ``test``."""
    spark = train.sparkSession
    (_, cells), final_model = run_concurrently(
        spark,
        lambda: _cross_validate_grid(
            stratified_folds(train, key, "gold", folds), key, folds, grid
        ),
        lambda: NaiveBayes.fit(build_token_features(train, key), train),
    )
    cv_scores = mean_accuracies(cells, len(grid))
    best_idx = first_best(cv_scores)
    predictions = final_model.predict(
        build_token_features(test, key), [key, "gold"], grid[best_idx]
    )
    test_accuracy = (
        metrics.accuracy(metrics.confusion_counts(predictions)).first().accuracy
    )
    rows = [
        (
            smoothing.alpha,
            smoothing.prior_kind,
            cv_score,
            idx == best_idx,
            test_accuracy if idx == best_idx else None,
        )
        for idx, (smoothing, cv_score) in enumerate(zip(grid, cv_scores))
    ]
    schema = "alpha double, prior_kind string, mean_accuracy double, best boolean, test_accuracy double"
    return create_local_table(spark, rows, schema)


def build_token_features(documents: DataFrame, key: str) -> DataFrame:
    """Return one row per whitespace token in ``text``. Naive Bayes only sums them, so no pre-aggregation is needed."""
    return term_occurrences(
        tokenize_documents(ensure_parallelism(documents, key), whitespace_tokens)
    )


def _build_tfidf_features(documents: DataFrame) -> DataFrame:
    is_train = F.col("side") == "train"
    repartitioned = repartition_by_document(
        documents, "line_id", n_rows=estimate_ngram_count(documents)
    )
    counts = term_counts(tokenize_documents(repartitioned, whitespace_tokens))
    vocabulary = Vocabulary.fit(
        counts.filter(is_train), documents.filter(is_train).count()
    )
    weighted = vocabulary.tfidf(counts, "line_id", keep_unknown=True)
    return materialize(weighted.select("line_id", "side", "gold", "term", "weight"))


def _cross_validate_grid(
    folds_df: DataFrame, key: str, folds: int, grid: Sequence[Smoothing]
) -> tuple[NaiveBayes, DataFrame]:
    features = build_token_features(folds_df, key)
    model = NaiveBayes.fit_held_out(features, folds_df, folds)
    return model, materialize_confusion_cells(
        model.predict_each(features, [key, "fold_no", "gold"], grid),
        ["candidate", "fold_no"],
    )
