"""Classification metrics.

Predictions are scanned once and aggregated into confusion counts: the number of rows ``n`` per group,
``gold`` label and ``predicted`` label. All metrics are derived from these counts. ``by`` names the
grouping columns, such as the model, run or fold. A zero denominator gives a score of 0.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lexigrade.functions.arrays import literal_array

SCORE_COLUMNS = ("precision_score", "recall_score", "f1")

MATRIX_BUCKETS = 32


def confusion_counts(predictions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count rows per group, gold label and predicted label, skipping rows where either label is null."""
    labelled = predictions.dropna(subset=["gold", "predicted"])
    return labelled.groupBy(*by, "gold", "predicted").agg(F.count("*").alias("n"))


def accuracy(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    totals = counts.groupBy(*by).agg(
        F.sum("n").alias("n"), F.sum(_correct_count()).alias("n_correct")
    )
    return totals.withColumn("accuracy", F.col("n_correct") / F.col("n"))


def class_scores(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute counts, precision, recall and F1 for every gold or predicted ``label`` in each group."""
    n, zero = F.col("n"), F.lit(0).cast("long")
    stacked_counts = F.stack(
        F.lit(2),
        F.col("gold"),
        n,
        zero,
        _correct_count(),
        F.col("predicted"),
        zero,
        n,
        zero,
    )
    count_columns = ("support", "n_predicted", "n_correct")
    totals = (
        counts.select(*by, stacked_counts.alias("label", *count_columns))
        .groupBy(*by, "label")
        .agg(*(F.sum(column).alias(column) for column in count_columns))
    )
    return totals.withColumns(
        dict(zip(SCORE_COLUMNS, _precision_recall_f1(*map(F.col, count_columns))))
    )


def f1_averages(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute accuracy and the micro, macro and support-weighted F1 for each group."""
    support = F.sum("support")
    n_predicted = F.sum("n_predicted")
    n_correct = F.sum("n_correct")
    return (
        class_scores(counts, by)
        .groupBy(*by)
        .agg(
            support.alias("n"),
            _safe_divide(n_correct, support).alias("accuracy"),
            _safe_divide(2 * n_correct, support + n_predicted).alias("micro_f1"),
            F.avg("f1").alias("macro_f1"),
            _safe_divide(F.sum(F.col("f1") * F.col("support")), support).alias(
                "weighted_f1"
            ),
        )
    )


def classification_report(
    counts: DataFrame, by: Sequence[str] = (), labels: Sequence[str] | None = None
) -> DataFrame:
    """Return per-class scores (``row_kind`` ``class``) plus ``accuracy``, ``macro`` and ``weighted`` summary rows.

    If ``labels`` is given, exactly those classes are reported and averaged, and a ``micro`` row is added.
    Predictions outside the list still lower recall, and accuracy still covers all rows.
    """
    is_included = F.lit(True)
    if labels is not None:
        label = F.explode(literal_array(labels, "string")).alias("gold")
        zero_counts = counts.select(*by, label).withColumns(
            {"predicted": F.col("gold"), "n": F.lit(0)}
        )
        counts, is_included = counts.unionByName(zero_counts), F.col("label").isin(
            *labels
        )
    per_class = class_scores(counts, by)

    def sum_included(value: Column) -> Column:
        return F.sum(F.when(is_included, value))

    def build_summary(kind: str, scores: Sequence[Column], support: Column) -> Column:
        score_fields = (score.alias(name) for score, name in zip(scores, SCORE_COLUMNS))
        return F.struct(
            F.lit(kind).alias("row_kind"),
            F.lit("").alias("label"),
            *score_fields,
            support.alias("support")
        )

    support = sum_included(F.col("support"))
    summaries = [
        build_summary(
            "accuracy",
            [_safe_divide(F.sum("n_correct"), F.sum("support"))] * len(SCORE_COLUMNS),
            F.sum("support"),
        ),
        build_summary(
            "macro",
            [F.avg(F.when(is_included, F.col(score))) for score in SCORE_COLUMNS],
            support,
        ),
        build_summary(
            "weighted",
            [
                _safe_divide(sum_included(F.col(score) * F.col("support")), support)
                for score in SCORE_COLUMNS
            ],
            support,
        ),
    ]
    if labels is not None:
        micro = _precision_recall_f1(
            support,
            sum_included(F.col("n_predicted")),
            sum_included(F.col("n_correct")),
        )
        summaries.append(build_summary("micro", micro, support))
    summary_rows = (
        per_class.groupBy(*by)
        .agg(F.array(*summaries).alias("rows"))
        .select(*by, F.inline("rows"))
    )
    class_rows = per_class.filter(is_included).select(
        *by, F.lit("class").alias("row_kind"), "label", *SCORE_COLUMNS, "support"
    )
    return class_rows.unionByName(summary_rows)


def fold_means(
    counts: DataFrame, by: Sequence[str] = (), fold: str = "fold_no"
) -> DataFrame:
    """Average accuracy and macro F1 across folds, weighting each fold equally regardless of its size."""
    return (
        f1_averages(counts, [*by, fold])
        .groupBy(*by)
        .agg(
            F.count("*").cast("int").alias("n_folds"),
            F.avg("accuracy").alias("mean_accuracy"),
            F.avg("macro_f1").alias("mean_macro_f1"),
        )
    )


def confusion_matrix(
    counts: DataFrame, by: Sequence[str] = (), labels: Sequence[str] | None = None
) -> DataFrame:
    """Build a zero-filled confusion matrix over each group's observed labels, or over the given ``labels``.

    If ``labels`` is given, rows whose gold or predicted label is not in the list are dropped.
    """
    if labels is None:
        label_pairs = _label_pairs_per_group(counts, by)
    else:
        label_array = literal_array(labels, "string")
        counts = counts.filter(
            F.array_contains(label_array, F.col("gold"))
            & F.array_contains(label_array, F.col("predicted"))
        )
        label_pairs = (
            counts.select(*by, F.explode(label_array).alias("gold"))
            .distinct()
            .withColumn("predicted", F.explode(label_array))
        )
    zero_filled = counts.unionByName(label_pairs.withColumn("n", F.lit(0)))
    return zero_filled.groupBy(*by, "gold", "predicted").agg(F.sum("n").alias("n"))


def with_gold_share(matrix: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add ``gold_share``, each cell's count divided by its gold label's support; null if the support is zero."""
    return matrix.withColumn(
        "gold_share",
        F.try_divide("n", F.sum("n").over(Window.partitionBy(*by, "gold"))),
    )


def filter_cells(
    matrix: DataFrame,
    zeros: bool = False,
    diagonal: bool = False,
    threshold: float | None = None,
) -> DataFrame:
    """Optionally drop zero-count cells, diagonal cells and cells with a count at or below ``threshold``."""
    if zeros:
        matrix = matrix.filter(F.col("n") != 0)
    if diagonal:
        matrix = matrix.filter(F.col("gold") != F.col("predicted"))
    return matrix if threshold is None else matrix.filter(F.col("n") > threshold)


def class_shares(df: DataFrame, tasks: Sequence[str]) -> DataFrame:
    """Compute the class distribution (count and proportion) of each label column named in ``tasks``."""
    counts = (
        df.unpivot([], list(tasks), "task", "label")
        .groupBy("task", "label")
        .agg(F.count("*").alias("n"))
    )
    return counts.withColumn(
        "class_share", F.col("n") / F.sum("n").over(Window.partitionBy("task"))
    )


def majority_vote(
    votes: DataFrame, by: Sequence[str], label: str, tie_break: str
) -> DataFrame:
    """Return each group's top ``label`` with its ``votes`` out of ``n_votes``; the lowest ``tie_break`` wins ties."""
    vote_counts = votes.groupBy(*by, label).agg(
        F.count("*").alias("votes"), F.min(tie_break).alias("_first")
    )
    return vote_counts.groupBy(*by).agg(
        F.min_by(label, F.struct(-F.col("votes"), "_first")).alias(label),
        F.max("votes").alias("votes"),
        F.sum("votes").alias("n_votes"),
    )


def _label_pairs_per_group(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return all label pairs in each group, salting the self-join by gold label to spread it across tasks."""
    group_labels = counts.select(
        *by, F.explode(F.array("gold", "predicted")).alias("gold")
    ).distinct()
    # A struct join key makes the join null-safe on the grouping columns.
    join_key = F.struct("_stripe", *by).alias("_key")
    salted = group_labels.withColumn(
        "_stripe", F.pmod(F.hash("gold"), F.lit(MATRIX_BUCKETS))
    ).select(join_key, *by, "gold")
    replicated = group_labels.withColumn(
        "_stripe", F.explode(F.sequence(F.lit(0), F.lit(MATRIX_BUCKETS - 1)))
    )
    return salted.join(
        replicated.select(join_key, F.col("gold").alias("predicted")), "_key"
    ).drop("_key")


def _correct_count() -> Column:
    return F.when(F.col("gold") == F.col("predicted"), F.col("n")).otherwise(0)


def _precision_recall_f1(
    support: Column, n_predicted: Column, n_correct: Column
) -> list[Column]:
    return [
        _safe_divide(n_correct, n_predicted),
        _safe_divide(n_correct, support),
        _safe_divide(2 * n_correct, support + n_predicted),
    ]


def _safe_divide(numerator: Column, denominator: Column) -> Column:
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))
