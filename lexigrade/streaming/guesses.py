"""Streaming jobs for the classifier prediction log, which can contain late, duplicate and corrected records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lexigrade.operators.guesses import get_latest_predictions
from lexigrade.runtime.storage import Checkpoint
from lexigrade.sources.merge_table import MergeTable
from lexigrade.streaming import batches

_CURRENT_SCHEMA = "run_id bigint, task string, row_id bigint, guess_id bigint, gold string, guess string"
_DAILY_SCHEMA = "run_id bigint, task string, scored_on date, n bigint, n_correct bigint, accuracy double"
_DAILY_KEY_COLUMNS = ("run_id", "task", "scored_on")


def track_current_guesses(
    log: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Upsert predictions by run, task and article, keeping the highest ``guess_id`` regardless of arrival order."""
    table = get_current_table(log.sparkSession, output)
    return batches.start(
        log.drop("fold_no", "scored_at"), table.merge, output, interval
    )


def get_current_table(spark: SparkSession, output: str) -> MergeTable:
    def deduplicate(df: DataFrame) -> DataFrame:
        return get_latest_predictions(df, "guess_id", "gold", "guess")

    return MergeTable(spark, f"{output}/current", _CURRENT_SCHEMA, deduplicate)


def track_daily_accuracy(
    log: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain accuracy per run, task and day, counting each ``guess_id`` exactly once.

    Arbitrarily late rows must be counted, so there is no watermark and processed ids are stored in a table instead of
    streaming state. Each batch reads only the part of that table within its own id range.
    """
    daily_table = get_daily_table(log.sparkSession, output)
    processed_ids = MergeTable(
        log.sparkSession,
        f"{output}/counted",
        "guess_id bigint",
        lambda ids: ids.orderBy("guess_id"),
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        outcome = F.struct(
            *_DAILY_KEY_COLUMNS,
            (F.col("gold") == F.col("guess")).cast("long").alias("n_correct"),
        )
        deduplicated = Checkpoint(
            batch.groupBy("guess_id").agg(F.min(outcome).alias("outcome"))
        )
        in_range = F.col("guess_id").between(
            *deduplicated.rows.agg(F.min("guess_id"), F.max("guess_id")).first()
        )
        new_records = Checkpoint(
            deduplicated.rows.join(
                processed_ids.read().filter(in_range), "guess_id", "left_anti"
            )
        )
        # Commit the counts first. After a failure between merges, the replay finds the same new ids and skips the counts.
        daily_table.merge(
            new_records.rows.select(
                "outcome.*", F.lit(1).alias("n"), F.lit(None).alias("accuracy")
            ),
            batch_id,
        )
        processed_ids.merge(new_records.rows.select("guess_id"), batch_id)
        deduplicated.delete()
        new_records.delete()

    valid_predictions = log.dropna(subset=["gold", "guess", "scored_at"]).withColumn(
        "scored_on", F.to_date("scored_at")
    )
    return batches.start(valid_predictions, process_batch, output, interval)


def get_daily_table(spark: SparkSession, output: str) -> MergeTable:
    def aggregate_accuracy(df: DataFrame) -> DataFrame:
        totals = df.groupBy(*_DAILY_KEY_COLUMNS).agg(
            F.sum("n").alias("n"), F.sum("n_correct").alias("n_correct")
        )
        return totals.withColumn("accuracy", F.col("n_correct") / F.col("n"))

    return MergeTable(spark, f"{output}/daily", _DAILY_SCHEMA, aggregate_accuracy)
