"""Classify named entities from their word vectors with a single-layer network."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexigrade.functions.labels import LOCATION, NON_LOCATION, location_label
from lexigrade.jobs.reports import (
    Tables,
    materialize_cells_with_baseline,
    build_metric_tables,
)
from lexigrade.models.baseline import stratified_guess
from lexigrade.models.networks import (
    Examples,
    Perceptron,
    TrainedNetwork,
    train_network,
)
from lexigrade.operators import metrics
from lexigrade.operators.embeddings import Embeddings
from lexigrade.operators.splits import ordered_split
from lexigrade.runtime.partitioning import run_concurrently, ensure_parallelism
from lexigrade.runtime.storage import materialize
from lexigrade.sources.corpora import parse_entities
from lexigrade.sources.tables import create_local_table, write_table, write_tables

EPOCHS, BATCH_SIZE = 10, 32
SWEPT_BATCH_SIZES = (8, 16, 32, 64, 128, 256)


@dataclass(frozen=True)
class EntityData:
    """Entities and their word vectors, with an ordered 75/25 train/test split."""

    rows: DataFrame
    examples: Examples
    embeddings: Embeddings

    @classmethod
    def prepare(
        cls, entities: DataFrame, word_vectors: DataFrame, two_class: bool = False
    ) -> "EntityData":
        gold_label = location_label(F.col("tag")) if two_class else F.col("tag")
        labelled = entities.select("line_id", "word", gold_label.alias("gold"))
        embeddings, split_entities = run_concurrently(
            entities.sparkSession,
            lambda: Embeddings.validate(word_vectors),
            lambda: ordered_split(labelled, "line_id"),
        )
        rows = materialize(
            embeddings.with_features(
                ensure_parallelism(split_entities, "line_id"), ["word"]
            )
        )
        examples = Examples.pack(
            rows,
            "line_id",
            embeddings.width,
            (LOCATION, NON_LOCATION) if two_class else (),
        )
        return cls(rows, examples, embeddings)

    def train(
        self, epochs: int = EPOCHS, batch_size: int = BATCH_SIZE, seed: int = 0
    ) -> TrainedNetwork:
        network = Perceptron(self.examples.width, len(self.examples.classes))
        return train_network(network, self.examples, epochs, batch_size, seed)


def run(
    lines: DataFrame,
    word_vectors: DataFrame,
    output: str,
    two_class: bool = False,
    seed: int = 0,
) -> Tables:
    """Classify the held-out last 25% of entities by type or, with ``two_class``, as location or non-location."""
    entities, rejected = parse_entities(lines)
    data = EntityData.prepare(entities, word_vectors, two_class)
    scored = data.train(seed=seed).predict(data.rows.filter(F.col("side") == "test"))
    columns = ["line_id", "word", "gold", "outputs", "predicted"]
    predictions = write_table(scored.select(*columns), f"{output}/predictions")

    baseline = stratified_guess(data.examples.class_sizes, "line_id", seed)
    cells = materialize_cells_with_baseline(predictions, "network", baseline)
    network_cells = cells.filter(F.col("model") == "network").drop("model")
    tables = {
        "confusion": metrics.confusion_matrix(
            network_cells, labels=data.examples.classes
        ),
        "quarantine": rejected,
    }
    return {"predictions": predictions} | write_tables(
        tables | build_metric_tables(cells, ["model"]), output
    )


def predict_dictionary_types(data: EntityData, seed: int = 0) -> DataFrame:
    """Train the network and return the ``predicted`` type and its ``score`` for every ``word`` in the embeddings."""
    scored = data.train(seed=seed).predict(
        data.embeddings.table.withColumnRenamed("vector", "features")
    )
    return scored.select("word", "predicted", F.array_max("outputs").alias("score"))


def sweep_batch_sizes(
    data: EntityData, sizes: Sequence[int] = SWEPT_BATCH_SIZES, seed: int = 0
) -> DataFrame:
    """Return the training loss and accuracy after one epoch at each batch size, using the same initial weights."""
    spark = data.rows.sparkSession
    networks = run_concurrently(
        spark, *(partial(data.train, 1, size, seed) for size in sizes)
    )
    rows = [
        (size, data.examples.n_train, *network.scores[0][:2])
        for size, network in zip(sizes, networks)
    ]
    return create_local_table(
        spark, rows, "batch_size int, n_train bigint, loss double, accuracy double"
    )
