"""Fit linear models and export their weights as DataFrames."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexigrade.models.linear.design import (
    TEXT_KEY,
    ModelLayout,
    distinct_texts,
    pack_texts,
    repeated_terms,
    with_text_key,
)
from lexigrade.models.linear.families import find_near_duplicate_families
from lexigrade.models.linear.kernel import (
    LANDMARK_TERMS,
    GaussianMap,
    fit_gaussian_maps,
    with_kernel_features,
)
from lexigrade.models.linear.losses import Loss
from lexigrade.models.linear.objective import Objective, head_margins
from lexigrade.models.linear.saved import GaussianModel, LinearModel
from lexigrade.models.linear.solver import Solution, solve
from lexigrade.models.linear.tasks import LinearTask
from lexigrade.operators.terms import term_occurrences
from lexigrade.operators.vocabulary import COUNT, TFIDF, idf
from lexigrade.runtime.blocks import Block, as_lists, block_count
from lexigrade.runtime.partitioning import (
    repartition_by_document,
    run_concurrently,
    scoped_shuffle_partitions,
)
from lexigrade.runtime.storage import Checkpoint, materialize
from lexigrade.sources.tables import create_local_table

# Session config keys and defaults, used when the caller passes no value: the relative tolerance on the objective's
# distance from its minimum, and the number of sweeps after which an unconverged fit fails.
TOLERANCE = "spark.lexigrade.linear.tolerance"
DEFAULT_TOLERANCE = 0.009
MAX_SWEEPS = "spark.lexigrade.linear.maxSweeps"
DEFAULT_MAX_SWEEPS = 1000

# Maximum number of head term weights across all models: 16 MB, regardless of corpus size.
HEAD_WEIGHTS = 2**22

# Terms below this frequency do not benefit from being in the head.
MIN_HEAD_COUNT = 6

# Approximate minimum and maximum number of values that a task processes per block.
SMALLEST_BLOCK, LARGEST_BLOCK = 2**20, 2**25

_TERMS_PER_ROW = 1_024


@dataclass(frozen=True)
class LinearFit:
    """Fitted models, together with their input documents and deduplicated texts."""

    documents: DataFrame
    texts: DataFrame
    ngrams: tuple[int, int]
    repeated_terms: DataFrame
    layout: ModelLayout
    solution: Solution
    kernels: Sequence[GaussianMap | None]

    def margins(self) -> DataFrame:
        """Return all documents, including held-out ones, with ``margins``: one decision value per task, in order."""
        _, head, multiplier = self.solution

        def compute_margins(block: Block) -> np.ndarray:
            return (head_margins(block, head) + block["state"]["margins"]) * multiplier

        text_margins = self._by_text("margins", compute_margins)
        return self.documents.join(text_margins.hint("merge"), TEXT_KEY).drop(*TEXT_KEY)

    def model(self, indices: Sequence[int] = (0,)) -> LinearModel | GaussianModel:
        """Build a model with per-term weights for linear tasks that share features, or for a single Gaussian task."""
        indices, tasks = list(indices), [self.layout.tasks[index] for index in indices]
        spaces = {(task.parts, task.blocks) for task in tasks}
        if len(tasks) > 1 and (len(spaces) > 1 or any(task.gamma for task in tasks)):
            raise ValueError(
                "only linear tasks with the same parts and blocks can share a table"
            )
        intercepts = (self.solution.head["dense"][-1] * self.solution.stretch)[
            indices
        ].tolist()
        linear = LinearModel(
            self._term_weights(indices), intercepts, tasks[0].blocks, self.ngrams
        )
        return (
            self._gaussian(linear, indices[0]) if self.kernels[indices[0]] else linear
        )

    def _gaussian(self, linear: LinearModel, number: int) -> GaussianModel:
        kernel = self.kernels[number]
        multiplier = self.solution.stretch[number]
        constant, *projected, _ = self.solution.head["dense"][:, number] * multiplier
        column_mask = np.tile(
            [kind in linear.blocks for kind in self.layout.kinds], LANDMARK_TERMS
        )
        df = self._by_text(
            "own",
            lambda block: (block["missed"] * block["state"]["coefficients"])[
                :, [number]
            ],
        )
        texts = df.select(
            *TEXT_KEY, (F.col("own")[0] * float(multiplier)).alias("own_margin")
        ).filter("own_margin != 0")
        pruned_kernel = replace(kernel, landmarks=kernel.landmarks[:, column_mask])
        return GaussianModel(
            linear,
            pruned_kernel,
            float(constant),
            kernel.whitening() @ projected,
            texts,
        )

    def _term_weights(self, indices: list[int]) -> DataFrame:
        """Return per-term weights: stored for head terms, otherwise count * scaled coefficient summed over texts."""
        parts, kinds, (_, head, multiplier) = (
            self.layout.tasks[indices[0]].parts,
            self.layout.kinds,
            self.solution,
        )
        split = self.layout.split_of_model[indices[0]]
        width = len(indices) * len(kinds)

        def compute_contributions(block: Block) -> np.ndarray:
            scaled = (
                (block["state"]["coefficients"] * multiplier)[:, :, None]
                * block["scale"]
            )[:, indices]
            return np.column_stack(
                [scaled.reshape(-1, width), block["copies"][:, split]]
            )

        training = self._by_text("shares", compute_contributions).filter(
            F.col("shares")[width] > 0
        )
        columns = [F.col("shares")[i].alias(f"share{i}") for i in range(width + 1)]
        weighted = self.texts.join(training.hint("merge"), TEXT_KEY).select(
            *TEXT_KEY, "tokens", *columns
        )
        occurrences = term_occurrences(weighted, self.ngrams).dropna(subset="term")
        sums = F.array(
            *(F.sum(F.col(f"share{i}") * F.col("count")) for i in range(width))
        ).alias("sums")
        term_idf = idf(F.sum(f"share{width}"), self.layout.n_documents(parts)).alias(
            "idf"
        )
        terms = (
            occurrences.groupBy(*occurrences.columns)
            .count()
            .groupBy("term")
            .agg(term_idf, sums)
        )

        head_weights = (head["terms"] * multiplier[:, None])[:, indices].reshape(
            -1, width
        )
        head_df = build_head_table(terms.sparkSession, head_weights)
        frequent = self.repeated_terms.filter(
            F.col("term_id") < max(len(head_weights), LANDMARK_TERMS)
        ).select("term", "term_id")
        weights = {
            f"{kind}_weights": F.array_repeat(F.lit(0.0), len(indices))
            for kind in (COUNT, TFIDF)
        }
        for kind_index, kind in enumerate(kinds):
            scale, positions = F.col("idf") if kind == TFIDF else 1, range(
                kind_index, width, len(kinds)
            )
            per_model = (
                F.coalesce(F.col("own")[i], F.col("sums")[i] * scale) for i in positions
            )
            weights[f"{kind}_weights"] = F.array(*per_model)
        joined = terms.join(frequent.join(head_df, "term_id", "left"), "term", "left")
        return joined.withColumns(weights).select("term", "term_id", "idf", *weights)

    def _by_text(self, name: str, values: Callable[[Block], np.ndarray]) -> DataFrame:
        def with_values(block: Block) -> pa.Table:
            return block["texts"].append_column(
                name, as_lists(values(block).astype(float))
            )

        schema = ", ".join(
            [*(f"{column} bigint" for column in TEXT_KEY), f"{name} array<double>"]
        )
        return self.solution.blocks.rows(with_values, schema)


def build_head_table(spark: SparkSession, weights: np.ndarray) -> DataFrame:
    """Convert a weight matrix to a DataFrame of row indices (``term_id``) and row values (``own``).

    Spark stores a local table as objects on the driver and copies them into tasks, so the matrix is loaded as a few
    large chunks and then exploded.
    """
    width = weights.shape[1]
    offsets = range(0, len(weights), _TERMS_PER_ROW)
    rows = (
        (offset, weights[offset : offset + _TERMS_PER_ROW].ravel())
        for offset in offsets
    )
    chunks = materialize(
        create_local_table(spark, rows, "first bigint, run array<double>").repartition(
            "first"
        )
    )
    exploded = chunks.selectExpr(
        "*", f"explode(sequence(0, size(run) DIV {width} - 1)) AS place"
    )
    return exploded.selectExpr(
        "first + place AS term_id",
        f"slice(run, int(place * {width} + 1), {width}) AS own",
    )


def fit_linear(
    documents: DataFrame,
    tasks: Sequence[LinearTask],
    loss: Loss,
    ngrams: tuple[int, int] = (1, 1),
    tolerance: float | None = None,
    max_sweeps: int | None = None,
    head_weights: int = HEAD_WEIGHTS,
    landmarks: int = 256,
) -> LinearFit:
    """Fit one model per task on the n-grams of the documents' ``tokens``, to within ``tolerance`` of its optimum.

    ``documents`` must have the tasks' label columns and an integer ``part``. Documents outside a task's training parts
    are scored but affect neither its vocabulary nor its optimum. Increasing ``landmarks`` improves the Gaussian kernel
    approximation.
    """
    spark = documents.sparkSession
    keyed = with_text_key(materialize(documents))
    tolerance = tolerance or float(spark.conf.get(TOLERANCE, str(DEFAULT_TOLERANCE)))
    max_sweeps = max_sweeps or int(spark.conf.get(MAX_SWEEPS, str(DEFAULT_MAX_SWEEPS)))
    n_grams = (keyed.agg(F.sum(F.array_size("tokens"))).first()[0] or 0) * (
        ngrams[1] - ngrams[0] + 1
    )
    texts = Checkpoint(
        repartition_by_document(
            distinct_texts(keyed, tasks), *TEXT_KEY, n_rows=n_grams
        ),
        keep_layout=True,
    ).rows
    labelled = keyed.drop("tokens")
    occurrences = term_occurrences(texts, ngrams).dropna(subset="term")
    with scoped_shuffle_partitions(spark, n_grams):
        part_sizes, (n_texts, n_tokens), terms, families = run_concurrently(
            spark,
            labelled.groupBy("part").count().collect,
            texts.agg(F.count("*"), F.zeroifnull(F.sum(F.size("tokens")))).first,
            lambda: repeated_terms(occurrences),
            lambda: find_near_duplicate_families(texts.filter("trains"), TEXT_KEY),
        )
    layout = ModelLayout(tasks, dict(part_sizes))
    weights_per_term = len(tasks) * len(layout.kinds)
    head_size = min(
        terms.filter(F.col("cf") >= MIN_HEAD_COUNT).count(),
        head_weights // weights_per_term,
    )
    layout = replace(layout, head_size=head_size)

    kernels, dense_width, n_gaussian = (
        [None] * len(tasks),
        0,
        sum(task.gamma is not None for task in tasks),
    )
    if n_gaussian:
        landmark_df = (
            texts.filter("trains")
            .select(TEXT_KEY[0])
            .orderBy(TEXT_KEY[0])
            .limit(landmarks)
        )
        landmark_keys = landmark_df.toArrow()[0].to_numpy()
        dense_width = 1 + len(landmark_keys)
    values_per_token = (ngrams[1] - ngrams[0] + 1) * (16 + weights_per_term // 4)
    estimated_size = n_tokens * values_per_token + n_texts * (
        16 * len(tasks) + (n_gaussian + 8) * dense_width
    )
    n_blocks = block_count(estimated_size, SMALLEST_BLOCK, LARGEST_BLOCK)
    blocks = pack_texts(labelled, texts, families, terms, ngrams, layout, n_blocks)

    head = {
        "terms": np.zeros((head_size, len(tasks), len(layout.kinds)), np.float32),
        "dense": np.zeros((dense_width + 1, len(tasks)), np.float32),
    }
    solution = Solution(blocks, head, np.ones(len(tasks)))
    if n_texts:
        if n_gaussian:
            kernels = fit_gaussian_maps(blocks, layout, landmark_keys)
            blocks = with_kernel_features(blocks, layout, kernels)
        is_gaussian = np.array([kernel is not None for kernel in kernels])
        objective = Objective(
            loss, np.array([task.cost for task in tasks], float), is_gaussian
        )
        solution = solve(blocks, objective, head, layout.leaders, tolerance, max_sweeps)
    return LinearFit(labelled, texts, ngrams, terms, layout, solution, kernels)
