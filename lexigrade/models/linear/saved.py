"""Fitted models stored as tables, for scoring new documents without the training data."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexigrade.models.linear.design import TEXT_KEY, with_text_key
from lexigrade.models.linear.kernel import LANDMARK_TERMS, GaussianMap
from lexigrade.operators.joins import lookup_join
from lexigrade.operators.terms import term_counts
from lexigrade.operators.vocabulary import COUNT, TFIDF
from lexigrade.runtime.blocks import as_matrix, flatten_lists, parent_indices
from lexigrade.sources.tables import create_local_table, write_tables

_TERMS_SCHEMA = "term string, term_id bigint, idf double, count_weights array<double>, tfidf_weights array<double>"
_SETTINGS_SCHEMA = "intercepts array<double>, blocks array<string>, ngrams array<int>"
_KERNEL_SCHEMA = "gamma double, landmarks array<double>, constant double, landmark_weights array<double>"


@dataclass(frozen=True)
class LinearModel:
    """One or more linear models over the same features, with one row per vocabulary term.

    Each row holds the term's ``idf`` and its ``count_weights`` and ``tfidf_weights``, with one entry per model. For
    frequent terms, ``term_id`` is the term's rank.
    """

    terms: DataFrame
    intercepts: list[float]
    blocks: tuple[str, ...]
    ngrams: tuple[int, int]

    def save(self, path: str) -> None:
        write_tables(self.tables(), path)

    def tables(self) -> dict[str, DataFrame]:
        settings = create_local_table(
            self.terms.sparkSession,
            [(self.intercepts, self.blocks, self.ngrams)],
            _SETTINGS_SCHEMA,
        )
        return {"terms": self.terms, "settings": settings}

    def weights(self, model_index: int = 0) -> DataFrame:
        """Return one model's weights: a row per feature, plus a row with ``block`` ``intercept`` and an empty term."""
        term_weights = self.terms.select(
            "term",
            *(
                F.col(f"{block}_weights")[model_index].alias(block)
                for block in self.blocks
            ),
        )
        schema = "block string, term string, weight double"
        intercept = create_local_table(
            self.terms.sparkSession,
            [("intercept", "", self.intercepts[model_index])],
            schema,
        )
        return intercept.unionByName(
            term_weights.unpivot("term", list(self.blocks), "block", "weight")
        )

    def margins(self, documents: DataFrame, *extra_aggs: Column) -> DataFrame:
        """Score the documents, replacing ``tokens`` with ``margins``, an array of one decision value per model.

        Out-of-vocabulary terms are ignored. ``extra_aggs`` aggregate over each document's terms and their counts ``n``.
        """
        count_sql = "sum(n * count_weights[{}])"
        tfidf_sql = "sum(n * idf * tfidf_weights[{}])"
        dot_product_sql = (
            f"coalesce({count_sql} + {tfidf_sql} / sqrt(sum(n * idf * n * idf)), 0D)"
        )
        margins = (
            F.expr(dot_product_sql.format(i, i)) + intercept
            for i, intercept in enumerate(self.intercepts)
        )
        joined = lookup_join(term_counts(documents, self.ngrams), self.terms, "term")
        return joined.groupBy(*documents.drop("tokens").columns).agg(
            F.array(*margins).alias("margins"), *extra_aggs
        )


@dataclass(frozen=True)
class GaussianModel:
    """A Gaussian (RBF) kernel model, with weights for the kernel's ``constant`` and ``linear`` terms and its landmarks.

    ``texts`` holds each training text's ``own_margin``, which is added when scoring an exact duplicate of that text.
    """

    linear: LinearModel
    kernel: GaussianMap
    constant: float
    landmark_weights: np.ndarray
    texts: DataFrame

    def save(self, path: str) -> None:
        write_tables(self.tables(), path)

    def tables(self) -> dict[str, DataFrame]:
        linear_params = self.linear.intercepts, self.linear.blocks, self.linear.ngrams
        kernel_params = (
            self.kernel.gamma,
            self.kernel.landmarks.ravel(),
            self.constant,
            self.landmark_weights,
        )
        settings = create_local_table(
            self.texts.sparkSession,
            [linear_params + kernel_params],
            f"{_SETTINGS_SCHEMA}, {_KERNEL_SCHEMA}",
        )
        return {"terms": self.linear.terms, "settings": settings, "texts": self.texts}

    def margins(self, documents: DataFrame) -> DataFrame:
        """Replace ``tokens`` with ``margins``, an array of one decision value. Out-of-vocabulary terms are ignored."""
        kernel = self.kernel
        weights = self.landmark_weights
        feature_kinds = sorted(self.linear.blocks)

        @F.arrow_udf("double")
        def compute_landmark_margins(entries: pa.Array, sq_norms: pa.Array) -> pa.Array:
            term_ids, values = flatten_lists(entries).flatten()
            features = np.zeros(
                (len(entries), LANDMARK_TERMS, len(feature_kinds)), np.float32
            )
            features[parent_indices(entries), term_ids.to_numpy()] = as_matrix(
                values, len(feature_kinds)
            )
            remainders = kernel.remainders(
                features.reshape(len(entries), -1), sq_norms.to_numpy()
            )
            return pa.array((remainders * weights).sum(axis=1))

        def to_feature_struct(entry: Column) -> Column:
            values = {
                COUNT: entry["n"].cast("double"),
                TFIDF: entry["n"] * entry["idf"] / F.col("_tfidf_length"),
            }
            return F.struct(
                entry["term_id"].alias("term_id"),
                F.array(*map(values.get, feature_kinds)).alias("values"),
            )

        linear_scores = self.linear.margins(
            with_text_key(documents),
            F.expr("sum(if(idf IS NULL, 0D, n * n)) AS _count_square"),
            F.expr("sqrt(sum(n * idf * n * idf)) AS _tfidf_length"),
            F.expr(
                f"collect_list(if(term_id < {LANDMARK_TERMS}, struct(term_id, n, idf), NULL)) AS _common"
            ),
        )
        sq_norm_by_kind = {
            COUNT: F.col("_count_square"),
            TFIDF: F.signum("_count_square"),
        }
        sq_norm, [intercept] = (
            sum(map(sq_norm_by_kind.get, feature_kinds)),
            self.linear.intercepts,
        )
        exact_part = self.constant + (2 * kernel.gamma) ** 0.5 * (
            F.col("margins")[0] - intercept
        )
        remainder = compute_landmark_margins(
            F.transform("_common", to_feature_struct), sq_norm
        ) + F.zeroifnull("own_margin")
        margin = intercept + F.exp(-kernel.gamma * sq_norm) * exact_part + remainder
        scored = lookup_join(linear_scores, self.texts, TEXT_KEY)
        return scored.select(
            *documents.drop("tokens").columns, F.array(margin).alias("margins")
        )


def load_model(spark: SparkSession, path: str) -> LinearModel | GaussianModel:
    """Load the linear or Gaussian-kernel model saved at ``path``."""
    settings = (
        spark.read.schema(f"{_SETTINGS_SCHEMA}, {_KERNEL_SCHEMA}")
        .parquet(f"{path}/settings")
        .first()
    )
    terms = spark.read.schema(_TERMS_SCHEMA).parquet(f"{path}/terms")
    linear_model = LinearModel(
        terms, settings.intercepts, tuple(settings.blocks), tuple(settings.ngrams)
    )
    if settings.gamma is None:
        return linear_model
    kernel = GaussianMap(
        settings.gamma,
        np.reshape(settings.landmarks, (-1, LANDMARK_TERMS * len(linear_model.blocks))),
    )
    texts = spark.read.parquet(f"{path}/texts")
    return GaussianModel(
        linear_model,
        kernel,
        settings.constant,
        np.array(settings.landmark_weights),
        texts,
    )
