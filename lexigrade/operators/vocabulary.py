"""Vocabulary fitting, count features and TF-IDF features.

A vocabulary is a DataFrame of any size. It is never collected to the driver, and only truncated on request.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lexigrade.functions.arrays import unit_length
from lexigrade.operators.joins import Lookup, lookup_join
from lexigrade.operators.ordering import with_position
from lexigrade.runtime.partitioning import repartition_by_document
from lexigrade.runtime.storage import materialize
from lexigrade.sources.tables import create_local_table

COUNT, TFIDF = "count", "tfidf"

# Size limits up to this value merge each partition's top-k terms; larger limits rank all terms globally.
MAX_MERGED_TERMS = 20_000


@dataclass(frozen=True)
class Pruning:
    """Vocabulary pruning thresholds.

    A document frequency bound is a fraction of the documents if it is a float and an absolute count if it is an
    integer. Of the terms within the bounds, the top ``max_terms`` by collection frequency are kept.
    """

    min_df: float | int | None = None
    max_df: float | int | None = None
    max_terms: int | None = None

    def bounds_cross(self, n_documents: int) -> bool:
        if self.min_df is None or self.max_df is None:
            return False
        return _to_document_count(self.min_df, n_documents) > _to_document_count(
            self.max_df, n_documents
        )

    def satisfiable(self, n_documents: int) -> "Pruning":
        """Return these thresholds, dropping ``max_df`` if ``min_df`` exceeds it at this corpus size."""
        return replace(self, max_df=None) if self.bounds_cross(n_documents) else self

    def apply(self, terms: DataFrame, n_documents: int) -> DataFrame:
        if self.min_df is not None:
            terms = terms.filter(
                F.col("df") >= math.ceil(_to_document_count(self.min_df, n_documents))
            )
        if self.max_df is not None:
            terms = terms.filter(
                F.col("df") <= math.floor(_to_document_count(self.max_df, n_documents))
            )
        if self.max_terms is None:
            return terms
        frequency_order = [F.desc("cf"), "term"]
        if self.max_terms <= MAX_MERGED_TERMS:
            return terms.orderBy(*frequency_order).limit(self.max_terms)
        return (
            with_position(terms, frequency_order)
            .filter(F.col("pos") < self.max_terms)
            .drop("pos")
        )


@dataclass(frozen=True)
class Vocabulary:
    """The ``terms`` of a training corpus, with document frequency ``df`` and collection frequency ``cf``."""

    terms: DataFrame
    n_documents: int

    @classmethod
    def fit(
        cls,
        counts: DataFrame,
        n_documents: int,
        pruning: Pruning = Pruning(),
        numbered: bool = False,
    ) -> "Vocabulary":
        """Fit on term counts. ``numbered`` adds a zero-based ``term_id`` in code-point order, which requires a sort."""
        terms = pruning.apply(term_frequencies(counts), n_documents)
        return cls(
            (
                with_position(terms, ["term"], "term_id")
                if numbered
                else materialize(terms)
            ),
            n_documents,
        )

    def tables(self) -> dict[str, DataFrame]:
        """Return the tables to save for :meth:`load`, keyed by name."""
        corpus = create_local_table(
            self.terms.sparkSession, [(self.n_documents,)], "n_documents bigint"
        )
        return {"terms": self.terms, "corpus": corpus}

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Vocabulary":
        return cls(
            spark.read.parquet(f"{path}/terms"),
            spark.read.parquet(f"{path}/corpus").first().n_documents,
        )

    def known_counts(self, counts: DataFrame) -> DataFrame:
        """Join term counts to the vocabulary, dropping out-of-vocabulary terms."""
        return lookup_join(counts, self.terms, "term", "inner", demand="df")

    def tfidf(
        self,
        counts: DataFrame,
        key: str | Sequence[str],
        smooth: float = 1,
        keep_unknown: bool = False,
    ) -> DataFrame:
        """Add a TF-IDF ``weight`` column, L2-normalized per document.

        Out-of-vocabulary terms are dropped. With ``keep_unknown`` their rows are kept with a null weight, so
        that a document without known terms can still be classified.
        """
        lookup = Lookup(self.terms, "term", demand="df")
        keys = [key] if isinstance(key, str) else key
        joined = lookup.join(counts, "left" if keep_unknown else "inner")
        if not lookup.is_small:
            joined = repartition_by_document(joined, *keys, n_rows=lookup.total)
        unnormalized = joined.withColumn(
            "weight", F.col("n") * idf(F.col("df"), self.n_documents, smooth)
        )
        l2_norm = F.sqrt(
            F.sum(F.col("weight") * F.col("weight")).over(Window.partitionBy(key))
        )
        return unnormalized.withColumn("weight", F.col("weight") / l2_norm)

    def tfidf_vectors(
        self, counts: DataFrame, group_cols: Sequence[str], smooth: float = 1
    ) -> DataFrame:
        """Return one sparse TF-IDF vector per document, identified by ``group_cols``.

        Requires a vocabulary with ``term_id``. Each vector is three parallel arrays: ``term_ids`` (ascending),
        ``dfs`` and ``weights``. They are empty for a document without known terms.
        """
        raw_weight = (F.col("n") * idf(F.col("df"), self.n_documents, smooth)).alias(
            "raw"
        )
        entries = F.sort_array(
            F.collect_list(
                F.when(
                    F.col("term_id").isNotNull(), F.struct("term_id", "df", raw_weight)
                )
            )
        )
        vectors = (
            lookup_join(counts, self.terms, "term", demand="df")
            .groupBy(*group_cols)
            .agg(entries.alias("entries"))
        )
        weights = unit_length(F.col("entries.raw"))
        return vectors.select(
            *group_cols,
            F.col("entries.term_id").alias("term_ids"),
            F.col("entries.df").alias("dfs"),
            weights.alias("weights"),
        )

    def count_and_tfidf(self, counts: DataFrame, key: str) -> DataFrame:
        """Combine counts and TF-IDF weights in one feature space, counts first. Requires ``term_id``."""
        vocab_size = self.terms.count()

        def build_feature(block: str, id_offset: int, weight_col: str) -> Column:
            return F.struct(
                (F.col("term_id") + id_offset).alias("feature_id"),
                F.lit(block).alias("block"),
                F.col("term"),
                F.col(weight_col).cast("double").alias("weight"),
            )

        features = F.array(
            build_feature(COUNT, 0, "n"), build_feature(TFIDF, vocab_size, "weight")
        )
        return self.tfidf(counts, key).select(key, F.inline(features))


def term_frequencies(counts: DataFrame) -> DataFrame:
    non_null_terms = counts.filter(F.col("term").isNotNull())
    return non_null_terms.groupBy("term").agg(
        F.count("*").alias("df"), F.sum("n").alias("cf")
    )


def idf(df: Column, n_documents: int, smooth: float = 1) -> Column:
    """Compute smoothed inverse document frequency, as if ``smooth`` extra documents contained every term."""
    return F.log(F.lit(float(n_documents + smooth)) / (df + smooth)) + 1


def _to_document_count(bound: float | int, n_documents: int) -> Fraction:
    """Convert a bound to a document count. Floats are read as exact decimals, so 0.001 of 9,000 is exactly 9."""
    return (
        Fraction(str(bound)) * n_documents
        if isinstance(bound, float)
        else Fraction(bound)
    )
