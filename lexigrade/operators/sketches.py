"""Sketch-based vocabulary size and top terms. Neither operator builds the full vocabulary or shuffles rare terms."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexigrade.runtime.storage import materialize

# 2**15 registers give a standard error of 0.6% in 16 kB.
REGISTER_BITS = 15

COUNTERS_PER_TERM = 128
MAX_HEAVY_COUNTERS = 1_000_000


def vocabulary_size(occurrences: DataFrame) -> DataFrame:
    """Return the exact occurrence count and a HyperLogLog estimate of the distinct terms for each n-gram length."""
    return (
        occurrences.filter(F.col("term").isNotNull())
        .groupBy("n_words")
        .agg(
            F.count("*").alias("occurrences"),
            F.hll_sketch_estimate(
                F.hll_sketch_agg(F.xxhash64("term"), REGISTER_BITS)
            ).alias("distinct_terms"),
        )
    )


def frequent_terms(
    occurrences: DataFrame, size: int, counters_per_term: int = COUNTERS_PER_TERM
) -> DataFrame:
    """Return the ``size`` most frequent terms with their counts ``cf``. Tie-breaking at the cutoff is unspecified.

    The first pass hashes terms into a fixed number of counters, each an upper bound on its terms' frequencies.
    The second pass computes exact counts only for terms in the largest counters. If an excluded counter could
    still contain a more frequent term, the candidate set is expanded, eventually to all terms.
    """
    counter = F.pmod(F.xxhash64("term"), F.lit(size * counters_per_term)).alias(
        "counter"
    )
    terms = occurrences.filter(F.col("term").isNotNull()).select("term", counter)
    counters = materialize(terms.groupBy("counter").count())

    def get_top_terms(candidates: DataFrame) -> DataFrame:
        return (
            candidates.groupBy("term")
            .agg(F.count("*").alias("cf"))
            .orderBy(F.desc("cf"), "term")
            .limit(size)
        )

    counter_limit = 4 * size
    while counter_limit <= MAX_HEAVY_COUNTERS:
        heavy_counters = materialize(
            counters.orderBy(F.desc("count"), "counter").limit(counter_limit)
        )
        top_terms = materialize(
            get_top_terms(
                terms.join(F.broadcast(heavy_counters), "counter", "left_semi")
            )
        )
        n_heavy, min_count = heavy_counters.agg(F.count("*"), F.min("count")).first()
        if (
            n_heavy < counter_limit
            or top_terms.filter(F.col("cf") >= min_count).count() == size
        ):
            return top_terms
        counter_limit *= 8
    return get_top_terms(terms)
