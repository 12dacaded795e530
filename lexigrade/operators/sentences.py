"""Sentence segmentation with unsupervised abbreviation detection (Kiss and Strunk, 2006).

Text is split on whitespace into tokens (``piece``). A token's ``core`` is the token stripped of enclosing quotes and
brackets, and is ``dotted`` if it ends in exactly one period. Its ``type`` is the lowercased core without that period.
A type is an abbreviation if it is almost always dotted; shorter types and those with more internal periods score higher.

Input rows have a ``source``, a ``text_id`` unique within it, and a ``text``. Abbreviations are learned per source.
"""

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lexigrade.functions.text import whitespace_tokens
from lexigrade.operators.joins import lookup_join
from lexigrade.runtime.partitioning import repartition_by_document
from lexigrade.runtime.storage import materialize

# Quotes and brackets stripped from both ends of a token.
ENCLOSING_PUNCTUATION = "“”\"'()[]{}"

# The assumed probability that an abbreviation ends in a period, and the minimum score to classify a type as one.
DOTTED_SHARE = 0.99
ABBREVIATION_THRESHOLD = 0.3

_TEXT_KEY = ("source", "text_id")


def learn_abbreviations(
    texts: DataFrame, threshold: float = ABBREVIATION_THRESHOLD
) -> DataFrame:
    """Detect abbreviations per ``source``, returning each ``type`` with its ``n_dotted``, ``n_bare`` and ``score``."""
    tokens = texts.select(
        "source", F.explode(whitespace_tokens(F.col("text"))).alias("piece")
    )
    token_counts = _with_word_type(
        tokens.groupBy("source", "piece").count(), F.col("piece")
    )
    count_aggs = F.expr("sum(if(dotted, count, 0)) AS n_dotted"), F.expr(
        "sum(if(dotted, 0, count)) AS n_bare"
    )
    type_counts = materialize(token_counts.groupBy("source", "type").agg(*count_aggs))
    n_dotted = F.col("n_dotted")
    n_bare = F.col("n_bare")
    base_rate = F.col("share")
    source_aggs = (F.sum(n_dotted) / F.sum(n_dotted + n_bare)).alias("share"), F.count(
        "*"
    ).alias("n_types")
    source_stats = materialize(type_counts.groupBy("source").agg(*source_aggs))

    def compute_log_ratio(
        n: Column, p_abbreviation: float, p_baseline: Column
    ) -> Column:
        return F.when(
            n > 0, n * F.log(F.try_divide(F.lit(p_abbreviation), p_baseline))
        ).otherwise(0.0)

    log_likelihood_ratio = 2 * (
        compute_log_ratio(n_dotted, DOTTED_SHARE, base_rate)
        + compute_log_ratio(n_bare, 1 - DOTTED_SHARE, 1 - base_rate)
    )
    length = F.length(F.translate("type", ".", ""))
    score = (
        log_likelihood_ratio
        * (F.length("type") - length + 1)
        * F.exp(-length)
        * F.pow(length, -n_bare)
    )
    scored = lookup_join(
        type_counts, source_stats, "source", "inner", demand="n_types"
    ).withColumn("score", score)
    return scored.filter(
        (F.col("score") >= threshold) & F.col("type").rlike(r"\p{L}")
    ).select(*type_counts.columns, "score")


def split_sentences(texts: DataFrame, abbreviations: DataFrame) -> DataFrame:
    """Split texts into one row per whitespace-normalized ``sentence``, with a zero-based ``sentence_no`` per text.

    A sentence ends at the end of the text, at a core ending in ? or !, or at a dotted core that is not in the
    materialized ``abbreviations`` table. Null and blank texts produce no rows.
    """
    # Split at every candidate boundary first, so that only the last token of each segment needs a lookup.
    normalized = F.array_join(whitespace_tokens(F.col("text")), " ")
    delimited = F.regexp_replace(
        normalized, rf"([.?!](?<!\.\.)[{re.escape(ENCLOSING_PUNCTUATION)}]*+) ", "$1\n"
    )
    segments = repartition_by_document(texts, *_TEXT_KEY).select(
        *_TEXT_KEY, F.posexplode(F.split(delimited, "\n")).alias("place", "stretch")
    )
    typed_segments = _with_word_type(
        segments.filter("stretch != ''"), F.substring_index("stretch", " ", -1)
    )
    flagged = lookup_join(
        typed_segments,
        abbreviations.select("source", "type", F.lit(True).alias("listed")),
        ["source", "type"],
    )

    preceding_window = (
        Window.partitionBy(*_TEXT_KEY)
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    is_sentence_end = ~(F.col("dotted") & F.isnotnull("listed"))
    numbered = flagged.select(
        *segments.columns,
        F.count_if(is_sentence_end)
        .over(preceding_window)
        .cast("int")
        .alias("sentence_no"),
    )
    ordered_segments = F.sort_array(F.collect_list(F.struct("place", "stretch")))[
        "stretch"
    ]
    return numbered.groupBy(*_TEXT_KEY, "sentence_no").agg(
        F.array_join(ordered_segments, " ").alias("sentence")
    )


def _with_word_type(df: DataFrame, token: Column) -> DataFrame:
    core = F.col("core")
    stripped = df.withColumn("core", F.btrim(token, F.lit(ENCLOSING_PUNCTUATION)))
    flagged = stripped.withColumn("dotted", core.endswith(".") & ~core.endswith(".."))
    return flagged.withColumn(
        "type",
        F.lower(F.when(F.col("dotted"), F.rtrim(core, F.lit("."))).otherwise(core)),
    )
