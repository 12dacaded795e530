"""Rule-based URL filtering, with a character n-gram likelihood-ratio classifier for URLs that match no rule.

One Markov model is trained on allowed URLs and one on blocked URLs. Each interpolates all context lengths up to
its order with Witten-Bell smoothing, so it uses long contexts seen in training and backs off to shorter ones
otherwise. The n-gram counts stay in DataFrames, and URLs are scored by joining against them.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexigrade.llm.boosting import sigmoid
from lexigrade.llm.columns import unique_column_name
from lexigrade.llm.joins import skewed_join
from lexigrade.operators.joins import lookup_join
from lexigrade.runtime.partitioning import repartition_by_document
from lexigrade.runtime.storage import Checkpoint

ALLOW, BLOCK = "allow", "block"

# Control characters that pad the start and end of every URL, and the alphabet size assumed for unseen characters.
_START, _END = "\x02", "\x03"
_ALPHABET_SIZE = 256

# One in this many labelled URLs is held out from training to calibrate the log-likelihood ratio.
_CALIBRATION_SHARE = 5

# Held-out ratios are rounded and collected as a histogram. Mean log-probabilities have a narrow range, so it stays small.
_CALIBRATION_DIGITS = 3


class Rule(NamedTuple):
    """A rule that assigns ``verdict`` to URLs on a host or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"


@dataclass(frozen=True)
class UrlModel:
    """N-gram and context counts per verdict, with the coefficients that map a log-likelihood ratio to log-odds."""

    order: int
    grams: DataFrame
    contexts: DataFrame
    slope: float = 1.0
    intercept: float = 0.0

    def ratios(self, urls: DataFrame) -> DataFrame:
        """Return each distinct ``url`` with its ``ratio``: mean log-likelihood per character, allowed minus blocked."""
        # Key events by a hash of the URL; otherwise the join below would shuffle the full URL once per character.
        keyed_urls = repartition_by_document(
            urls.select("url").distinct().withColumn("key", F.unhex(F.sha1("url"))),
            "key",
        )
        events = _explode_char_events(keyed_urls, self.order).select("key", "event")
        event_counts = events.groupBy("event").agg(F.count("*").alias("uses"))
        levels = Checkpoint(_explode_contexts(event_counts, self.order)).rows
        with_counts = lookup_join(
            lookup_join(levels, self.grams, "gram"), self.contexts, "context"
        )
        count_cols = [
            *self.grams.drop("gram").columns,
            *self.contexts.drop("context").columns,
        ]
        sorted_levels = F.array_sort(F.collect_list(F.struct("length", *count_cols)))
        event_levels = with_counts.groupBy("event", "uses").agg(
            sorted_levels.alias("levels")
        )
        log_ratio = F.log(_interpolated_probability(ALLOW, self.order)) - F.log(
            _interpolated_probability(BLOCK, self.order)
        )
        # Decimal sums are order-independent, so a URL's verdict does not depend on the partitioning.
        event_scores = Checkpoint(
            event_levels.select(
                "event", "uses", log_ratio.cast("decimal(14, 9)").alias("log_ratio")
            )
        ).rows
        scored = lookup_join(events, event_scores, "event", "inner", demand="uses")
        mean_ratios = scored.groupBy("key").agg(
            (F.sum("log_ratio").cast("double") / F.count("*")).alias("ratio")
        )
        return keyed_urls.join(mean_ratios.hint("merge"), "key").drop("key")


def apply_rules(pages: DataFrame, rules: Sequence[Rule], url: str = "url") -> DataFrame:
    """Add ``host``, ``path``, the longest matching ``rule`` (ties go to the first listed) and its ``verdict``.

    The host is everything between the first ``://`` and the path, with ASCII letters lower-cased. A null URL or one
    without ``://`` has an empty host and path. Rule and verdict are null if no rule matches.
    """
    authority, path = (
        F.coalesce(F.regexp_extract(url, r"://([^/?#]*)([^?#]*)", group), F.lit(""))
        for group in (1, 2)
    )
    parsed = pages.withColumns(
        {"host": F.translate(authority, ascii_uppercase, ascii_lowercase), "path": path}
    )
    rule_name = F.lit(None).cast("string")
    verdict = F.lit(None).cast("string")
    for rule in reversed(sorted(rules, key=lambda rule: -len(rule.host + rule.path))):
        is_match = F.concat(F.lit("."), "host").endswith(f".{rule.host}") & F.col(
            "path"
        ).startswith(rule.path)
        rule_name = F.when(is_match, rule.host + rule.path).otherwise(rule_name)
        verdict = F.when(is_match, rule.verdict).otherwise(verdict)
    return parsed.withColumns({"rule": rule_name, "verdict": verdict})


def fit_url_model(
    labelled: DataFrame, order: int = 4, url: str = "url", verdict: str = "verdict"
) -> UrlModel:
    """Fit a model on the distinct URLs labelled ``allow`` or ``block``, with contexts of up to ``order`` characters.

    80% of the URLs supply the n-gram counts. The rest are held out to calibrate the ratio by Platt scaling (Platt, 1999).
    """
    non_null = labelled.select(
        F.col(url).alias("url"), F.col(verdict).alias("verdict")
    ).dropna()
    examples = Checkpoint(
        repartition_by_document(
            non_null.filter(F.col("verdict").isin(ALLOW, BLOCK)).distinct(), "url"
        )
    ).rows
    is_held_out = F.pmod(F.xxhash64("url"), F.lit(_CALIBRATION_SHARE)) == 0

    label_counts = (
        F.count_if(F.col("verdict") == label).alias(label) for label in (ALLOW, BLOCK)
    )
    events = (
        _explode_char_events(examples.filter(~is_held_out), order)
        .groupBy("event")
        .agg(*label_counts)
    )
    ngram_totals = (F.sum(label).alias(label) for label in (ALLOW, BLOCK))
    ngrams = Checkpoint(
        _explode_contexts(events, order).groupBy("gram", "context").agg(*ngram_totals)
    ).rows
    context_totals = [F.sum(label).alias(f"{label}_total") for label in (ALLOW, BLOCK)]
    distinct_counts = [
        F.count_if(F.col(label) > 0).alias(f"{label}_kinds") for label in (ALLOW, BLOCK)
    ]
    model_args = (
        order,
        ngrams.drop("context"),
        Checkpoint(
            ngrams.groupBy("context").agg(*context_totals, *distinct_counts)
        ).rows,
    )

    held_out = examples.filter(is_held_out)
    scored = held_out.join(UrlModel(*model_args).ratios(held_out), "url")
    histogram = scored.groupBy(
        F.round("ratio", _CALIBRATION_DIGITS), F.col("verdict") == ALLOW
    ).count()
    return UrlModel(
        *model_args,
        *_fit_logistic_calibration(
            *np.array(sorted(histogram.collect()), float).reshape(-1, 3).T
        ),
    )


def filter_urls(
    pages: DataFrame,
    rules: Sequence[Rule],
    model: UrlModel | None = None,
    url: str = "url",
) -> DataFrame:
    """Add the columns of :func:`apply_rules` and ``allow_probability``, and assign every page a ``verdict``.

    A URL that matches no rule is allowed if that probability is at least 0.5. If ``model`` is omitted, one is trained
    on the pages that match a rule. Null URLs are scored as empty strings, and long URLs are not truncated. A model
    trained on no data allows every URL.
    """
    with_rules = apply_rules(pages, rules, url)
    model = model or fit_url_model(with_rules, url=url)
    join_key = unique_column_name(with_rules, "url")
    url_or_empty = F.coalesce(url, F.lit(""))
    log_odds = model.slope * F.col("ratio") + model.intercept
    probabilities = model.ratios(pages.select(url_or_empty.alias("url"))).select(
        "url", 1 / (1 + F.exp(-log_odds))
    )
    keyed_pages = with_rules.drop("allow_probability").withColumn(
        join_key, url_or_empty
    )
    scored = skewed_join(
        keyed_pages, probabilities.toDF(join_key, "allow_probability"), join_key
    ).drop(join_key)
    model_verdict = F.when(F.col("allow_probability") >= 0.5, ALLOW).otherwise(BLOCK)
    return scored.withColumn("verdict", F.coalesce("verdict", model_verdict))


def _explode_char_events(urls: DataFrame, order: int) -> DataFrame:
    """Emit one ``event`` per URL character and end marker: the ``order`` preceding characters plus that character."""
    padded = F.concat(F.lit(_START * order), "url", F.lit(_END))
    return urls.withColumn(
        "event",
        F.explode(
            F.regexp_extract_all(padded, F.lit(f"(?s)(?=(.{{{order + 1}}}))."), 1)
        ),
    )


def _explode_contexts(events: DataFrame, order: int) -> DataFrame:
    """Emit one row per event and context ``length``; ``gram`` is the ``context`` plus the predicted character."""
    length = F.col("length")
    levels = events.withColumn("length", F.explode(F.sequence(F.lit(0), F.lit(order))))
    substring_lengths = {"context": length, "gram": length + 1}
    return levels.withColumns(
        {
            name: F.substring("event", order + 1 - length, size)
            for name, size in substring_lengths.items()
        }
    )


def _interpolated_probability(label: str, order: int) -> Column:
    """Return the Witten-Bell probability. A context's backoff weight grows with its number of distinct next characters."""

    def interpolate(lower_order_prob: Column, length: int) -> Column:
        level = F.col("levels")[length]
        count, total, n_distinct = (
            F.coalesce(level[label + suffix], F.lit(0))
            for suffix in ("", "_total", "_kinds")
        )
        backoff_weight = F.greatest(n_distinct, F.lit(1))
        return (count + backoff_weight * lower_order_prob) / (total + backoff_weight)

    return reduce(interpolate, range(order + 1), F.lit(1 / _ALPHABET_SIZE))


def _fit_logistic_calibration(
    ratios: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> tuple[float, float]:
    """Fit a logistic slope and intercept, L2-regularized towards (1, 0) so they stay finite on separable data."""
    design = np.column_stack([ratios, np.ones_like(ratios)])
    prior = np.array([1.0, 0.0])

    def loss(coefs: np.ndarray) -> float:
        return (
            weights @ (np.logaddexp(0, design @ coefs) - labels * (design @ coefs))
            + ((coefs - prior) ** 2).sum() / 2
        )

    coefs = prior
    for _ in range(50):
        probabilities = sigmoid(design @ coefs)
        hessian = design.T * (
            weights * probabilities * (1 - probabilities)
        ) @ design + np.eye(2)
        step = np.linalg.solve(
            hessian, design.T @ (weights * (labels - probabilities)) - (coefs - prior)
        )
        coefs = min(
            (coefs + step / 2**n_halvings for n_halvings in range(20)), key=loss
        )
    return float(coefs[0]), float(coefs[1])
