"""Multinomial Naive Bayes implemented as one aggregation and one join.

The score of a class is ``ln(prior) + sum(weight * ln((k + alpha) / (t + alpha * V)))`` over a document's
in-vocabulary terms, where ``k`` is the term's total weight (``mass``) in the class, ``t`` the total weight of the
class and ``V`` the vocabulary size. The model stores only these totals, so smoothing and priors are applied at scoring
time and can be tuned without refitting. Storage is sparse, with one row per observed (term, class) pair, so rare or
noisy labels add only a few rows.

Classes are also stored as a table, hashed into buckets called pages. A document is scored only against the pages that
contain one of its terms. All other classes are accounted for by the bounded-size summaries in ``class_lines``.

Features are a term table with an optional ``weight`` column, which defaults to 1.
"""

import math
from collections import Counter
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from lexigrade.functions.arrays import literal_array, normalize_by_sum
from lexigrade.models.class_lines import (
    SERIES,
    Line,
    exponential_series,
    sum_of_exponentials,
    upper_envelope,
)
from lexigrade.operators.joins import Lookup
from lexigrade.runtime.partitioning import run_concurrently
from lexigrade.runtime.storage import materialize
from lexigrade.sources.tables import write_tables

# Scores within this tolerance are tied and resolve to the smallest label, regardless of summation order.
TIE_TOLERANCE = 1e-9

EQUAL, FITTED = "equal", "fitted"

# Target number of classes per page. The classes of a page are scored together.
PAGE = 32

_TERM_WEIGHTS_SCHEMA = "label string, mass double, uses bigint"
_CLASSES_SCHEMA = "label string, documents bigint, mass double, n_terms bigint"
_SCORE_LINES_TYPE = "array<struct<slope: double, height: double, label: string>>"


@dataclass(frozen=True)
class Smoothing:
    """The pseudo-count ``alpha`` and the prior type: ``equal`` (uniform) or ``fitted`` (training class frequencies)."""

    alpha: float = 1.0
    prior_kind: str = FITTED

    def __post_init__(self) -> None:
        if self.alpha <= 0 or self.prior_kind not in (EQUAL, FITTED):
            raise ValueError(
                f"alpha must be positive and prior_kind {EQUAL!r} or {FITTED!r}: {self}"
            )


@dataclass(frozen=True)
class NaiveBayes:
    """A fitted multinomial Naive Bayes model.

    ``terms`` holds ``mass`` and ``uses`` per term and ``label``; ``classes`` holds ``documents`` and ``mass`` per label.

    :meth:`fit_held_out` produces one model per value of the ``fold`` column. That value is stored in the ``model``
    column of ``classes`` and indexes the vocabulary sizes in ``n_terms``. Without folds, the model index is 0.
    """

    terms: DataFrame
    classes: DataFrame
    n_terms: Sequence[int]
    fold: str | None = None

    @classmethod
    def fit(
        cls, features: DataFrame, documents: DataFrame, label: str = "gold"
    ) -> "NaiveBayes":
        """Fit on the training ``features``; ``documents`` has one row per training document, for the priors."""
        terms = materialize(_sum_term_weights(features, label))
        classes = _aggregate_class_totals(
            _partial_class_totals(terms, documents, label).withColumn("model", F.lit(0))
        )
        vocabulary = terms.select("term").distinct()
        stored_classes, n_terms = run_concurrently(
            terms.sparkSession, lambda: materialize(classes), vocabulary.count
        )
        return cls(terms, stored_classes, [n_terms])

    @classmethod
    def fit_held_out(
        cls,
        features: DataFrame,
        documents: DataFrame,
        n_folds: int,
        label: str = "gold",
        fold: str = "fold_no",
    ) -> "NaiveBayes":
        """Fit an out-of-fold model for each fold from 0 to ``n_folds - 1`` in a single pass.

        Term weights are additive, so a fold's model is the sum of the other folds' partial aggregates. Its vocabulary
        excludes the terms that occur only in the held-out fold.
        """
        fold_terms = materialize(_sum_term_weights(features, label, fold))
        folds_by_term = fold_terms.groupBy("term").agg(
            F.collect_set(fold).alias("folds")
        )
        exclusive_fold = F.when(F.size("folds") == 1, F.col("folds")[0])
        other_folds = F.array_remove(
            F.sequence(F.lit(0), F.lit(n_folds - 1)), F.col(fold).cast("int")
        )
        partials = _partial_class_totals(fold_terms, documents, label, fold).withColumn(
            "model", F.explode(other_folds)
        )
        classes, term_counts = run_concurrently(
            fold_terms.sparkSession,
            lambda: materialize(_aggregate_class_totals(partials)),
            lambda: Counter(
                dict(folds_by_term.groupBy(exclusive_fold).count().collect())
            ),
        )
        # A fold needs the other folds' weights only for the terms it contains.
        replicated = fold_terms.join(folds_by_term, "term").withColumn(
            fold, F.explode(F.array_remove("folds", F.col(fold)))
        )
        terms = replicated.withColumn("uses", F.ceil(F.col("uses") / n_folds)).drop(
            "folds"
        )
        return cls(
            terms,
            classes,
            [
                term_counts.total() - term_counts[held_out]
                for held_out in range(n_folds)
            ],
            fold,
        )

    def merge_classes(self, rename: Callable[[Column], Column]) -> "NaiveBayes":
        """Return a model equivalent to one fitted on the renamed labels."""
        terms, classes = (
            table.withColumn("label", rename(F.col("label")))
            for table in (self.terms, self.classes)
        )
        return replace(self, terms=terms, classes=_aggregate_class_totals(classes))

    def save(self, path: str) -> None:
        write_tables(self.tables(), path)

    def tables(self) -> dict[str, DataFrame]:
        """Return the tables that :meth:`save` writes and :meth:`load` reads."""
        if self.fold:
            raise ValueError(
                "held-out models serve their own folds only; fit on all rows to save a model"
            )
        classes = self.classes.drop("model").withColumn(
            "n_terms", F.lit(self.n_terms[0]).cast("long")
        )
        return {"terms": self.terms, "classes": classes}

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, term_type: str = "string"
    ) -> "NaiveBayes":
        classes = spark.read.schema(_CLASSES_SCHEMA).parquet(f"{path}/classes")
        terms = spark.read.schema(f"term {term_type}, {_TERM_WEIGHTS_SCHEMA}").parquet(
            f"{path}/terms"
        )
        n_terms = [row.n_terms for row in classes.head(1)] or [0]
        return cls(
            terms, classes.drop("n_terms").withColumn("model", F.lit(0)), n_terms
        )

    def predict(
        self,
        features: DataFrame,
        key_cols: Sequence[str],
        smoothing: Smoothing = Smoothing(),
        small_batch: bool = False,
        posteriors: bool = False,
    ) -> DataFrame:
        """Return the ``predicted`` class and its ``probability`` for each document, identified by ``key_cols``.

        With ``posteriors``, score every class and add a ``posteriors`` map from label to probability. With
        ``small_batch``, a model too large to broadcast is first filtered to the terms in the batch.
        """
        return self.predict_each(
            features, key_cols, [smoothing], small_batch, posteriors
        ).drop("candidate")

    def predict_each(
        self,
        features: DataFrame,
        key_cols: Sequence[str],
        candidates: Sequence[Smoothing],
        small_batch: bool = False,
        posteriors: bool = False,
    ) -> DataFrame:
        """Like :meth:`predict`, but return one row per document and ``candidate`` index, using a single join."""
        alpha_cols = {
            alpha: f"logs{i}"
            for i, alpha in enumerate({config.alpha for config in candidates})
        }
        evidence = self._evidence(
            features, key_cols, alpha_cols, small_batch, all_pages=posteriors
        )
        has_unscored = self._n_pages > 1 and not posteriors
        scores = F.array(
            *(
                self._contest(F.col(alpha_cols[config.alpha]), config, has_unscored)
                for config in candidates
            )
        )
        exploded = evidence.select(
            *key_cols, F.posexplode(scores).alias("candidate", "contest")
        )
        predictions = _select_predictions(
            exploded.select(*key_cols, "candidate", "contest.*"),
            [*key_cols, "candidate"],
        )
        return predictions if posteriors else predictions.drop("posteriors")

    @property
    def _keys(self) -> list[str]:
        return ["term", self.fold] if self.fold else ["term"]

    @property
    def _model(self) -> Column:
        return F.col(self.fold).cast("int") if self.fold else F.lit(0)

    @cached_property
    def _sizes(self) -> list[list[Row]]:
        """Per model, one row per distinct class size (``documents``): fewer than sqrt(2N) rows for N documents.

        Among classes of equal size, only the one with the lowest total weight (``lightest``) or the smallest label
        (``first``) can be predicted without a matching term.
        """
        min_by_mass = F.min(F.struct(F.round("mass", 10).alias("mass"), "label")).alias(
            "lightest"
        )
        min_by_label = F.min(F.struct("label", "mass")).alias("first")
        rows = (
            self.classes.groupBy("model", "documents")
            .agg(F.count("*").alias("n"), min_by_mass, min_by_label)
            .collect()
        )
        return [
            [row for row in rows if row.model == model]
            for model in range(len(self.n_terms))
        ]

    @property
    def _n_pages(self) -> int:
        return (
            math.ceil(
                max(
                    sum(group.n for group in size_groups) for size_groups in self._sizes
                )
                / PAGE
            )
            or 1
        )

    @cached_property
    def _class_pages(self) -> Lookup:
        """Lookup from model and page to the classes on that page (``members``)."""
        page = (
            F.pmod(F.xxhash64("label"), F.lit(self._n_pages)).cast("int").alias("page")
        )
        members = F.sort_array(
            F.collect_list(F.struct("label", "documents", "mass"))
        ).alias("members")
        return Lookup(
            materialize(self.classes.groupBy("model", page).agg(members)),
            ["model", "page"],
        )

    @cached_property
    def _page_width(self) -> int:
        if self._n_pages == 1:
            return max(
                sum(group.n for group in size_groups) for size_groups in self._sizes
            )
        return self._class_pages.table.agg(F.max(F.size("members"))).first()[0]

    @cached_property
    def _term_pages(self) -> Lookup:
        """Lookup from term to the ``pages`` it occurs in and their flattened per-class weights (``masses``)."""
        positions = self._class_pages.table.select(
            "model", "page", F.posexplode("members.label").alias("place", "label")
        )
        positions = F.broadcast(positions) if self._class_pages.is_small else positions
        indexed_terms = self.terms.withColumn("model", self._model).join(
            positions, ["model", "label"], "left"
        )
        masses = _per_class_array("sum(if(place = {}, mass, 0D))", self._page_width)
        by_page = (
            indexed_terms.fillna({"page": 0})
            .repartition("term")
            .groupBy(*self._keys, "page")
        )
        pages = by_page.agg(masses.alias("masses"), F.sum("uses").alias("uses"))
        entries = F.collect_list(F.struct("page", "masses"))
        aggs = (
            entries["page"].alias("pages"),
            F.flatten(entries["masses"]).alias("masses"),
            F.sum("uses").alias("uses"),
        )
        return Lookup(
            materialize(pages.groupBy(*self._keys).agg(*aggs)), self._keys, "uses"
        )

    def _evidence(
        self,
        features: DataFrame,
        key_cols: Sequence[str],
        alpha_cols: dict[float, str],
        small_batch: bool,
        all_pages: bool,
    ) -> DataFrame:
        """Aggregate the inputs needed to score each document.

        Returns its in-vocabulary weight (``known``), the classes on its pages (``members``) and their log-likelihood
        contributions for each alpha.
        """
        width = self._page_width
        group_cols = list(dict.fromkeys([*key_cols, *self._keys[1:]]))
        log_sums = (
            _per_class_array(
                f"coalesce(sum(weight * ln(1 + masses[slot * {width} + {{}}] / {alpha}D)), 0)",
                width,
            ).alias(name)
            for alpha, name in alpha_cols.items()
        )
        term_pages = (
            self._term_pages.narrowed_to(features) if small_batch else self._term_pages
        )
        entries = term_pages.join(_weighted(features)).select(
            "*", F.posexplode_outer("pages").alias("slot", "page")
        )
        if all_pages and self._n_pages > 1:
            page_ids = F.explode(F.sequence(F.lit(0), F.lit(self._n_pages - 1)))
            entries = entries.unionByName(
                features.select(*group_cols).distinct().withColumn("page", page_ids),
                True,
            )
        known_weight = F.sum(
            F.when(F.col("slot") == 0, F.col("weight")).otherwise(0.0)
        ).alias("known")
        per_page = (
            entries.fillna({"page": 0})
            .groupBy(*group_cols, "page")
            .agg(known_weight, *log_sums)
        )
        evidence = self._class_pages.join(per_page.withColumn("model", self._model))
        if self._n_pages == 1:
            return evidence
        arrays = F.struct(
            "members",
            *(
                F.slice(name, 1, F.size("members")).alias(name)
                for name in alpha_cols.values()
            ),
        )
        matched_pages = F.collect_list(F.when(F.isnotnull("members"), arrays))
        flattened = (
            F.flatten(matched_pages[name]).alias(name)
            for name in ("members", *alpha_cols.values())
        )
        return evidence.groupBy(*group_cols, "model").agg(
            F.sum("known").alias("known"), *flattened
        )

    def _contest(
        self, log_sums: Column, smoothing: Smoothing, has_unscored: bool
    ) -> Column:
        """Build the struct of class scores for a document.

        ``rivals`` are the classes on its matched pages, ``outsiders`` the upper-envelope classes that may outscore
        them, and ``all_lines`` the result of :meth:`_all_lines`. Each class has a ``score`` and a baseline score
        (``counted``) that is already included in ``all_lines``.
        """
        known_weight = F.col("known")

        def score_matched_class(member: Column, index: Column) -> Column:
            baseline = _log_prior(
                member["documents"], smoothing
            ) - known_weight * self._slope(member["mass"], smoothing)
            counted = (baseline if has_unscored else F.lit(-math.inf)).alias("counted")
            return F.struct(
                (baseline + log_sums[index]).alias("score"),
                member["label"].alias("label"),
                counted,
            )

        def score_envelope_class(line: Column) -> Column:
            score = line["height"] - known_weight * line["slope"]
            return F.struct(
                score.alias("score"),
                line["label"].alias("label"),
                score.alias("counted"),
            )

        envelopes = (
            self._envelope(model, smoothing) if has_unscored else []
            for model in range(len(self.n_terms))
        )
        return F.struct(
            F.transform("members", score_matched_class).alias("rivals"),
            F.transform(
                _lookup_by_model(envelopes, _SCORE_LINES_TYPE), score_envelope_class
            ).alias("outsiders"),
            (self._all_lines(smoothing) if has_unscored else F.lit(-math.inf)).alias(
                "all_lines"
            ),
        )

    def _slope(self, mass: Column, smoothing: Smoothing) -> Column:
        """Return a class's score penalty per unit of in-vocabulary weight, before adding its term contributions."""
        return F.log(
            mass / smoothing.alpha
            + _lookup_by_model((max(n, 1) for n in self.n_terms), "bigint")
        )

    def _envelope(self, model: int, smoothing: Smoothing) -> list[dict]:
        def build_line(group: Row, member: Row) -> Line:
            slope = math.log(
                member.mass / smoothing.alpha + max(self.n_terms[model], 1)
            )
            return Line(
                slope,
                math.log(group.documents) if smoothing.prior_kind == FITTED else 0.0,
                member.label,
            )

        size_groups = self._sizes[model]
        by_prior = sorted(
            (build_line(group, group.first) for group in size_groups),
            key=lambda line: (-line.height, line.label),
        )
        envelope = upper_envelope(
            (build_line(group, group.lightest) for group in size_groups),
            2 * TIE_TOLERANCE,
        )
        return [line._asdict() for line in envelope + by_prior[:1]]

    def _all_lines(self, smoothing: Smoothing) -> Column:
        """Return the log-sum-exp of all classes' baseline scores, which assume no matching terms."""
        min_masses = (
            min((group.lightest.mass for group in size_groups), default=0.0)
            for size_groups in self._sizes
        )
        min_slope = self._slope(_lookup_by_model(min_masses, "double"), smoothing)
        excess = self._slope(F.col("mass"), smoothing) - min_slope
        lines = self.classes.withColumns(
            {"height": _log_prior(F.col("documents"), smoothing), "excess": excess}
        )
        series = _lookup_by_model(exponential_series(lines, len(self.n_terms)), SERIES)
        return (
            F.log(sum_of_exponentials(series, F.col("known")))
            - F.col("known") * min_slope
        )


def explode_posteriors(predictions: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return one row per document and ``label``. Probabilities below 1e-300 are close to underflow and are set to 0."""
    exploded = predictions.select(
        *key_cols, F.explode("posteriors").alias("label", "probability")
    )
    return exploded.withColumn(
        "probability",
        F.when(F.col("probability") >= 1e-300, F.col("probability")).otherwise(0.0),
    )


def vectors_to_features(vectors: DataFrame, *key_cols: str) -> DataFrame:
    """Explode sparse vectors into a term table, using ``term_ids`` as the terms."""
    entries = F.arrays_zip(
        F.col("term_ids").alias("term"), F.col("weights").alias("weight")
    )
    return vectors.select(*key_cols, F.inline_outer(entries))


def _select_predictions(scores: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    # Subtract the maximum score before exponentiating to avoid underflow on very long documents.
    def shifted_exp(score: Column) -> Column:
        return F.exp(score - F.col("top"))

    def update_normalizer(acc: Column, entry: Column) -> Column:
        return acc + shifted_exp(entry["score"]) - shifted_exp(entry["counted"])

    class_scores = F.concat("rivals", "outsiders")
    tied = F.filter(
        class_scores, lambda entry: entry["score"] - F.col("top") >= -TIE_TOLERANCE
    )
    by_label = F.transform(
        tied,
        lambda entry: F.struct(
            entry["label"].alias("label"), entry["score"].alias("score")
        ),
    )
    with_best = scores.withColumn("top", F.array_max(class_scores["score"])).withColumn(
        "winner", F.array_min(by_label)
    )
    normalizer = F.aggregate(
        "rivals", shifted_exp(F.col("all_lines")), update_normalizer
    )
    return with_best.select(
        *key_cols,
        F.col("winner.label").alias("predicted"),
        (shifted_exp(F.col("winner.score")) / normalizer).alias("probability"),
        F.map_from_arrays(
            "rivals.label", normalize_by_sum(F.transform("rivals.score", shifted_exp))
        ).alias("posteriors"),
    )


def _log_prior(documents: Column, smoothing: Smoothing) -> Column:
    """Return the log prior, up to a constant shared by all classes."""
    return F.log(documents) if smoothing.prior_kind == FITTED else F.lit(0.0)


def _lookup_by_model(values: Iterable, kind: str) -> Column:
    return F.get(literal_array(values, kind), "model")


def _partial_class_totals(
    terms: DataFrame, documents: DataFrame, label: str, *by: str
) -> DataFrame:
    counts = documents.select(
        F.col(label).alias("label"),
        *by,
        F.lit(1).alias("documents"),
        F.lit(0.0).alias("mass"),
    )
    return counts.unionByName(
        terms.select("label", *by, F.lit(0).alias("documents"), "mass")
    )


def _aggregate_class_totals(parts: DataFrame) -> DataFrame:
    totals = parts.groupBy("model", "label").agg(
        *(F.sum(name).alias(name) for name in ("documents", "mass"))
    )
    return totals.filter("documents > 0 AND label IS NOT NULL")


def _weighted(features: DataFrame) -> DataFrame:
    return (
        features
        if "weight" in features.columns
        else features.withColumn("weight", F.lit(1.0))
    )


def _sum_term_weights(features: DataFrame, label: str, *by: str) -> DataFrame:
    non_null = _weighted(features).dropna(subset=["term", "weight"])
    grouped = non_null.groupBy("term", F.col(label).alias("label"), *by)
    return grouped.agg(F.sum("weight").alias("mass"), F.count("*").alias("uses"))


def _per_class_array(template: str, width: int) -> Column:
    """Build an array with one SQL expression per class, replacing ``{}`` in ``template`` with the class index."""
    return F.expr(
        f"cast(array({', '.join(template.format(i) for i in range(width))}) AS array<double>)"
    )
