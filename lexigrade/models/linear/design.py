"""Block-partitioned design matrix of term counts, built once and shared by all models.

Documents with identical tokens are deduplicated into one *text*, stored with its document count per label. Duplicates
therefore cause no block skew, and duplicates with conflicting labels cannot slow convergence.

Every feature is ``document scale * count * term scale``. Count and TF-IDF features, and the vocabularies of
different folds, differ only in the two scales, so ten folds share one copy of the counts.

Terms fall into three groups. *Head* terms are the most frequent, up to a fixed limit. *Tail* terms are all
others that occur more than once. Most terms occur only once and are *private* to their text; only the number
of such terms per text is stored.

Arrays are indexed by text or term, then by model or *split* (a distinct set of training parts), and then
by feature *kind*.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexigrade.models.linear import sparse
from lexigrade.models.linear.families import Families
from lexigrade.models.linear.tasks import LinearTask
from lexigrade.operators.joins import Lookup
from lexigrade.operators.ordering import with_position
from lexigrade.operators.terms import term_occurrences
from lexigrade.operators.vocabulary import TFIDF
from lexigrade.runtime.blocks import Block, Blocks

GROUPS = ("head", "tail")

# Two independent 64-bit hashes of the tokens.
TEXT_KEY = ["_text0", "_text1"]

# Building a broadcast takes several times its size in driver memory, so large vocabularies broadcast only top terms.
MAX_BROADCAST_BYTES = 2**23
BROADCAST_TERMS = 2**16


@dataclass(frozen=True)
class ModelLayout:
    """Mapping from models to the array indices of a block."""

    tasks: Sequence[LinearTask]
    part_sizes: dict[int, int]
    head_size: int = 0

    @property
    def splits(self) -> list[tuple[int, ...]]:
        return sorted({task.parts for task in self.tasks})

    @property
    def kinds(self) -> list[str]:
        return sorted({kind for task in self.tasks for kind in task.blocks})

    @property
    def split_of_model(self) -> list[int]:
        splits = self.splits
        return [splits.index(task.parts) for task in self.tasks]

    @property
    def leaders(self) -> np.ndarray:
        """For each model, the index of the lowest-cost model with otherwise identical settings."""
        paths = [replace(task, cost=1) for task in self.tasks]
        by_cost = sorted(range(len(paths)), key=lambda model: self.tasks[model].cost)
        return np.array(
            [next(model for model in by_cost if paths[model] == path) for path in paths]
        )

    def n_documents(self, split: tuple[int, ...]) -> int:
        return sum(self.part_sizes.get(part, 0) for part in split)


def with_text_key(documents: DataFrame) -> DataFrame:
    return documents.withColumns(
        {name: F.xxhash64(F.lit(seed), "tokens") for seed, name in enumerate(TEXT_KEY)}
    )


def distinct_texts(documents: DataFrame, tasks: Sequence[LinearTask]) -> DataFrame:
    """Deduplicate documents by text key and ``tokens``, setting ``trains`` if any model trains on the text."""
    is_training = F.col("part").isin({part for task in tasks for part in task.parts})
    return documents.groupBy(*TEXT_KEY, "tokens").agg(
        F.max(is_training).alias("trains")
    )


def repeated_terms(occurrences: DataFrame) -> DataFrame:
    """Return the training terms with ``uses`` > 1, assigning IDs by descending training frequency ``cf``."""
    terms = (
        occurrences.groupBy("term")
        .agg(F.count("*").alias("uses"), F.count_if("trains").alias("cf"))
        .filter((F.col("uses") > 1) & (F.col("cf") > 0))
    )
    return with_position(terms, [F.desc("cf"), F.xxhash64("term"), "term"], "term_id")


def with_term_ids(occurrences: DataFrame, terms: DataFrame) -> DataFrame:
    """Replace each ``term`` with its ``_term_id`` from :func:`repeated_terms`, or null if there is no match.

    The most frequent terms cover most occurrences, so with a large vocabulary only the rest need a shuffle join.
    """
    term_ids = terms.select("term", "uses", F.col("term_id").alias("_term_id"))
    make_lookup = partial(
        Lookup, on="term", demand="uses", most_bytes=MAX_BROADCAST_BYTES
    )
    if (full_lookup := make_lookup(term_ids)).is_small:
        return full_lookup.join(occurrences).drop("term", "uses")
    is_common = F.col("_term_id") < BROADCAST_TERMS
    is_matched = F.col("_term_id").isNotNull()
    joined = make_lookup(term_ids.filter(is_common)).join(occurrences).drop("uses")
    rare = (
        make_lookup(term_ids.filter(~is_common))
        .join(joined.filter(~is_matched).drop("_term_id"))
        .drop("uses")
    )
    return joined.filter(is_matched).unionByName(rare).drop("term")


def pack_texts(
    documents: DataFrame,
    texts: DataFrame,
    families: DataFrame,
    terms: DataFrame,
    ngrams: tuple[int, int],
    layout: ModelLayout,
    count: int,
) -> Blocks:
    """Pack the texts into ``count`` blocks and compute the feature scales for every model."""

    def with_family(df: DataFrame) -> DataFrame:
        return df.join(families, TEXT_KEY, "left").withColumn(
            "_family", F.coalesce("_family", F.xxhash64(*TEXT_KEY))
        )

    occurrences = (
        term_occurrences(with_family(texts.drop("trains")), ngrams)
        .dropna(subset="term")
        .drop("n_words")
    )
    term_rows = with_term_ids(occurrences, terms)
    label_columns = sorted({task.label for task in layout.tasks})
    label_counts = documents.groupBy(*TEXT_KEY, "part", *label_columns).agg(
        F.count("*").alias("_copies")
    )
    rows = with_family(label_counts).unionByName(term_rows, allowMissingColumns=True)
    count_blocks = Blocks.pack(
        rows, TEXT_KEY, count, partial(_count_terms, layout=layout), by="_family"
    )
    with count_blocks.with_sums(_local_frequencies) as with_frequencies:
        return with_frequencies.update(partial(_with_scales, layout=layout))


def term_scale(block: Block, doc_freq: np.ndarray) -> np.ndarray:
    """Convert (term, split) document frequencies to (term, split, kind) scales; 0 where a split lacks the term."""
    idf = np.log((block["split_sizes"] + 1) / (doc_freq.astype(np.float32) + 1)) + 1
    scales = [
        idf * (doc_freq > 0) if is_tfidf else doc_freq > 0
        for is_tfidf in block["is_tfidf"]
    ]
    return np.stack(scales, axis=2, dtype=np.float32)


def features_matmul(
    block: Block, group: str, weights: np.ndarray, power: int = 1
) -> np.ndarray:
    """Multiply the ``head`` or ``tail`` features by ``weights`` (term, model, kind), returning (text, model)."""
    scaled = weights * _model_scale(block, group, power)
    sums = sparse.multiply(
        block[group]["by_document"], len(block["texts"]), scaled, power
    )
    return _sum_over_kinds(sums * block["scale"] ** power)


def features_transpose_matmul(
    block: Block, group: str, coefficients: np.ndarray, power: int = 1
) -> np.ndarray:
    """Apply the transpose of :func:`features_matmul`, aggregating ``coefficients`` (text, model) by term."""
    scaled = coefficients.astype(np.float32)[:, :, None] * block["scale"] ** power
    sums = sparse.multiply(
        block[group]["by_term"], len(block[group]["ids"]), scaled, power
    )
    return sums * _model_scale(block, group, power)


def member_squares(
    block: Block, group: str, weights: np.ndarray | float = 1.0
) -> np.ndarray:
    """Compute :func:`features_matmul` with squared features for each family member's residual and shared part."""
    factors = weights * _model_scale(block, group, 2)
    return Families(*block["families"]).squares(
        block[group]["by_member"], factors, block["scale"]
    )


def of_models(block: Block, models: np.ndarray) -> Block:
    """Return the block restricted to the given models."""
    subset = {
        name: block[name].take(models, axis=1)
        for name in ("scale", "positives", "negatives")
    }
    subset["split_of_model"] = np.take(block["split_of_model"], models)
    subset["squares"] = {
        group: values.take(models, axis=1) for group, values in block["squares"].items()
    }
    dense = (
        (np.flatnonzero(np.isin(models, model_ids)), features)
        for model_ids, features in block["dense"]
    )
    subset["dense"] = [
        (model_ids, features) for model_ids, features in dense if len(model_ids)
    ]
    return block | subset


def _model_scale(block: Block, group: str, power: int) -> np.ndarray:
    return (term_scale(block, block[group]["df"]) ** power).take(
        block["split_of_model"], axis=1
    )


def _sum_over_kinds(values: np.ndarray) -> np.ndarray:
    return sum(np.moveaxis(values, 2, 0))


def _count_terms(table: pa.Table, layout: ModelLayout) -> Block:
    # The table is sorted by key, so each text's label count rows and term rows are contiguous.
    is_new_text = np.append(
        True,
        np.any([np.diff(table[column].to_numpy()) != 0 for column in TEXT_KEY], axis=0),
    )
    text_ids = np.cumsum(is_new_text) - 1
    is_term = table["_copies"].is_null().to_numpy()
    rows = text_ids[is_term]
    term_ids = table["_term_id"].fill_null(-1).to_numpy()[is_term]
    texts = table.select(TEXT_KEY).filter(is_new_text)
    label_rows = table.filter(~is_term)

    def count_docs(masks: list[np.ndarray]) -> np.ndarray:
        sums = [
            np.bincount(text_ids[~is_term], label_rows["_copies"].to_numpy() * mask)
            for mask in masks
        ]
        return np.stack(sums, axis=1).astype(np.int64)

    train_masks = [
        np.isin(label_rows["part"].to_numpy(), split) for split in layout.splits
    ]
    pos_masks = [
        pc.equal(label_rows[task.label], task.positive).fill_null(False).to_numpy()
        for task in layout.tasks
    ]
    model_masks = list(
        zip(pos_masks, (train_masks[split] for split in layout.split_of_model))
    )
    block = {
        "texts": texts,
        "copies": count_docs(train_masks),
        "positives": sparse.downcast_counts(
            count_docs([is_pos & is_train for is_pos, is_train in model_masks])
        ),
        "negatives": sparse.downcast_counts(
            count_docs([~is_pos & is_train for is_pos, is_train in model_masks])
        ),
        "private_terms": np.bincount(rows[term_ids < 0], minlength=len(texts)),
    }
    in_tail = term_ids >= layout.head_size
    families = Families.of(table["_family"].to_numpy()[is_new_text])
    block["families"] = families.members, families.sizes
    for group, in_group in zip(GROUPS, ((term_ids >= 0) & ~in_tail, in_tail)):
        ids, columns = np.unique(term_ids[in_group], return_inverse=True)
        by_document = sparse.count_pairs(rows[in_group], columns)
        by_term = sparse.count_pairs(columns, rows[in_group])
        block[group] = {"ids": ids, "by_document": by_document, "by_term": by_term}
        block[group]["by_member"] = families.split_counts(
            rows[in_group], columns, len(texts)
        )
    return block


def _term_ids(block: Block) -> np.ndarray:
    return np.concatenate([block[group]["ids"] for group in GROUPS])


def _local_frequencies(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Return term IDs and their counts in this block: training documents per split, then training texts per split."""
    weights = np.hstack([block["copies"], block["copies"] > 0])
    groups = [block[group] for group in GROUPS]
    counts = [
        sparse.multiply(sparse.binarize(terms["by_term"]), len(terms["ids"]), weights)
        for terms in groups
    ]
    return _term_ids(block), np.concatenate(counts).astype(np.int64)


def _with_scales(block: Block, layout: ModelLayout) -> Block:
    copies = block["copies"]
    split_of_model = layout.split_of_model
    frequencies = block.pop("vectors").reshape(-1, 2, copies.shape[1])
    # Each of a term's df training documents contributes 1/df, so the blocks' shares sum to the vocabulary size.
    vocabulary_share = (
        np.hsplit(_local_frequencies(block)[1], 2)[0] / np.maximum(frequencies[:, 0], 1)
    ).sum(0)
    block |= {
        "split_of_model": split_of_model,
        "split_sizes": np.array(
            [layout.n_documents(split) for split in layout.splits], np.float32
        ),
        "is_tfidf": np.array([kind == TFIDF for kind in layout.kinds]),
        "vocabulary_share": (vocabulary_share + block["private_terms"] @ (copies > 0))[
            split_of_model
        ],
        "dense": [],
    }

    # Private terms appear only in splits that train on their text, with a document frequency equal to its copy count.
    private_scale = term_scale(block, copies)
    private_sums = block["private_terms"][:, None, None] * private_scale
    squares = {"private": private_sums * private_scale}
    for group, freq in zip(GROUPS, np.split(frequencies, [len(block["head"]["ids"])])):
        block[group] |= {
            "df": sparse.downcast_counts(freq[:, 0]),
            "n_texts": sparse.downcast_counts(freq[:, 1]),
        }
        squares[group] = sparse.multiply(
            block[group]["by_document"],
            len(copies),
            term_scale(block, freq[:, 0]) ** 2,
            2,
        )

    norm = np.sqrt(sum(squares.values()))
    normalizer = np.where(block["is_tfidf"], 1 / np.where(norm > 0, norm, 1), 1)
    kind_mask = np.array(
        [[kind in task.blocks for kind in layout.kinds] for task in layout.tasks]
    )
    scale = (normalizer.take(split_of_model, axis=1) * kind_mask).astype(np.float32)

    def sum_per_model(values: np.ndarray, power: int) -> np.ndarray:
        return _sum_over_kinds(
            values.take(split_of_model, axis=1) * scale**power
        ).astype(np.float32)

    return block | {
        "scale": scale,
        "squares": {
            group: sum_per_model(values, 2) for group, values in squares.items()
        },
        "private_sum": sum_per_model(private_sums * copies[:, :, None], 1).sum(
            0, float
        ),
    }
