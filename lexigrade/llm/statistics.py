"""Document-level text statistics and the ratio features derived from them for the quality models."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexigrade.functions.arrays import seeded_uniform
from lexigrade.llm.columns import utf8_bytes, with_computed_columns
from lexigrade.llm.ragged import (
    Ragged,
    Words,
    byte_class,
    count_by_row,
    lengths_to_offsets,
    positions_to_rows,
    row_numbers,
    row_sizes,
)
from lexigrade.runtime.storage import Checkpoint

# Maps each feature to its (numerator, denominator). The first feature is a raw count.
FEATURES = {
    "n_words": ("n_words", None),
    "word_length": ("word_chars", "n_words"),
    "words_per_line": ("n_words", "n_lines"),
    "symbol_share": ("n_symbols", "word_chars"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "exclamations_per_word": ("n_exclamations", "n_words"),
    "sentences_per_word": ("n_sentence_ends", "n_words"),
    "short_word_share": ("n_short_words", "n_words"),
    "distinct_word_share": ("n_distinct_words", "n_words"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
    "duplicate_line_share": ("n_dup_lines", "n_lines"),
}

_COUNTED_BYTES = {
    "n_symbols": byte_class(rb"[#*$%&|<>]"),
    "n_capitals": byte_class(rb"[A-Z]"),
    "n_digits": byte_class(rb"[0-9]"),
    "n_exclamations": byte_class(rb"!"),
}
_CONTINUATION = byte_class(rb"[\x80-\xBF]")
_SENTENCE_END = byte_class(rb"[.?!]")
_LETTER = byte_class(rb"[A-Za-z\x80-\xFF]")
_SHORT_WORD_BYTES = 3


def text_counts(chunk: pa.Array) -> dict[str, np.ndarray]:
    """Compute the counts used by ``FEATURES`` for a chunk of UTF-8 texts. Words are split on ASCII whitespace."""
    texts = Ragged.of(chunk)
    words = Words.of(texts)
    word_sizes = words.stops - words.starts
    histograms = np.bincount(
        row_numbers(texts.offsets) * 256 + texts.values, minlength=256 * len(texts)
    )
    histograms = histograms.reshape(-1, 256)
    is_short = (word_sizes <= _SHORT_WORD_BYTES) & _LETTER[texts.values[words.starts]]
    return {
        "n_words": np.diff(words.offsets),
        "word_chars": np.diff(lengths_to_offsets(word_sizes)[words.offsets])
        - histograms[:, _CONTINUATION].sum(axis=1),
        **{
            name: histograms[:, byte_mask].sum(axis=1)
            for name, byte_mask in _COUNTED_BYTES.items()
        },
        "n_sentence_ends": count_by_row(
            _SENTENCE_END[texts.values[words.stops - 1]], words.offsets
        ),
        "n_short_words": count_by_row(is_short, words.offsets),
        **_count_word_repetition(words),
        **_count_line_repetition(chunk),
    }


def build_feature_matrix(counts: dict[str, np.ndarray]) -> np.ndarray:
    """Build a matrix with one column per entry in ``FEATURES``, treating 0/0 as 0."""
    ratios = (
        counts[numer] / (np.maximum(counts[denom], 1) if denom else 1)
        for numer, denom in FEATURES.values()
    )
    return np.column_stack(list(ratios))


def sample_labelled_documents(
    documents: DataFrame,
    labels: DataFrame,
    label: str,
    max_rows: int,
    key: str,
    text: str,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the features and labels of at most ``max_rows`` labelled documents, sampled by a hash of their ids.

    Null ids and labels other than 0 and 1 are ignored. Multiple labels for the same id are averaged.
    """
    valid_labels = labels.select(
        F.col(key).alias("id"), F.col(label).cast("double").alias("y")
    ).filter(F.col("y").isin(0, 1))
    texts = documents.select(F.col(key).alias("id"), utf8_bytes(text).alias("text"))
    mean_labels = valid_labels.groupBy("id").agg(F.avg("y").alias("y"))
    matched = Checkpoint(
        mean_labels.join(texts.select("id").distinct(), "id", "left_semi")
    ).rows
    # Downsample first; otherwise every partition would send ``max_rows`` rows to the task that applies the global limit.
    sample_key = seeded_uniform(0, "id")
    sampled = (
        matched.filter(sample_key * matched.count() < 2 * max_rows + 100)
        .orderBy(sample_key, "id")
        .limit(max_rows)
    )

    def compute_features(chunk: pa.Array) -> dict:
        return dict(zip(FEATURES, build_feature_matrix(text_counts(chunk)).T))

    schema = ", ".join(f"{name} double" for name in FEATURES)
    features = with_computed_columns(
        texts.join(F.broadcast(sampled), "id"), compute_features, schema, F.col("text")
    )
    table = (
        features.drop("text")
        .orderBy(sample_key, "id", *FEATURES)
        .limit(max_rows)
        .toArrow()
    )
    return (
        np.column_stack([table[name].to_numpy() for name in FEATURES]),
        table["y"].to_numpy(),
    )


def _count_word_repetition(words: Words) -> dict[str, np.ndarray]:
    """Count each text's distinct words and the words covered by a trigram that repeats within that text."""
    row_indices = row_numbers(words.offsets)
    # Ids are assigned in order of first appearance, so each text's ids are contiguous.
    word_ids = _dictionary_encode(
        row_indices << 32 | words.strings().dictionary_encode().indices.to_numpy()
    )
    cumulative_distinct = np.append(0, np.maximum.accumulate(word_ids) + 1)
    # A trigram can only repeat if its leading bigram does.
    starts = np.flatnonzero(row_indices[:-2] == row_indices[2:])
    ngram_ids = word_ids[starts]
    for shift in (1, 2):
        is_repeated = np.bincount(ngram_ids)[ngram_ids] > 1
        starts = starts[is_repeated]
        ngram_ids = _dictionary_encode(
            ngram_ids[is_repeated] << 32 | word_ids[starts + shift]
        )
    is_covered = np.zeros(len(row_indices), bool)
    is_covered[starts[np.bincount(ngram_ids)[ngram_ids] > 1, None] + np.arange(3)] = (
        True
    )
    n_distinct = np.diff(cumulative_distinct[words.offsets])
    return {
        "n_distinct_words": n_distinct,
        "n_repeat_words": count_by_row(is_covered, words.offsets),
    }


def _count_line_repetition(chunk: pa.Array) -> dict[str, np.ndarray]:
    """Count each text's non-blank lines and how many of them duplicate an earlier line."""
    line_lists = pc.split_pattern(chunk, b"\n")
    lines = line_lists.flatten()
    non_blank = np.flatnonzero(
        pc.match_substring_regex(lines, r"[^\x20\x09-\x0D]").to_numpy(
            zero_copy_only=False
        )
    )
    row_indices = positions_to_rows(
        non_blank, lengths_to_offsets(row_sizes(line_lists))
    )
    distinct = np.unique(
        row_indices << 32 | lines.take(non_blank).dictionary_encode().indices.to_numpy()
    )
    n_lines = np.bincount(row_indices, minlength=len(chunk))
    return {
        "n_lines": n_lines,
        "n_dup_lines": n_lines - np.bincount(distinct >> 32, minlength=len(chunk)),
    }


def _dictionary_encode(keys: np.ndarray) -> np.ndarray:
    return pa.array(keys).dictionary_encode().indices.to_numpy().astype(np.int64)
