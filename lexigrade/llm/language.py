"""Language identification with hyperdimensional profiles (Joshi, Halseth and Kanerva, 2016).

Each letter has a fixed random bipolar (+1/-1) vector. An n-gram is the product of its letters' vectors, each rotated by
its position, and a text's profile is the sum of its n-grams. A language's prototype is the sum of its texts' profiles,
so the model size does not depend on the amount of training text.
"""

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexigrade.llm.columns import utf8_bytes, with_computed_columns
from lexigrade.llm.ragged import Ragged, chunks, lengths_to_offsets, row_numbers
from lexigrade.runtime.randomness import keyed_uniform
from lexigrade.runtime.storage import materialize

UNDETERMINED = "und"

_SPACE_CODE_POINT = ord(" ")
# Maximum shape of the count matrix in one multiplication: texts by distinct n-grams.
_TEXTS_PER_BATCH = 256
_NGRAMS_PER_BATCH = 2048
# Number of n-grams per text slice, and approximate number of full slices encoded per batch.
_SLICE, _SLICES_AT_ONCE = 2**17, 8


@dataclass(frozen=True)
class Encoder:
    """Encodes texts as profiles. The same settings produce the same vectors in every task."""

    dimensions: int = 2048
    order: int = 3
    seed: int = 0

    def profiles(self, chunk: pa.Array) -> Iterator[np.ndarray]:
        """Yield the profiles of UTF-8 texts in batches. A text without letters maps to the zero vector."""
        for start in range(0, len(chunk), _TEXTS_PER_BATCH):
            texts = chunk[start : start + _TEXTS_PER_BATCH]
            yield self.bundle(texts, np.arange(len(texts)))

    def bundle(self, texts: pa.Array, group_ids: np.ndarray) -> np.ndarray:
        """Return the summed profile of each group of texts. ``group_ids`` are zero-based."""
        profiles = np.zeros((int(group_ids.max()) + 1, self.dimensions))
        slices = []
        buffer_size = 0
        for text, group_id in zip(texts, group_ids):
            letters = _normalize_letters(text.as_py(), self.order)
            for start in range(0, len(letters) - self.order + 1, _SLICE):
                slices.append(
                    (letters[start : start + _SLICE + self.order - 1], group_id)
                )
                if (
                    buffer_size := buffer_size + len(slices[-1][0])
                ) >= _SLICES_AT_ONCE * _SLICE:
                    self._add_slices(profiles, *zip(*slices))
                    slices, buffer_size = [], 0
        if slices:
            self._add_slices(profiles, *zip(*slices))
        return profiles

    def _add_slices(
        self,
        profiles: np.ndarray,
        slices: tuple[str, ...],
        slice_group_ids: tuple[int, ...],
    ) -> None:
        letters = Ragged(
            _code_points("".join(slices)),
            lengths_to_offsets(np.array(list(map(len, slices)))),
        )
        group_ids = np.array(slice_group_ids)
        n_groups = len(profiles)
        alphabet, symbols = _factorize(letters.values)
        rows = row_numbers(letters.offsets)
        starts = np.flatnonzero(
            rows[: len(rows) - self.order + 1] == rows[self.order - 1 :]
        )
        # Assign ids to the distinct n-grams one letter at a time, tracking the letters of each.
        ngram_letters = np.arange(len(alphabet))[:, None]
        ngram_ids = symbols[starts]
        for position in range(1, self.order):
            ngram_keys, ngram_ids = _factorize(
                ngram_ids * len(alphabet) + symbols[starts + position]
            )
            ngram_letters = np.column_stack(
                [ngram_letters[ngram_keys // len(alphabet)], ngram_keys % len(alphabet)]
            )

        # With signs packed as bits, multiplying bipolar vectors is an XOR.
        bits = keyed_uniform(alphabet, self.dimensions, self.seed) < 0.5
        rotated = [
            np.packbits(np.roll(bits, position, axis=1), axis=1)
            for position in range(self.order)
        ]
        flat_indices = np.sort(ngram_ids * n_groups + group_ids[rows[starts]])
        for offset in range(0, len(ngram_letters), _NGRAMS_PER_BATCH):
            batch = ngram_letters[offset : offset + _NGRAMS_PER_BATCH]
            ngram_vectors = np.bitwise_xor.reduce(
                [vectors[column] for vectors, column in zip(rotated, batch.T)]
            )
            low, high = np.searchsorted(
                flat_indices, np.array([offset, offset + len(batch)]) * n_groups
            )
            counts = np.bincount(
                flat_indices[low:high] - offset * n_groups,
                minlength=len(batch) * n_groups,
            )
            counts = counts.reshape(len(batch), -1).T.astype(np.float32)
            negative_counts = counts @ np.unpackbits(
                ngram_vectors, axis=1, count=self.dimensions
            ).astype(np.float32)
            profiles += counts.sum(axis=1, keepdims=True) - 2 * negative_counts


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language identifier. ``prototypes`` has the columns ``lang``, ``dimension`` and ``total``."""

    encoder: Encoder
    prototypes: DataFrame


def fit_languages(
    documents: DataFrame,
    encoder: Encoder = Encoder(),
    lang: str = "lang",
    text: str = "text",
) -> LanguageModel:
    """Sum each language's text profiles into a prototype. Rows with a null language or no letters are ignored."""

    def sum_profiles_by_language(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            encoded = batch["lang"].dictionary_encode()
            totals = np.zeros((len(encoded.dictionary), encoder.dimensions), np.int64)
            for row_slice in chunks(batch["text"]):
                lang_ids, group_ids = np.unique(
                    encoded.indices[row_slice], return_inverse=True
                )
                totals[lang_ids] += encoder.bundle(
                    batch["text"][row_slice], group_ids
                ).astype(np.int64)
            vectors = pa.ListArray.from_arrays(
                np.arange(len(totals) + 1) * encoder.dimensions, totals.ravel()
            )
            yield pa.record_batch(
                {"lang": encoded.dictionary, "vector": vectors}
            ).filter(totals.any(axis=1))

    labelled = documents.select(
        F.col(lang).cast("string").alias("lang"), utf8_bytes(text).alias("text")
    ).dropna()
    partial_sums = labelled.mapInArrow(
        sum_profiles_by_language, "lang string, vector array<bigint>"
    )
    exploded = partial_sums.select(
        "lang", F.posexplode("vector").alias("dimension", "total")
    )
    return LanguageModel(
        encoder,
        materialize(
            exploded.groupBy("lang", "dimension").agg(F.sum("total").alias("total"))
        ),
    )


def identify_language(
    documents: DataFrame,
    model: LanguageModel,
    languages_per_pass: int = 1024,
    text: str = "text",
) -> DataFrame:
    """Add ``lang_pred``, the language with the nearest prototype to the full text, and the cosine similarity ``score``.

    Negative similarities are clamped to 0, and ties go to the first language by name. Texts that are null or have no
    letters get ``und`` with score 0, as do all texts if the model is empty. Each pass broadcasts about
    ``languages_per_pass`` prototypes; larger models take more passes, with the same result. Very long texts are
    encoded in overlapping slices whose profiles sum exactly to the full profile.
    """
    n_shards = math.ceil(
        model.prototypes.count() / model.encoder.dimensions / languages_per_pass
    )
    scored = documents.withColumns(
        {"lang_pred": F.lit(UNDETERMINED), "score": F.lit(-np.inf)}
    )
    for shard in range(n_shards):
        shard_prototypes = model.prototypes.filter(
            F.pmod(F.xxhash64("lang"), F.lit(n_shards)) == shard
        ).toArrow()
        if len(shard_prototypes):
            scored = _update_nearest_language(
                materialize(scored) if shard else scored,
                shard_prototypes,
                model.encoder,
                text,
            )
    return scored.withColumn(
        "score", F.least(F.greatest("score", F.lit(0.0)), F.lit(1.0))
    )


def _update_nearest_language(
    documents: DataFrame, prototypes: pa.Table, encoder: Encoder, text: str
) -> DataFrame:
    sorted_prototypes = prototypes.sort_by(
        [("lang", "ascending"), ("dimension", "ascending")]
    )
    languages = np.array(sorted_prototypes["lang"].unique().to_pylist(), object)
    vectors = (
        sorted_prototypes["total"].to_numpy().reshape(len(languages), -1).astype(float)
    )
    vectors_bc = documents.sparkSession.sparkContext.broadcast(
        vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    )

    def compare_profiles(chunk: pa.Array, lang_pred: pa.Array, score: pa.Array) -> dict:
        nearest, cosines = [], []
        for profiles in encoder.profiles(chunk):
            products = profiles @ vectors_bc.value.T
            norms = np.linalg.norm(profiles, axis=1, keepdims=True)
            # Round so that floating-point error, which depends on the batch shape, cannot decide a tie.
            similarities = np.divide(
                products, norms, out=np.full_like(products, -np.inf), where=norms > 0
            ).round(12)
            nearest.append(languages[similarities.argmax(axis=1)])
            cosines.append(similarities.max(axis=1))
        nearest = np.concatenate(nearest)
        cosines = np.concatenate(cosines)
        prev_lang = lang_pred.to_numpy(zero_copy_only=False)
        prev_score = score.to_numpy()
        is_better = (cosines > prev_score) | (
            (cosines == prev_score) & np.isfinite(cosines) & (nearest < prev_lang)
        )
        return {
            "lang_pred": np.where(is_better, nearest, prev_lang),
            "score": np.where(is_better, cosines, prev_score),
        }

    inputs = (utf8_bytes(text), F.col("lang_pred"), F.col("score"))
    return with_computed_columns(
        documents, compare_profiles, "lang_pred string, score double", *inputs
    )


def _normalize_letters(raw: bytes, order: int) -> str:
    """Lowercase a text and keep only its letters, with a single space around each run of letters.

    The result is padded to at least ``order`` characters, or is empty if the text has no letters.
    """
    # Lowercasing uses 12 bytes per character and depends on neighbouring letters, so work in segments split at spaces.
    segments = re.findall(f"(?s).{{1,{_SLICE}}}[^ ]*", raw.decode(errors="replace"))
    lowercased = "".join([" ", *map(str.lower, segments), " "])
    parts = [" "]
    for start in range(0, len(lowercased) - 1, _SLICE):
        code_points = _code_points(lowercased[start : start + _SLICE + 1])
        is_letter = np.strings.isalpha(code_points.view("U1"))
        normalized = np.where(is_letter, code_points, _SPACE_CODE_POINT)[1:][
            is_letter[1:] | is_letter[:-1]
        ]
        parts.append(normalized.tobytes().decode("utf-32-le"))
    return "".join(parts).ljust(order) if any(parts[1:]) else ""


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def _factorize(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct keys and each input key's index into them."""
    encoded = pa.array(keys).dictionary_encode()
    return encoded.dictionary.to_numpy(), encoded.indices.to_numpy().astype(np.int64)
