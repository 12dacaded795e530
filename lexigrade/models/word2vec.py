"""Word vectors trained by continuous bag-of-words (CBOW) with negative sampling (Mikolov et al., 2013).

MLlib's Word2Vec holds the whole vocabulary on one machine. Here the vectors are a table with one row per word. In
each epoch, every block of sentences is joined to the vectors it needs, and the results are averaged by word, weighted
by the word's frequency in each block. This scales to any vocabulary size without a minimum word count.

Negative samples come from the whole corpus. Each word gets sampling-table entries (``tickets``) in proportion to its
count to the power 0.75. The entries are distributed round-robin across blocks and each block samples from its own
table, so its negatives include words that do not occur in its text.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexigrade.functions.arrays import seeded_uniform
from lexigrade.runtime.blocks import (
    Block,
    Blocks,
    block_count,
    flatten_lists,
    parent_indices,
)
from lexigrade.runtime.randomness import keyed_uniform
from lexigrade.runtime.storage import materialize

MIN_BLOCK_TOKENS = 20_000
MAX_BLOCK_TOKENS = 500_000

NOISE_POWER = 0.75

# Consecutive tokens per gradient step, tokens per group, and negative samples shared within each group.
_STEP_TOKENS = 512
_GROUP_TOKENS = 64
_GROUP_NOISE = 16

_INIT_BATCH_SIZE = 2_048


@dataclass(frozen=True)
class Word2Vec:
    """CBOW trainer using up to ``window`` context tokens on each side and ``negatives`` negative samples per token."""

    width: int = 100
    window: int = 5
    passes: int = 5
    negatives: int = 5
    rate: float = 0.1
    seed: int = 0

    def fit(self, sentences: DataFrame, key: str) -> DataFrame:
        """Train on the sentences' ``tokens`` and return each distinct ``word`` with its count ``n`` and ``vector``."""
        corpus = materialize(sentences.select(F.col(key).alias("sentence"), "tokens"))
        occurrences = corpus.select(F.explode("tokens").alias("word"))
        vocabulary = materialize(
            occurrences.groupBy("word").agg(F.count("*").alias("n"))
        )
        n_tokens, noise_mass = vocabulary.agg(
            F.zeroifnull(F.sum("n")), F.sum(F.pow("n", NOISE_POWER))
        ).first()
        n_blocks = block_count(n_tokens, MIN_BLOCK_TOKENS, MAX_BLOCK_TOKENS)
        # Allocate one table entry per draw in an epoch. Rounding makes the allocation independent of summation order.
        rate = (
            max(n_tokens, MIN_BLOCK_TOKENS)
            * _GROUP_NOISE
            / _GROUP_TOKENS
            / round(noise_mass or 1)
        )
        hashes = F.transform("tokens", lambda token: F.xxhash64(token)).alias("hashes")
        hashed = corpus.select(
            "sentence", F.xxhash64("sentence").alias("block"), hashes
        )
        rows = hashed.unionByName(
            allocate_negative_samples(vocabulary, rate, n_blocks, self.seed),
            allowMissingColumns=True,
        )
        blocks = Blocks.pack(
            rows, ["sentence", "noise"], n_blocks, self._build, by="block"
        )

        block_index = blocks.holders(lambda block: block["hashes"])
        embeddings = None
        for epoch in range(self.passes):
            epoch_blocks = (
                blocks.with_vectors(embeddings.rows, block_index)
                if embeddings
                else blocks
            )
            previous = embeddings
            embeddings = epoch_blocks.sum_by_key(
                self._train, 2 * (self.width + 2), epoch
            )
            if previous:
                previous.delete()
        mean = F.transform(
            F.slice("vector", 2, self.width), lambda total: total / F.col("vector")[0]
        ).alias("vector")
        return (
            vocabulary.withColumn("key", F.xxhash64("word"))
            .join(embeddings.rows, "key")
            .select("word", "n", mean)
        )

    def _build(self, table: pa.Table) -> Block:
        token_hashes = flatten_lists(table["hashes"]).to_numpy()
        noise = table.select(["noise", "tickets"]).drop_null()
        hashes, word_ids = np.unique(
            np.append(token_hashes, noise["noise"].to_numpy()), return_inverse=True
        )
        tokens, noise_ids = np.split(word_ids.astype(np.int32), [len(token_hashes)])
        return {
            "hashes": hashes,
            "tokens": tokens,
            "sentences": parent_indices(table["hashes"]),
            "tickets": (
                np.repeat(noise_ids, noise["tickets"].to_numpy())
                if len(noise)
                else tokens
            ),
        }

    def _current_vectors(self, block: Block) -> np.ndarray:
        """Return each word's input and output vectors, laid out as ``[weight, *vector, AdaGrad accumulator]``.

        In the first epoch, input vectors are randomly initialised with the word's hash as the seed.
        """
        shape = len(block["hashes"]), 2, self.width + 2
        if "vectors" in block:
            params = block["vectors"].reshape(shape)
            params /= params[:, :, :1].copy()
            return params
        params = np.zeros(shape, np.float32)
        for start in range(0, len(params), _INIT_BATCH_SIZE):
            batch = slice(start, start + _INIT_BATCH_SIZE)
            params[batch, 0, 1:-1] = (
                keyed_uniform(block["hashes"][batch], self.width, self.seed) - 0.5
            ) / self.width
        return params

    def _train(self, block: Block, epoch: int) -> tuple[np.ndarray, np.ndarray]:
        """Train on the block for one epoch.

        Returns the word hashes and their weighted input and output vectors, each prefixed with its weight.
        """
        rng = np.random.default_rng([self.seed, epoch, block["number"]])
        params = self._current_vectors(block)
        vectors = params[:, :, 1:]
        for start in rng.permutation(np.arange(0, len(block["tokens"]), _STEP_TOKENS)):
            noise_ids = rng.choice(
                block["tickets"], (_STEP_TOKENS // _GROUP_TOKENS, _GROUP_NOISE)
            )
            self._step(block, start, noise_ids, vectors[:, 0], vectors[:, 1])
        counts, noise_counts = (
            np.bincount(block[name], minlength=len(vectors))
            for name in ("tokens", "tickets")
        )
        weights = np.stack([counts, counts + noise_counts], axis=1, dtype=np.float32)[
            :, :, None
        ]
        params[:, :, 0] = 1
        params *= weights
        return block["hashes"], params.reshape(len(params), 2 * (self.width + 2))

    def _step(
        self,
        block: Block,
        start: int,
        noise_ids: np.ndarray,
        inputs: np.ndarray,
        outputs: np.ndarray,
    ) -> None:
        # Pad the mini-batch by one window on each side so that contexts are not truncated at its boundaries.
        positions = np.arange(start - self.window, start + _STEP_TOKENS + self.window)
        tokens = block["tokens"].take(positions, mode="clip")
        in_bounds = (positions >= 0) & (positions < len(block["tokens"]))
        sentences = np.where(
            in_bounds, block["sentences"].take(positions, mode="clip"), -1
        )

        # Per group, a band matrix averages each token's neighbours into a context vector, weighted by proximity.
        spans = np.arange(0, _STEP_TOKENS, _GROUP_TOKENS)[:, None] + np.arange(
            _GROUP_TOKENS + 2 * self.window
        )
        centres = spans[:, self.window : -self.window]
        distance = np.abs(spans[0] - centres[0][:, None])
        kernel = (np.maximum(self.window + 1 - distance, 0) * (distance > 0)).astype(
            np.float32
        )
        weights = kernel * (
            (sentences[spans][:, None] == sentences[centres][:, :, None])
            & in_bounds[centres][:, :, None]
        )
        total_weight = weights.sum(axis=2, keepdims=True)
        weights /= np.maximum(total_weight, 1)

        contexts = weights @ inputs[tokens[spans], :-1]
        targets = outputs[tokens[centres], :-1]
        negatives = outputs[noise_ids, :-1]
        pos_error = (1 - _sigmoid((contexts * targets).sum(axis=2, keepdims=True))) * (
            total_weight > 0
        )
        neg_error = _sigmoid(contexts @ negatives.swapaxes(1, 2)) * (
            -self.negatives / _GROUP_NOISE
        )
        self._descend(
            inputs,
            tokens[spans],
            weights.swapaxes(1, 2) @ (pos_error * targets + neg_error @ negatives),
        )
        output_gradients = np.concatenate(
            [pos_error * contexts, neg_error.swapaxes(1, 2) @ contexts], axis=1
        )
        self._descend(
            outputs,
            np.concatenate([tokens[centres], noise_ids], axis=1),
            output_gradients,
        )

    def _descend(
        self, vectors: np.ndarray, word_ids: np.ndarray, gradients: np.ndarray
    ) -> None:
        """Apply AdaGrad with one accumulator per word, which stabilises frequent words without slowing rare ones."""
        unique_ids, inverse = np.unique(word_ids.ravel(), return_inverse=True)
        flat_indices = (inverse[:, None] * self.width + np.arange(self.width)).ravel()
        summed = (
            np.bincount(flat_indices, gradients.ravel())
            .reshape(len(unique_ids), self.width)
            .astype(np.float32)
        )
        params = vectors[unique_ids]
        params[:, -1] += (summed**2).mean(axis=1)
        params[:, :-1] += self.rate * summed / np.sqrt(params[:, -1:] + 1e-4)
        vectors[unique_ids] = params


def allocate_negative_samples(
    vocabulary: DataFrame, rate: float, n_blocks: int, seed: int
) -> DataFrame:
    """Return the number of sampling-table entries (``tickets``) per ``block`` and word hash (``noise``).

    A ``word`` with count ``n`` gets ``rate * n ** NOISE_POWER`` entries in total, stochastically rounded. They are
    assigned round-robin from a hash-based starting block, so every block has the same expected share of each word.
    """
    total = F.floor(
        rate * F.pow("n", NOISE_POWER) + seeded_uniform(seed, "word")
    ).alias("total")
    totals = vocabulary.select(F.xxhash64("word").alias("noise"), total).filter(
        "total > 0"
    )
    allocations = totals.selectExpr(
        "*", f"explode(sequence(0, least(total, {n_blocks}) - 1)) AS turn"
    )
    block_expr = f"(pmod(noise, {n_blocks}) + turn) % {n_blocks}"
    count_expr = f"(total - turn - 1) DIV {n_blocks} + 1"
    return allocations.selectExpr(
        f"{block_expr} AS block", "noise", f"{count_expr} AS tickets"
    )


def _sigmoid(value: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * value)
