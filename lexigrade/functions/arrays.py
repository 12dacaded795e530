"""Column expressions for score, one-hot and word vectors."""

import json
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def literal_array(values: Iterable, element_type: str) -> Column:
    """Build a typed array literal, possibly empty, in one call instead of one per element."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")


def first_argmax(scores: Column) -> Column:
    """Return the zero-based index of the first maximum score. NaN ranks highest and nulls are ignored."""
    return (F.array_position(scores, F.array_max(scores)) - 1).cast("int")


def one_hot(index: Column, size: int) -> Column:
    """Return an integer array of length ``size`` with 1 at ``index`` and 0 elsewhere."""
    return F.array_insert(F.array_repeat(F.lit(0), size - 1), index + 1, F.lit(1))


def norm(vector: Column) -> Column:
    return F.sqrt(F.aggregate(vector, F.lit(0.0), lambda acc, x: acc + x * x))


def unit_length(vector: Column) -> Column:
    return _divide(vector, norm(vector))


def normalize_by_sum(vector: Column) -> Column:
    return _divide(vector, F.aggregate(vector, F.lit(0.0), lambda acc, x: acc + x))


def seeded_uniform(seed: int, *key: Column | str) -> Column:
    """Return a uniform value in [0, 1) derived only from the seed and key, so task retries are deterministic."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *key), 11) / float(2**53)


def sigmoid(margin: Column) -> Column:
    return 1 / (1 + F.exp(-margin))


def _divide(vector: Column, divisor: Column) -> Column:
    # Repeat the divisor into an array, because referencing it in the lambda would recompute it for every element.
    return F.zip_with(
        vector, F.array_repeat(divisor, F.size(vector)), lambda x, y: x / y
    )
