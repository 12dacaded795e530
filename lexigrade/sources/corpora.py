"""Parsers for the line formats of the labelled corpora.

Each parser takes a DataFrame with a ``raw_line`` column and preserves its other columns. Every input line
ends up in either the parsed rows or the rejected rows.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexigrade.functions.text import SPACE_CLASS, trim_white_space, whitespace_tokens
from lexigrade.sources.tables import ParseResult, in_train

_SPACE = f"[{SPACE_CLASS}]"
_OTHER = f"[^{SPACE_CLASS}]"


def parse_reviews(lines: DataFrame) -> ParseResult:
    """Parse whitespace-separated ``genre sentiment review_id text`` lines. The id and text are optional."""
    return _parse_lines(
        lines, _has_two_fields(), "fewer than two fields", **_review_fields()
    )


def describe_review_lines(lines: DataFrame) -> DataFrame:
    """Return the available review fields and the token count for every line, including malformed ones."""
    parsed = lines.withColumns(_review_fields())
    return parsed.withColumn("n_tokens", F.size(whitespace_tokens(F.col("text")))).drop(
        "raw_line", "text"
    )


def parse_entities(lines: DataFrame) -> ParseResult:
    """Parse whitespace-separated ``word tag`` lines, ignoring extra fields."""
    return _parse_lines(
        lines,
        _has_two_fields(),
        "fewer than two fields",
        word=_extract_field(0),
        tag=_extract_field(1),
    )


def parse_words(lines: DataFrame) -> ParseResult:
    """Parse untagged entities, taking the first field as ``word`` and ignoring the rest of the line."""
    return _parse_lines(
        lines, F.col("raw_line").rlike(_OTHER), "no word", word=_extract_field(0)
    )


def parse_compounds(lines: DataFrame) -> ParseResult:
    """Parse unquoted, tab-separated ``word1``, ``word2`` and ``label`` fields. Only ``train`` rows get a label."""
    fields = F.split(trim_white_space(F.col("raw_line")), "\t")
    return _parse_lines(
        lines,
        F.size(fields) >= F.when(in_train(), 3).otherwise(2),
        "too few tab-separated fields",
        word1=F.get(fields, 0),
        word2=F.get(fields, 1),
        label=F.when(in_train(), F.get(fields, 2)),
    )


def parse_sentences(lines: DataFrame) -> ParseResult:
    """Parse tab-separated lines holding a sequence number and the ``text``, ignoring extra fields."""
    return _parse_lines(
        lines,
        F.col("raw_line").contains("\t"),
        "no tab",
        text=F.get(F.split("raw_line", "\t", 3), 1),
    )


def validate_tagged_sentences(sentences: DataFrame) -> ParseResult:
    """Reject sentences whose ``tokens`` and ``tags`` arrays are null or differ in length."""
    lengths_match = F.array_size("tokens") == F.array_size("tags")
    reason = F.when(lengths_match.isNull(), "null list").otherwise(
        "lists of unequal length"
    )
    return ParseResult(
        sentences.filter(lengths_match),
        sentences.filter(~lengths_match.eqNullSafe(True)).withColumn("reason", reason),
    )


def _review_fields() -> dict[str, Column]:
    labels = {
        name: _extract_field(index)
        for index, name in enumerate(("genre", "sentiment", "review_id"))
    }
    return {
        **labels,
        "text": F.regexp_replace("raw_line", _field_prefix_pattern(len(labels)), ""),
    }


def _extract_field(index: int) -> Column:
    """Extract a whitespace-separated field, or null. The anchored pattern avoids scanning the rest of a long line."""
    return F.nullif(
        F.regexp_extract("raw_line", f"{_field_prefix_pattern(index)}({_OTHER}+)", 1),
        F.lit(""),
    )


def _field_prefix_pattern(index: int) -> str:
    return f"^{_SPACE}*+" + f"{_OTHER}*+{_SPACE}*+" * index


def _has_two_fields() -> Column:
    return F.col("raw_line").rlike(f"^{_SPACE}*+{_OTHER}++{_SPACE}++{_OTHER}")


def _parse_lines(
    lines: DataFrame, is_valid: Column, fault: str, **fields: Column
) -> ParseResult:
    line = F.col("raw_line")
    reason = (
        F.when(line.isNull(), "null line")
        .when(~line.rlike(_OTHER), "blank line")
        .otherwise(fault)
    )
    return ParseResult(
        lines.filter(is_valid).withColumns(fields).drop("raw_line"),
        lines.filter(~is_valid.eqNullSafe(True)).withColumn("reason", reason),
    )
