"""Build a corpus of tokenized sentences from raw text."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexigrade.functions.text import treebank_tokens
from lexigrade.jobs.reports import Tables
from lexigrade.operators.sentences import learn_abbreviations, split_sentences
from lexigrade.runtime.partitioning import ensure_parallelism
from lexigrade.sources.corpora import parse_sentences
from lexigrade.sources.tables import write_table, write_tables


def run(lines: DataFrame, documents: DataFrame | None, output: str) -> Tables:
    """Split ``lines`` and ``documents`` (``doc_id``, ``text``) into sentences, learning abbreviations per source.

    The tokenizer only splits off the final period of its input. Tokenizing each sentence separately therefore splits
    off every sentence-ending period, while abbreviations keep theirs.
    """
    parsed, rejected = parse_sentences(lines)
    texts = _select_with_source(parsed, "lines", "line_id")
    if documents is not None:
        texts = texts.unionByName(_select_with_source(documents, "documents", "doc_id"))
    abbreviations = learn_abbreviations(ensure_parallelism(texts, "source", "text_id"))
    tables = write_tables(
        {"abbreviations": abbreviations, "quarantine": rejected}, output
    )
    sentences = split_sentences(texts, tables["abbreviations"])
    tokenized = sentences.withColumn(
        "tokens", F.array_join(treebank_tokens(F.col("sentence")), " ")
    )
    return tables | {"sentences": write_table(tokenized, f"{output}/sentences")}


def _select_with_source(df: DataFrame, source: str, key: str) -> DataFrame:
    return df.select(F.lit(source).alias("source"), F.col(key).alias("text_id"), "text")
