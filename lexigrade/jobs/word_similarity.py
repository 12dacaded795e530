"""Train word vectors on raw sentences and query them for similar words."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from lexigrade.functions.text import treebank_tokens
from lexigrade.models.word2vec import Word2Vec
from lexigrade.operators.similarity import most_similar
from lexigrade.operators.terms import tokenize_documents
from lexigrade.runtime.partitioning import ensure_parallelism
from lexigrade.sources.corpora import parse_sentences
from lexigrade.sources.tables import ParseResult, write_with_quarantine, write_table

# Default query words, whose nearest neighbors serve as a quick sanity check of trained vectors.
PROBE_WORDS = ("airplane", "cat", "government", "ocean", "church")


def train(lines: DataFrame, output: str, estimator: Word2Vec = Word2Vec()) -> DataFrame:
    """Train a vector for each token in ``lines``, write the ``vectors`` table and return the reloaded table."""
    sentences, rejected = parse_sentences(lines)
    vectors = estimator.fit(
        tokenize_documents(ensure_parallelism(sentences, "line_id"), treebank_tokens),
        "line_id",
    )
    return write_with_quarantine(ParseResult(vectors, rejected), output, "vectors")


def write_similar_words(
    spark: SparkSession,
    output: str,
    probe_words: Sequence[str] = PROBE_WORDS,
    k: int = 10,
) -> DataFrame:
    """Write each probe word's nearest neighbors to the ``similar`` table, using the vectors saved by :func:`train`."""
    return write_table(
        most_similar(spark.read.parquet(f"{output}/vectors"), probe_words, k),
        f"{output}/similar",
    )
