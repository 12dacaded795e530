"""Word embedding lookup, similarity search and training."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexigrade.jobs import word_similarity
from lexigrade.jobs.compounds import WORDS
from lexigrade.operators.embeddings import Embeddings, coverage
from lexigrade.operators.similarity import approximate_neighbours, most_similar
from lexigrade.plans import inputs
from lexigrade.runtime.partitioning import ensure_parallelism
from lexigrade.runtime.storage import scratch_folder
from lexigrade.sources.tables import read_table


def embedding_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each entity's word vector, falling back to the ``UNK`` vector."""
    embeddings = Embeddings.validate(read_table(spark, data_dir, "word_vectors"))
    features = embeddings.with_features(
        ensure_parallelism(inputs.entities(spark, data_dir), "line_id"), ["word"]
    )
    return features.select(
        "line_id",
        "word",
        (F.col("n_unknown") == 0).alias("known"),
        F.col("features").alias("vector"),
    )


def compound_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate each compound's two word vectors."""
    embeddings = Embeddings.validate(read_table(spark, data_dir, "word_vectors"))
    return embeddings.with_features(
        ensure_parallelism(inputs.read_compounds(spark, data_dir), "line_id"), WORDS
    ).drop(*WORDS)


def embedding_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count out-of-vocabulary entities and distinct words per entity tag."""
    return coverage(
        inputs.entities(spark, data_dir),
        read_table(spark, data_dir, "word_vectors"),
        "word",
        by="tag",
    )


def most_similar_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten nearest neighbours of each of the five probe words."""
    return most_similar(
        read_table(spark, data_dir, "word_vectors"), word_similarity.PROBE_WORDS
    )


def similar_words_approximate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ten approximate nearest neighbours for every word, avoiding an all-pairs comparison."""
    return approximate_neighbours(
        ensure_parallelism(read_table(spark, data_dir, "word_vectors"), "word")
    )


def train_word_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a vector for every token in the sentence corpus, with no minimum frequency."""
    return word_similarity.train(
        read_table(spark, data_dir, "sentence_lines"),
        scratch_folder(spark, "word-vectors"),
    )


def word_similarity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save word vectors, then find the probe words' nearest neighbours in the saved table."""
    output_dir = scratch_folder(spark, "word-similarity")
    word_similarity.train(read_table(spark, data_dir, "sentence_lines"), output_dir)
    return word_similarity.write_similar_words(spark, output_dir)
