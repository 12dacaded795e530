"""Ingest raw corpora into typed tables and write invalid records to a quarantine table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexigrade.functions.labels import flag_label, joint_label, location_label
from lexigrade.functions.text import whitespace_tokens
from lexigrade.operators.terms import tokenize_documents, join_tokens
from lexigrade.plans import inputs
from lexigrade.runtime.partitioning import ensure_parallelism
from lexigrade.runtime.storage import materialize, scratch_folder
from lexigrade.sources.articles import extract_article_records, decode_article_files
from lexigrade.sources.corpora import (
    parse_compounds,
    parse_entities,
    parse_reviews,
    parse_sentences,
)
from lexigrade.sources.tables import ParseResult, write_with_quarantine, read_table
from lexigrade.sources.word_vectors import parse_vector_files

VECTOR_WIDTH = 50


def read_review_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each review's labels, ID and whitespace-delimited tokens without normalisation."""
    reviews, rejected = parse_reviews(read_table(spark, data_dir, "review_lines"))
    tokenized = join_tokens(
        tokenize_documents(ensure_parallelism(reviews, "line_id"), whitespace_tokens)
    )
    return write_with_quarantine(
        ParseResult(tokenized, rejected), scratch_folder(spark, "reviews"), "reviews"
    )


def read_entity_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each entity's word and tag, adding a location/non-location label."""
    entities, rejected = parse_entities(read_table(spark, data_dir, "entity_lines"))
    labelled = entities.withColumn("coarse_label", location_label(F.col("tag")))
    return write_with_quarantine(
        ParseResult(labelled, rejected), scratch_folder(spark, "entities"), "entities"
    )


def read_compound_tsv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each compound's two words and, for the training corpus, its relation label."""
    parsed = parse_compounds(read_table(spark, data_dir, "compound_lines"))
    return write_with_quarantine(
        parsed, scratch_folder(spark, "compounds"), "compounds"
    )


def read_sentence_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the untokenised text of each sentence line, dropping its sequence number."""
    parsed = parse_sentences(read_table(spark, data_dir, "sentence_lines"))
    return write_with_quarantine(
        parsed, scratch_folder(spark, "sentences"), "sentences"
    )


def read_embeddings_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the valid word vectors from each input JSON file."""
    files = ensure_parallelism(read_table(spark, data_dir, "vector_files"), "file_id")
    return write_with_quarantine(
        parse_vector_files(files, VECTOR_WIDTH),
        scratch_folder(spark, "vectors"),
        "vectors",
    )


def read_article_tsv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all records from the readable article files, with missing fields as nulls."""
    files = ensure_parallelism(read_table(spark, data_dir, "article_files"), "file_id")
    parsed = extract_article_records(materialize(decode_article_files(files)))
    return write_with_quarantine(parsed, scratch_folder(spark, "articles"), "articles")


def drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop articles with nulls and derive the three training targets: the flag, bias and joint labels."""
    flag = flag_label(F.col("hyperp"))
    return inputs.read_complete_articles(spark, data_dir).select(
        "row_id",
        "corpus",
        "article_id",
        flag.alias("flag_label"),
        F.col("bias").alias("bias_label"),
        joint_label(flag, F.col("bias")).alias("joint_label"),
        "text",
    )
