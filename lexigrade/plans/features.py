"""Vocabularies, feature tables and label encodings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexigrade.functions.text import whitespace_tokens
from lexigrade.jobs.recipes import (
    NGRAMS,
    TOPIC_SMOOTHING,
    tokenize_articles,
    tokenize_and_tag,
    build_topic_term_counts,
)
from lexigrade.operators.classes import build_label_index, with_one_hot
from lexigrade.operators.guesses import decode_scores
from lexigrade.operators.joins import lookup_join
from lexigrade.operators.ordering import with_position
from lexigrade.operators.sketches import frequent_terms, vocabulary_size
from lexigrade.operators.terms import (
    tokenize_documents,
    estimate_ngram_count,
    term_counts,
    term_occurrences,
)
from lexigrade.operators.vocabulary import Vocabulary, term_frequencies
from lexigrade.plans import inputs
from lexigrade.runtime.partitioning import scoped_shuffle_partitions, ensure_parallelism
from lexigrade.runtime.storage import materialize, scratch_folder
from lexigrade.sources.tables import in_train, read_table, write_table

MAX_VOCABULARY_SIZE = 3000


def build_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the training articles' 1- to 3-gram vocabulary, indexed in sorted order, with frequencies."""
    counts, n_rows = _article_counts(
        inputs.read_complete_articles(spark, data_dir).filter(in_train()), data_dir
    )
    with scoped_shuffle_partitions(spark, n_rows):
        indexed_terms = with_position(
            term_frequencies(counts), ["term"], "term_id"
        ).select("term", "term_id", "df", "cf")
    return write_table(indexed_terms, scratch_folder(spark, "vocabulary"))


def prune_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pruned vocabulary of review stems used by the topic classifiers."""
    _, vocabulary = build_topic_term_counts(
        inputs.reviews(spark, data_dir).filter(in_train())
    )
    return vocabulary.terms.select("term", "term_id", "df", "cf")


def count_vectorize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tokens in all reviews, using a vocabulary fitted on the training reviews."""
    reviews = inputs.reviews(spark, data_dir).select("line_id", "corpus", "text")
    counts = term_counts(
        tokenize_documents(ensure_parallelism(reviews, "line_id"), whitespace_tokens)
    )
    vocabulary = Vocabulary.fit(
        counts.filter(in_train()), reviews.filter(in_train()).count(), numbered=True
    )
    return vocabulary.known_counts(counts).select("line_id", "term_id", "term", "n")


def tfidf_vectorize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute L2-normalized TF-IDF weights for all complete articles, using the training n-gram vocabulary."""
    articles = inputs.read_complete_articles(spark, data_dir)
    counts, n_rows = _article_counts(articles, data_dir)
    with scoped_shuffle_partitions(spark, n_rows):
        vocabulary = Vocabulary.fit(
            counts.filter(in_train()), articles.filter(in_train()).count()
        )
    return vocabulary.tfidf(counts, "row_id").select("row_id", "term", "weight")


def stemmed_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute TF-IDF weights over the pruned, stemmed vocabulary shared by the topic classifiers."""
    counts, vocabulary = build_topic_term_counts(inputs.reviews(spark, data_dir))
    return vocabulary.tfidf(counts, "line_id", TOPIC_SMOOTHING).select(
        "line_id", "term", "weight"
    )


def feature_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine counts and TF-IDF weights of the reviews' tagged n-grams in one feature space."""
    reviews = inputs.reviews(spark, data_dir).select("line_id", "corpus", "text")
    tagged = materialize(
        tokenize_and_tag(reviews, read_table(spark, data_dir, "tagged_sentences")).drop(
            "n_unknown"
        )
    )
    n_rows = estimate_ngram_count(reviews, NGRAMS)
    counts = term_counts(ensure_parallelism(tagged, "line_id", n_rows=n_rows), NGRAMS)
    with scoped_shuffle_partitions(spark, n_rows):
        vocabulary = Vocabulary.fit(
            counts.filter(in_train()), tagged.filter(in_train()).count(), numbered=True
        )
    return vocabulary.count_and_tfidf(counts, "line_id")


def index_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the compound relation label index, with class counts, for decoding stored class indices."""
    return build_label_index(
        inputs.read_compounds(spark, data_dir).filter(in_train()), "label"
    ).select("label", "label_id", "n")


def one_hot_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each entity's tag as a class index and a one-hot vector, and write the label index as a table."""
    entities = inputs.entities(spark, data_dir).select(
        "line_id", F.col("tag").alias("label")
    )
    label_index = write_table(
        build_label_index(entities, "label"), scratch_folder(spark, "entity-classes")
    )
    return with_one_hot(entities, label_index, "label").select(
        "line_id", "label", "label_id", "one_hot"
    )


def argmax_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each logged score vector to its argmax class index and relation label."""
    label_index = index_labels(spark, data_dir).select(
        F.col("label_id").cast("int").alias("class_index"), "label"
    )
    decoded = (
        decode_scores(read_table(spark, data_dir, "run_scores"))
        .drop("attempt")
        .distinct()
    )
    return lookup_join(decoded, label_index, "class_index").select(
        *decoded.columns, "label"
    )


def vocabulary_size_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct n-grams of each length in the training articles."""
    return vocabulary_size(_training_ngrams(spark, data_dir))


def frequent_ngrams_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 3,000 most frequent n-grams in the training articles without building the full vocabulary."""
    return frequent_terms(_training_ngrams(spark, data_dir), MAX_VOCABULARY_SIZE)


def _article_tokens(articles: DataFrame, data_dir: str) -> DataFrame:
    stop_words = read_table(articles.sparkSession, data_dir, "stop_words")
    return tokenize_articles(articles.select("row_id", "corpus", "text"), stop_words)


def _article_counts(articles: DataFrame, data_dir: str) -> tuple[DataFrame, int]:
    """Return a DataFrame of per-article n-gram counts and its estimated row count."""
    n_rows = estimate_ngram_count(articles, NGRAMS)
    return (
        term_counts(
            _article_tokens(
                ensure_parallelism(articles, "row_id", n_rows=n_rows), data_dir
            ),
            NGRAMS,
        ),
        n_rows,
    )


def _training_ngrams(spark: SparkSession, data_dir: str) -> DataFrame:
    articles = ensure_parallelism(
        inputs.read_complete_articles(spark, data_dir).filter(in_train()), "row_id"
    )
    return term_occurrences(_article_tokens(articles, data_dir), NGRAMS)
