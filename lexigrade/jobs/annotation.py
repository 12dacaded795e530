"""Train and save a sentence splitter and part-of-speech tagger, and annotate new text with the saved model."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexigrade.functions.text import treebank_tokens
from lexigrade.jobs.reports import Tables
from lexigrade.models.sequence_tagger import SequenceTagger
from lexigrade.operators.sentences import learn_abbreviations, split_sentences
from lexigrade.runtime.partitioning import ensure_parallelism
from lexigrade.runtime.storage import materialize
from lexigrade.runtime.versions import current_version, publish
from lexigrade.sources.corpora import validate_tagged_sentences, parse_sentences
from lexigrade.sources.tables import ParseResult, write_table, write_tables

_SENTENCE_KEY = ("line_id", "sentence_no")


def fit(lines: DataFrame, tagged_sentences: DataFrame, output: str) -> Tables:
    """Learn abbreviations from ``lines``, fit a tagger on ``tagged_sentences``, and publish both as one version.

    An interrupted save leaves the previous version active, so the abbreviations and tagger are always consistent.
    """
    (texts, rejected), (sentences, invalid_sentences) = _parse_texts(
        lines
    ), validate_tagged_sentences(tagged_sentences)
    abbreviations = learn_abbreviations(texts)
    tagger = SequenceTagger.fit(ensure_parallelism(sentences, "sentence_id"))

    def write_model(version_path: str) -> None:
        write_table(abbreviations, f"{version_path}/abbreviations")
        tagger.save(version_path)

    publish(lines.sparkSession, f"{output}/model", write_model)
    return write_tables(
        {"quarantine": rejected, "unpaired_sentences": invalid_sentences}, output
    )


def annotate(model_path: str, lines: DataFrame, output: str) -> Tables:
    """Split ``lines`` into sentences, then tokenise and tag them, using the model saved under ``model_path``.

    ``sentences`` has one row per ``line_id`` and ``sentence_no``, with equal-length ``tokens`` and ``tags`` arrays;
    an empty tagger yields null tags. Nothing is fitted on the input, so each line is annotated independently.
    Lines without text produce no rows, and malformed lines go to ``quarantine``. ``summary`` counts the tokens and
    distinct words per tag.
    """
    spark = lines.sparkSession
    version_path, (texts, rejected) = current_version(
        spark, f"{model_path}/model"
    ), _parse_texts(lines)
    segmented = split_sentences(
        texts, spark.read.parquet(f"{version_path}/abbreviations")
    ).withColumnRenamed("text_id", "line_id")
    tokenized = materialize(
        segmented.select(
            *_SENTENCE_KEY, treebank_tokens(F.col("sentence")).alias("tokens")
        )
    )
    tagged = SequenceTagger.load(spark, version_path).tag(tokenized, *_SENTENCE_KEY)

    sorted_tokens = F.sort_array(
        F.collect_list(F.struct("pos", "token", "predicted"))
    ).alias("own")
    array_columns = F.col("own.token").alias("tokens"), F.col("own.predicted").alias(
        "tags"
    )
    sentences = write_table(
        tagged.groupBy(*_SENTENCE_KEY)
        .agg(sorted_tokens)
        .select(*_SENTENCE_KEY, *array_columns),
        f"{output}/sentences",
    )
    return {"sentences": sentences} | write_tables(
        {"summary": _summarize_tags(sentences), "quarantine": rejected}, output
    )


def _parse_texts(lines: DataFrame) -> ParseResult:
    parsed, rejected = parse_sentences(lines)
    texts = parsed.select(
        F.lit("lines").alias("source"), F.col("line_id").alias("text_id"), "text"
    )
    return ParseResult(ensure_parallelism(texts, "source", "text_id"), rejected)


def _summarize_tags(sentences: DataFrame) -> DataFrame:
    token_tags = sentences.select(F.inline(F.arrays_zip("tokens", "tags")))
    word_counts = token_tags.groupBy(
        F.col("tags").alias("tag"), F.lower("tokens")
    ).count()
    return word_counts.groupBy("tag").agg(
        F.sum("count").alias("n_tokens"), F.count("*").alias("n_words")
    )
