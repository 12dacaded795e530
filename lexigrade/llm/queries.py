"""Queries that run each corpus operator on a full table in a data directory, reporting large values as digests."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexigrade.functions.arrays import first_argmax
from lexigrade.llm import byte_pairs, warc
from lexigrade.llm.additive_model import fit_quality_classifier, score_quality
from lexigrade.llm.decontamination import decontaminate
from lexigrade.llm.language import fit_languages, identify_language
from lexigrade.llm.periodic_runs import collapse_runs
from lexigrade.llm.prefix_free import remove_repeated_bytes
from lexigrade.llm.quality_rules import (
    REPORTED_COUNTS,
    apply_quality_rules,
    fit_quality_rules,
)
from lexigrade.llm.simhash import find_near_duplicate_groups
from lexigrade.llm.sketch_search import Bm25, SketchIndex
from lexigrade.llm.suffix_trees import remove_repeated_passages
from lexigrade.llm.urls import ALLOW, BLOCK, Rule, filter_urls
from lexigrade.runtime.partitioning import ensure_parallelism
from lexigrade.runtime.storage import scratch_folder
from lexigrade.sources.tables import table_path

URL_RULES = (
    Rule(ALLOW, "com", "/"),
    Rule(BLOCK, "example.com", "/en/"),
    Rule(ALLOW, "www.example.com", "/en/"),
    Rule(BLOCK, "net", "/es/"),
    Rule(BLOCK, "net", "/fr/"),
)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with an additive model trained with one third of the labels held out."""
    documents = _read_documents(spark, data_dir)
    held_out = _in_fold(1, of=3)
    model = fit_quality_classifier(
        documents, _read_table(spark, data_dir, "labels").filter(~held_out)
    )
    return score_quality(documents, model).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the heuristic and learned quality rules."""
    documents = _read_documents(spark, data_dir)
    scored = apply_quality_rules(
        documents, fit_quality_rules(documents, _read_table(spark, data_dir, "labels"))
    )
    return scored.select("doc_id", *REPORTED_COUNTS, "base_failed", "kept", "score")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate passages of 35 or more words and summarize the result for each document."""
    deduplicated = remove_repeated_passages(_read_documents(spark, data_dir), window=35)
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        _words_digest("kept_text").alias("kept_sha256"),
    )


def archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to deduplicated WARC files, read them back and return the record metadata."""
    pages = ensure_parallelism(_read_table(spark, data_dir, "pages"), "page_id")
    archive_dir = scratch_folder(spark, "archives")
    warc.write_archives(
        pages.select("page_id", "url", "html").toDF("capture_id", "url", "payload"),
        archive_dir,
    )
    records = warc.resolve_revisits(
        warc.read_archives(spark, archive_dir)
    ).withColumnRenamed("capture_id", "page_id")
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's benchmark contamination metrics and a digest of the matching item IDs."""
    overlap = decontaminate(
        _read_documents(spark, data_dir),
        _read_table(spark, data_dir, "benchmark"),
        window=13,
        max_percent=5,
    )
    item_ids_csv = F.array_join(
        F.array_sort(F.col("item_ids").cast("array<string>")), ","
    )
    item_columns = F.size("item_ids").cast("long").alias("n_items"), F.sha2(
        item_ids_csv, 256
    ).alias("items_sha256")
    return overlap.select(
        "doc_id", "n_words", "n_hit", *item_columns, "contaminated", "longest_match"
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate substrings of 200 or more bytes and summarize the result for each document."""
    deduplicated = remove_repeated_bytes(_read_documents(spark, data_dir), length=200)
    n_spans = F.size("removed_spans").cast("long")
    digest = F.sha2("kept_bytes", 256)
    return deduplicated.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        n_spans.alias("n_spans"),
        digest.alias("kept_sha256"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using prototypes fitted with one quarter of the documents held out."""
    documents = _read_documents(spark, data_dir)
    held_out = _in_fold(2, of=4)
    predictions = identify_language(
        documents, fit_languages(documents.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document with the default byte-level vocabulary, then decode the token IDs."""
    vocabulary = byte_pairs.Vocabulary.read()
    decoded = byte_pairs.decode(
        byte_pairs.encode(_read_documents(spark, data_dir), vocabulary), vocabulary
    )
    return decoded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using ``URL_RULES``, falling back to character models trained on rule-matched pages."""
    classified = filter_urls(
        _read_table(spark, data_dir, "pages").select("page_id", "url"), URL_RULES
    )
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "allow_probability"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the minimum ID in its connected component of near duplicates."""
    groups = find_near_duplicate_groups(
        _read_documents(spark, data_dir), shingle=3, radius=3
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def benchmark_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 documents for each benchmark item, ranked by BM25."""
    index = SketchIndex.build(
        _read_documents(spark, data_dir), scoring=Bm25(k1=20, b=50)
    )
    return index.search(_read_table(spark, data_dir, "benchmark"), k=50)


def summarize_periodic_runs(documents: DataFrame) -> DataFrame:
    """Return each document's run count, longest run (first on ties), and digests of its runs and collapsed text."""
    collapsed = collapse_runs(
        documents.select("doc_id", "text"), min_length=6, min_exponent=4
    )
    longest_run = F.get("runs", first_argmax(F.col("runs.length")))
    lines = F.transform(
        "runs",
        lambda run: F.format_string(
            "%d,%d,%d\n", run["start"], run["length"], run["period"]
        ),
    )
    return collapsed.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        *(longest_run[name].alias(name) for name in ("start", "length", "period")),
        F.call_function(
            "div", 1000 * longest_run["length"], longest_run["period"]
        ).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        _words_digest("collapsed_text").alias("collapsed_sha256"),
    )


def _words_digest(text: str) -> Column:
    """Return the SHA-256 digest of a text's words joined by single spaces."""
    return F.sha2(
        F.trim(F.regexp_replace(text, r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")), 256
    )


def _read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_parallelism(_read_table(spark, data_dir, "documents"), "doc_id")


def _in_fold(fold: int, of: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)
