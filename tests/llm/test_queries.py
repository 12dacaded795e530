"""End-to-end tests for the corpus queries and pipeline on full tables."""

from collections import Counter
from statistics import mean
from unittest.mock import patch
from zlib import crc32

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from lexigrade.llm import queries
from tests.llm import plain
from tests.llm.samples import EDGE_CASE_TEXTS, documents, generate_text
from tests.support import read_parquet_rows, collect_sorted_tuples


@pytest.fixture(scope="module")
def texts(data_dir):
    return dict(
        sorted(
            (row["doc_id"], row["text"])
            for row in read_parquet_rows(data_dir, "documents")
        )
    )


@pytest.fixture(scope="module")
def quality(data_dir):
    return {
        row["doc_id"]: row["quality"] for row in read_parquet_rows(data_dir, "labels")
    }


@pytest.fixture(scope="module")
def items(data_dir):
    return [
        (row["item_id"], row["text"])
        for row in read_parquet_rows(data_dir, "benchmark")
    ]


@pytest.fixture(scope="module")
def per_document(run, data_dir, texts):
    def run_query(query):
        rows = sorted(run(query, data_dir), key=lambda row: row["doc_id"])
        assert [row["doc_id"] for row in rows] == list(texts)
        return rows

    return run_query


def test_quality_scores_predict_held_out_labels(per_document, quality):
    rows = per_document(queries.quality_scores)
    assert all(
        row["held_out"] == (crc32(b"%d" % row["doc_id"]) % 3 == 1) for row in rows
    )
    assert all(
        0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.5)
        for row in rows
    )
    for label in (0, 1):
        held_out = [
            row
            for row in rows
            if row["held_out"] and quality.get(row["doc_id"]) == label
        ]
        assert mean(row["predicted"] == label for row in held_out) > 0.85


def test_quality_verdicts(per_document, texts, quality):
    rows = per_document(queries.quality_verdicts)
    for row, counts in zip(rows, map(plain.text_counts, texts.values())):
        assert counts.items() <= row.items()
        assert row["base_failed"] == (
            counts["n_words"] < 50 or 2 * counts["n_repeat_words"] > counts["n_words"]
        )
        assert not (row["base_failed"] and row["kept"])
    eval_rows = [
        row for row in rows if row["doc_id"] in quality and not row["base_failed"]
    ]
    assert mean(row["kept"] == quality[row["doc_id"]] for row in eval_rows) > 0.98


def test_repeated_passages(per_document, texts):
    sequences = [tuple(plain.split_words(text)) for text in texts.values()]
    for row, words, mask in zip(
        per_document(queries.repeated_passages),
        sequences,
        plain.compute_repeat_masks(sequences, 35),
    ):
        assert list(row.values())[1:] == [
            len(words),
            sum(mask),
            plain.sha256(" ".join(plain.unmasked(words, mask))),
        ]


def test_repeated_bytes(per_document, texts):
    sequences = [text.encode() for text in texts.values()]
    for row, encoded, mask in zip(
        per_document(queries.repeated_bytes),
        sequences,
        plain.compute_repeat_masks(sequences, 200),
    ):
        kept_bytes = bytes(plain.unmasked(encoded, mask))
        assert list(row.values())[1:] == [
            len(encoded),
            sum(mask),
            len(plain.spans(mask)),
            plain.sha256(kept_bytes),
        ]


def test_archive_round_trip(run, data_dir):
    expected = plain.build_archive_rows(
        [(row["page_id"], row["html"]) for row in read_parquet_rows(data_dir, "pages")]
    )
    assert Counter(
        tuple(row.values()) for row in run(queries.archive_round_trip, data_dir)
    ) == Counter(expected)


def test_benchmark_overlap(per_document, texts, items):
    rows = per_document(queries.benchmark_overlap)
    for row, (mask, matched_ids) in zip(
        rows, plain.find_benchmark_matches(texts.values(), items, 13)
    ):
        digest = plain.sha256(",".join(sorted(map(str, matched_ids))))
        contaminated = 0 < 20 * sum(mask) >= len(mask)
        assert list(row.values())[1:6] == [
            len(mask),
            sum(mask),
            len(matched_ids),
            digest,
            contaminated,
        ]
    assert any(row["contaminated"] for row in rows)


def test_predicts_language_of_held_out_documents(per_document, data_dir):
    rows = per_document(queries.document_languages)
    gold = {
        row["doc_id"]: row["lang"] for row in read_parquet_rows(data_dir, "documents")
    }
    assert all(
        row["held_out"] == (crc32(b"%d" % row["doc_id"]) % 4 == 2)
        and 0 <= row["score"] <= 1
        for row in rows
    )
    assert (
        mean(row["lang_pred"] == gold[row["doc_id"]] for row in rows if row["held_out"])
        > 0.97
    )


def test_token_round_trip(per_document, texts):
    tokenizer = plain.load_tiktoken_encoding()
    for row, text in zip(per_document(queries.token_round_trip), texts.values()):
        ids = tokenizer.encode_ordinary(text)
        assert list(row.values())[1:] == [
            len(ids),
            plain.sha256(" ".join(map(str, ids))),
            plain.sha256(text),
        ]


def test_url_verdicts(run, data_dir):
    urls = {row["page_id"]: row["url"] for row in read_parquet_rows(data_dir, "pages")}
    for row in run(queries.url_verdicts, data_dir):
        host, path, rule = plain.match_url_rule(
            urls.pop(row["page_id"]), queries.URL_RULES
        )
        assert (row["host"], row["path"], row["rule"]) == (
            host,
            path,
            rule and rule.host + rule.path,
        )
        assert row["verdict"] == (
            rule.verdict
            if rule
            else "allow" if row["allow_probability"] >= 0.5 else "block"
        )
    assert not urls


def test_near_duplicates(per_document, texts):
    fingerprints = [plain.simhash(text) for text in texts.values()]
    groups = plain.hamming_components(fingerprints, 3)
    ids = list(texts)
    for row, fp in zip(per_document(queries.near_duplicates), fingerprints):
        assert (row["fingerprint"], row["component_id"]) == (
            f"{fp:016x}",
            ids[min(map(fingerprints.index, groups[fp]))],
        )


def test_benchmark_rankings(spark, data_dir, texts, items):
    assert collect_sorted_tuples(queries.benchmark_rankings(spark, data_dir)) == sorted(
        plain.rank_bm25(texts.items(), items, 50)
    )


def test_pipeline_chains_stages_and_resumes_after_failure(
    spark, data_dir, tmp_path, per_document, texts, items
):
    """Inject a failure while the third stage is being written, then resume and verify each stage's output."""
    names, stages = map(list, zip(*corpus_pipeline.STAGES))

    def failing_stage(spark, docs_df, input_dir):
        return docs_df.filter(F.assert_true(F.col("doc_id") < max(texts) / 2).isNull())

    with patch.object(
        corpus_pipeline, "STAGES", list(zip(names, [*stages[:2], failing_stage]))
    ):
        with pytest.raises(Exception, match="is not true"):
            corpus_pipeline.run(spark, data_dir, str(tmp_path))
    with patch.object(
        corpus_pipeline, "STAGES", list(zip(names, [None, None, *stages[2:]]))
    ):
        result_df = corpus_pipeline.run(spark, data_dir, str(tmp_path))
    tables = [
        read_parquet_rows(tmp_path, name)
        for name in (*names[:2], f"{names[2]}.2", names[3])
    ]
    columns = list(read_parquet_rows(data_dir, "documents")[0])
    assert all(
        list(row) == columns and row["n_chars"] == len(row["text"])
        for table in tables
        for row in table
    )
    filtered, doc_deduped, passage_deduped, decontaminated = (
        dict(sorted((row["doc_id"], row["text"]) for row in table)) for table in tables
    )
    assert (
        len(texts)
        > len(filtered)
        > len(doc_deduped)
        >= len(passage_deduped)
        > len(decontaminated)
        > len(texts) / 2
    )

    verdicts = per_document(queries.quality_verdicts)
    assert filtered == {
        row["doc_id"]: texts[row["doc_id"]] for row in verdicts if row["kept"]
    }

    fingerprints = [plain.simhash(text) for text in filtered.values()]
    first_indices = {
        min(map(fingerprints.index, group))
        for group in plain.hamming_components(fingerprints, 3).values()
    }
    assert doc_deduped == dict(
        row for index, row in enumerate(filtered.items()) if index in first_indices
    )

    sequences = [tuple(plain.split_words(text)) for text in doc_deduped.values()]
    remaining = zip(
        doc_deduped,
        map(plain.unmasked, sequences, plain.compute_repeat_masks(sequences, 35)),
    )
    assert {
        doc_id: plain.split_words(text) for doc_id, text in passage_deduped.items()
    } == {doc_id: words for doc_id, words in remaining if words}

    for (doc_id, text), (mask, _) in zip(
        passage_deduped.items(),
        plain.find_benchmark_matches(passage_deduped.values(), items, 13),
    ):
        if not any(mask):
            assert decontaminated[doc_id] == text
        elif 20 * sum(mask) >= len(mask):
            assert doc_id not in decontaminated
        else:
            assert list(
                plain.normalized_words(decontaminated[doc_id])
            ) == plain.unmasked(plain.normalized_words(text), mask)

    tokenizer = plain.load_tiktoken_encoding()
    encoded = {row.doc_id: row.token_ids for row in result_df.collect()}
    assert encoded == {
        doc_id: tokenizer.encode_ordinary(text)
        for doc_id, text in decontaminated.items()
    }


@pytest.mark.parametrize(
    "stage, n_kept", list(zip(dict(corpus_pipeline.STAGES).values(), [2, 7, 8, 10, 10]))
)
def test_stages_handle_edge_cases_column_collisions_and_empty_tables(
    spark, data_dir, texts, quality, stage, n_kept
):
    clean_text = next(
        text
        for doc_id, text in texts.items()
        if quality.get(doc_id) and 300 < len(text.split()) < 400
    )
    user_columns = dict.fromkeys(
        ["score", "kept", "n_words", "kept_text", "clean_text", "document", "a.b"],
        F.lit("theirs"),
    )
    input_texts = [
        *EDGE_CASE_TEXTS,
        clean_text,
        clean_text,
        f"{generate_text(0, 30_000)} " * 2 + "end",
    ]
    docs_df = documents(
        spark, input_texts, ids=[None, None, *range(5), 50, 50, 60]
    ).withColumns(user_columns)
    result_df = stage(spark, docs_df, data_dir)
    rows = result_df.toArrow().to_pylist()
    assert len(rows) == n_kept
    if stage is not corpus_pipeline.encode_tokens:
        assert result_df.dtypes == docs_df.dtypes and all(
            row[name] == "theirs" for row in rows for name in user_columns
        )
    assert not stage(spark, docs_df.limit(0), data_dir).collect()
