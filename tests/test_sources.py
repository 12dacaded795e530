"""Tests for readers and writers. The malformed lines and corrupt files are synthetic."""

import lzma
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from lexigrade.sources import corpora, locations
from lexigrade.sources.articles import (
    extract_article_records,
    decode_article_files,
    build_file_ledger,
)
from lexigrade.sources.lines import read_text_files
from lexigrade.sources.merge_table import MergeTable
from lexigrade.sources.tables import write_with_quarantine, create_local_table
from lexigrade.sources.word_vectors import dictionary_table, parse_vector_files
from tests.support import session_settings, collect_sorted_tuples

HEADER = "\tid\thyperp\tbias\ttitle\ttext\n"


def make_lines_df(spark, lines, corpus="train"):
    rows = [(line_id, corpus, line) for line_id, line in enumerate(lines)]
    return create_local_table(
        spark, rows, "line_id bigint, corpus string, raw_line string"
    )


def decode_payloads(spark, payloads):
    rows = [
        (
            file_id,
            "train",
            f"{file_id}.xz",
            lzma.compress(payload.encode()) if isinstance(payload, str) else payload,
        )
        for file_id, payload in enumerate(payloads)
    ]
    return decode_article_files(
        create_local_table(
            spark,
            rows,
            "file_id bigint, corpus string, file_name string, payload binary",
        )
    )


def test_every_review_line_is_parsed_or_rejected(spark):
    lines = [
        "books pos 1.txt good  book",
        " dvd neg\t",
        "a b --- c\nd",
        None,
        " \x1c",
        "lonely ",
        "a\u200bb",
    ]
    reviews_df, rejected_df = corpora.parse_reviews(make_lines_df(spark, lines))
    assert collect_sorted_tuples(reviews_df.drop("corpus")) == [
        (0, "books", "pos", "1.txt", "good  book"),
        (1, "dvd", "neg", None, ""),
        (2, "a", "b", "---", "c\nd"),
    ]
    reasons = [
        "null line",
        "blank line",
        "fewer than two fields",
        "fewer than two fields",
    ]
    assert collect_sorted_tuples(rejected_df, "line_id", "reason") == list(
        enumerate(reasons, start=3)
    )


def test_compounds_require_label_only_for_training(spark):
    lines = [' "tea\tcup \tUSED FOR\textra', "\ttea\tcup\t", "a\t\tX", "no tabs"]
    train, test = (
        corpora.parse_compounds(make_lines_df(spark, lines, corpus))
        for corpus in ("train", "test")
    )
    assert collect_sorted_tuples(train.rows, "word1", "word2", "label") == [
        ('"tea', "cup ", "USED FOR"),
        ("a", "", "X"),
    ]
    assert collect_sorted_tuples(test.rows, "word1", "word2", "label") == [
        ('"tea', "cup ", None),
        ("a", "", None),
        ("tea", "cup", None),
    ]
    assert (train.rejected.count(), test.rejected.count()) == (2, 1)


def test_tagged_sentences_require_one_tag_per_token(spark):
    rows = [(0, ["a"], ["DT"]), (1, [], []), (2, ["a"], []), (3, None, ["DT"])]
    valid_df, rejected_df = corpora.validate_tagged_sentences(
        create_local_table(
            spark, rows, "id int, tokens array<string>, tags array<string>"
        )
    )
    assert collect_sorted_tuples(valid_df, "id") == [(0,), (1,)]
    assert collect_sorted_tuples(rejected_df, "id", "reason") == [
        (2, "lists of unequal length"),
        (3, "null list"),
    ]


def test_write_with_quarantine_overwrites_partial_output(spark, tmp_path):
    (tmp_path / "entities").mkdir()
    (tmp_path / "entities" / "part-00000.parquet").write_text("cut off")
    entities_df = write_with_quarantine(
        corpora.parse_entities(make_lines_df(spark, ["Oslo GPE x", "Oslo"])),
        str(tmp_path),
        "entities",
    )
    assert collect_sorted_tuples(entities_df, "word", "tag") == [("Oslo", "GPE")]
    assert collect_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/quarantine"), "line_id", "raw_line"
    ) == [(1, "Oslo")]


def test_line_numbers_follow_file_name_order_across_splits(spark, tmp_path):
    file_names = sorted(["a b.txt", "a+b.txt", "a!.txt", "b.txt", "c.txt", "d.txt"])
    expected = []
    for name, line_count in zip(file_names, (300, 1, 0, 50, 700, 2)):
        lines = [f"{name} {i}" if i % 7 else "" for i in range(line_count)]
        (tmp_path / name).write_text("".join(f"{line}\n" for line in lines))
        expected += lines
    with session_settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": 700,
            "spark.sql.files.openCostInBytes": 1,
        },
    ):
        assert collect_sorted_tuples(read_text_files(spark, str(tmp_path))) == list(
            enumerate(expected)
        )


def test_separate_inputs_get_distinct_ids(spark, tmp_path):
    (tmp_path / "train").write_text("a\nb\n")
    (tmp_path / "test").write_text("c\nd\n")
    lines_df = locations.read_train_and_test(
        spark, locations.read_lines, f"{tmp_path}/train", f"{tmp_path}/test", "line_id"
    )
    assert collect_sorted_tuples(lines_df) == [
        (0, "a", "train"),
        (1, "b", "train"),
        (2, "c", "test"),
        (3, "d", "test"),
    ]


def test_article_field_parsing(spark):
    content = HEADER + (
        '0\t007\tTrue\tleft\tt\t"a\t""b""\r\n\nc\\"\r\n'
        "\n"
        'NA\t2\tFALSE\tleast\tt\tsay "hi"\rthere\n'
        "2\t3\ttrue\tright\t#N/A N/A\tNone\n"
        "3\t4\tmaybe\tleft\tt\tx\n"
        "4\t5"
    )
    records_df, rejected_df = extract_article_records(decode_payloads(spark, [content]))
    assert collect_sorted_tuples(records_df.drop("file_id", "corpus")) == [
        (0, "007", True, "left", 'a\t"b"\r\n\nc\\', True),
        (1, "2", False, "least", 'say "hi"\rthere', True),
        (2, "3", True, "right", "None", False),
        (3, "4", None, "left", "x", False),
        (4, "5", None, None, None, False),
    ]
    assert rejected_df.isEmpty()


def test_any_parse_error_rejects_entire_article_file(spark):
    valid_content = HEADER + "0\t1\tTrue\tleft\tt\tx\n" * 2500
    invalid_payloads = {
        "no content": None,
        "damaged xz data": lzma.compress(valid_content.encode())[:-5],
        "not UTF-8": lzma.compress(valid_content.encode() + b"\xff"),
        "header lacks bias": "\tid\thyperp\ttext\n",
        "unclosed quote": valid_content + '1\t2\tTrue\tleft\tt\t"open\n',
        "record longer than the header": valid_content + "1\t2\tTrue\tleft\tt\tx\ty\n",
    }
    decoded_df = decode_payloads(
        spark, [*invalid_payloads.values(), valid_content, HEADER]
    )
    assert collect_sorted_tuples(
        extract_article_records(decoded_df).rejected, "file_id", "reason"
    ) == list(enumerate(invalid_payloads))
    ledger = [
        row[1:]
        for row in collect_sorted_tuples(build_file_ledger(decoded_df).drop("corpus"))
    ]
    assert ledger == [(False, 0, 0)] * len(invalid_payloads) + [
        (True, 2500, 2500),
        (True, 0, 0),
    ]


def test_articles_in_directory_are_numbered_by_file_name(spark, tmp_path):
    for name in ("b", "a"):
        (tmp_path / f"{name}.tsv.xz").write_bytes(
            lzma.compress(f"{HEADER}0\t{name}\tTrue\tleft\tt\tx\n1\n".encode())
        )
    assert collect_sorted_tuples(
        locations.read_articles(spark, str(tmp_path), "train"), "row_id", "article_id"
    ) == [(0, "a"), (1, "b")]


def test_vector_file_parsing(spark):
    entries = (
        '{"a": [9, 9], "a": [1, 2.5e-1], "\\u00e9": [0, 0], "A": [3, 4], "gone": [1, 2], "gone": null, "short": [1],'
        ' "hole": [1, null], "huge": [1, 1e999], "text": "[1, 2]", "texts": ["1", "2"], "flags": [true, false]}'
    )
    invalid_payloads = [
        None,
        "",
        "null",
        "[1]",
        '{"a": [1, 2], "b": [1',
        '{"a": [1, 2]} x',
        '{"a": [1, 2]},{}',
        "{'a': [1, 2]}",
    ]
    rows = [
        (file_id, "name", payload)
        for file_id, payload in enumerate([entries, "{}", *invalid_payloads])
    ]
    vectors_df, rejected_df = parse_vector_files(
        create_local_table(
            spark, rows, "file_id bigint, file_name string, payload string"
        ),
        2,
    )
    assert collect_sorted_tuples(vectors_df) == [
        (0, "A", [3, 4]),
        (0, "a", [1, 0.25]),
        (0, "é", [0, 0]),
    ]
    invalid_entries = [
        (0, word)
        for word in ("flags", "gone", "hole", "huge", "short", "text", "texts")
    ]
    assert collect_sorted_tuples(rejected_df, "file_id", "word") == invalid_entries + [
        (i + 2, None) for i in range(len(invalid_payloads))
    ]


def test_malformed_dictionary_file_raises(spark, tmp_path):
    (tmp_path / "1.json").write_text('{"a": [1], "b": [1]}')
    (tmp_path / "2.json").write_text('{"a": [2]}')
    assert collect_sorted_tuples(locations.read_word_vectors(spark, str(tmp_path))) == [
        ("a", [2]),
        ("b", [1]),
    ]
    (tmp_path / "3.json").write_text('{"a": [')
    with pytest.raises(ValueError, match="3.json"):
        locations.read_word_vectors(spark, str(tmp_path))


def test_dictionary_upserts_are_idempotent_and_order_independent(spark, tmp_path):
    table = dictionary_table(spark, str(tmp_path))
    for batch in (
        [("a", [0.0], None), ("b", [0.0], None)],
        [("a", [2.0], 2)],
        [("a", [1.0], 1), ("c", [1.0], 1)],
    ) * 2:
        table.merge(create_local_table(spark, batch, table.schema))
    assert collect_sorted_tuples(table.read()) == [
        ("a", [2], 2),
        ("b", [0], None),
        ("c", [1], 1),
    ]


def test_merge_handles_failures_replays_and_snapshots(spark, tmp_path):
    table = MergeTable(
        spark,
        str(tmp_path),
        "key string, n bigint",
        lambda df: df.groupBy("key").agg(F.sum("n").alias("n")),
        2,
    )
    increment_df = create_local_table(spark, [("a", 1)], table.schema)
    assert table.read().isEmpty()
    for version in range(4):
        with pytest.raises(Exception, match="stopped"):
            table.merge(
                increment_df.withColumn("n", F.raise_error("stopped").cast("long")),
                version,
            )
        assert collect_sorted_tuples(table.read()) == [("a", version)][:version]
        assert table.merge(increment_df, version) and not table.merge(
            increment_df, version
        )
    assert collect_sorted_tuples(table.read()) == [("a", 4)]
    dir_names = {Path(file).parent.name for file in table.read().inputFiles()}
    assert sorted(name.split(".")[::2] for name in dir_names) == [
        ["2", "snapshot"],
        ["3", "changes"],
    ]


def test_merge_cleanup_bounds_directory_count_and_preserves_other_runs(spark, tmp_path):
    previous_run_table, table = (
        MergeTable(spark, str(tmp_path), "id bigint", lambda df: df, 4)
        for _ in range(2)
    )
    previous_run_table.merge(spark.range(0, 1, 1, 1))
    [previous_run_dir] = tmp_path.iterdir()
    for i in range(1, 101):
        table.merge(spark.range(i, i + 1, 1, 1))
        assert len(list(tmp_path.iterdir())) <= 2 * 4 + 1
    assert (
        collect_sorted_tuples(table.read()) == list(zip(range(101)))
        and previous_run_dir.exists()
    )
