"""Compare learned sentence boundaries with a pure Python reference implementation."""

import math
import random
from collections import Counter

from lexigrade.jobs import sentence_corpus
from lexigrade.operators.sentences import learn_abbreviations
from lexigrade.plans import text
from lexigrade.sources.tables import create_local_table
from tests import brute_force
from tests.support import (
    LARGE_TABLE_CONF,
    session_settings,
    read_parquet_rows,
    collect_sorted_tuples,
)


def parse_token(token):
    stripped = token.strip("“”\"'()[]{}")
    has_period = stripped.endswith(".") and not stripped.endswith("..")
    return (stripped[:-1] if has_period else stripped).lower(), has_period


def detect_abbreviations(texts):
    counts = Counter(
        parse_token(token) for content in texts for token in (content or "").split()
    )
    abbreviations = set()
    period_rate = (
        sum(n for (_, has_period), n in counts.items() if has_period) / counts.total()
    )
    for word_type in {
        word_type for word_type, _ in counts if any(map(str.isalpha, word_type))
    }:
        n_with_period = counts[word_type, True]
        n_without_period = counts[word_type, False]
        length = len(word_type.replace(".", ""))
        log_ratio = (n_with_period and n_with_period * math.log(0.99 / period_rate)) + (
            n_without_period and n_without_period * math.log(0.01 / (1 - period_rate))
        )
        if (
            2
            * log_ratio
            * (word_type.count(".") + 1)
            * math.exp(-length)
            * length**-n_without_period
            >= 0.3
        ):
            abbreviations.add(word_type)
    return abbreviations


def sentences(source, texts):
    abbreviations = detect_abbreviations(texts.values())
    for text_id, content in texts.items():
        sentence_tokens = [[]]
        for token in (content or "").split():
            sentence_tokens[-1].append(token)
            word_type, has_period = parse_token(token)
            if (
                (word_type not in abbreviations)
                if has_period
                else word_type.endswith(("?", "!"))
            ):
                sentence_tokens.append([])
        for sentence_no, sentence in enumerate(
            map(" ".join, filter(None, sentence_tokens))
        ):
            yield source, text_id, sentence_no, sentence, " ".join(
                brute_force.treebank_tokenize(sentence)
            )


def test_sentence_corpus_matches_reference(spark, small_dir):
    tab_delimited_rows = (
        row
        for row in read_parquet_rows(small_dir, "sentence_lines")
        if "\t" in (row["raw_line"] or "")
    )
    lines = {
        row["line_id"]: row["raw_line"].split("\t")[1] for row in tab_delimited_rows
    }
    documents = {
        row["doc_id"]: row["text"] for row in read_parquet_rows(small_dir, "documents")
    }
    expected = sorted([*sentences("lines", lines), *sentences("documents", documents)])
    assert collect_sorted_tuples(text.sentence_corpus_job(spark, small_dir)) == expected


def test_abbreviations_are_learned_and_preserved_per_source(spark, tmp_path):
    rng = random.Random(0)
    fragments = [*'ab.É?!”")(', "..", " ", " ", "\n", " ", "e.g. ", "dr "]
    texts = dict(
        enumerate(
            [
                None,
                "",
                " \t",
                *("".join(rng.choices(fragments, k=40)) for _ in range(200)),
            ]
        )
    )
    sample_text = 'Ask Dr. Lee about the harbour. "Is the harbour far?" Yes... (See Dr. Roy.) We left'
    lines_df = create_local_table(
        spark,
        enumerate([f"1\t{sample_text}", None, "no tab", "2\t"]),
        "line_id bigint, raw_line string",
    )
    documents_df = create_local_table(
        spark, texts.items(), "doc_id bigint, text string"
    )
    with session_settings(spark, LARGE_TABLE_CONF):
        tables = sentence_corpus.run(lines_df, documents_df, str(tmp_path))
    rows = collect_sorted_tuples(tables["sentences"])
    assert rows[:-4] == sorted(sentences("documents", texts))
    assert [row[-1] for row in rows[-4:]] == [
        "Ask Dr. Lee about the harbour .",
        "`` Is the harbour far ? ''",
        "Yes ... ( See Dr. Roy . )",
        "We left",
    ]
    expected = [
        *(
            ("documents", word_type)
            for word_type in sorted(detect_abbreviations(texts.values()))
        ),
        ("lines", "dr"),
    ]
    assert collect_sorted_tuples(tables["abbreviations"], "source", "type") == expected
    assert collect_sorted_tuples(tables["quarantine"], "line_id") == [(1,), (2,)]


def test_no_abbreviations_when_all_or_no_tokens_end_with_period(spark):
    texts_df = create_local_table(
        spark,
        [("all", 0, "a. a."), ("none", 0, "a b")],
        "source string, text_id int, text string",
    )
    assert learn_abbreviations(texts_df).isEmpty()
