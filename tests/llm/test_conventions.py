"""Contract tests for all text operators: empty input, edge-case rows and passthrough columns."""

import pytest
from pyspark.sql import functions as F

from lexigrade.llm import byte_pairs
from lexigrade.llm.additive_model import fit_quality_classifier, score_quality
from lexigrade.llm.decontamination import decontaminate
from lexigrade.llm.language import fit_languages, identify_language
from lexigrade.llm.periodic_runs import collapse_runs
from lexigrade.llm.prefix_free import remove_repeated_bytes
from lexigrade.llm.quality_rules import apply_quality_rules, fit_quality_rules
from lexigrade.llm.queries import URL_RULES
from lexigrade.llm.simhash import (
    drop_near_duplicates,
    find_near_duplicate_groups,
    with_fingerprint,
)
from lexigrade.llm.suffix_trees import remove_repeated_passages
from lexigrade.llm.urls import filter_urls
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    collect_ordered_rows,
    generate_text,
)

VOCABULARY = byte_pairs.Vocabulary.of([bytes([value]) for value in range(256)])
COLLIDING_COLUMN_NAMES = [
    "id",
    "text_hash",
    "runs",
    "n",
    "y",
    "count",
    "group",
    "_computed0",
    "_KEY0",
    "_runs0",
    "_url0",
    "a.b",
]


def make_quality_labels(df):
    return df.select("doc_id", (F.col("row_no") % 2).alias("quality"))


OPERATORS = {
    "classifier": lambda df: score_quality(
        df, fit_quality_classifier(df, make_quality_labels(df))
    ),
    "rules": lambda df: apply_quality_rules(
        df, fit_quality_rules(df, make_quality_labels(df))
    ),
    "passages": remove_repeated_passages,
    "bytes": remove_repeated_bytes,
    "benchmark": lambda df: decontaminate(
        df, df.select(F.col("doc_id").alias("item_id"), "text")
    ),
    "language": lambda df: identify_language(df, fit_languages(df, lang="row_no")),
    "tokens": lambda df: byte_pairs.decode(
        byte_pairs.encode(df, VOCABULARY), VOCABULARY
    ),
    "urls": lambda df: filter_urls(df, URL_RULES, url="text"),
    "fingerprint": with_fingerprint,
    "loops": collapse_runs,
}


@pytest.fixture(scope="module")
def odd_rows(spark):
    texts = [*EDGE_CASE_TEXTS, generate_text(0, 70), generate_text(0, 70)]
    return documents(spark, texts, ids=[None, None, *range(len(texts) - 4), 50, 50])


@pytest.mark.parametrize("name", OPERATORS)
def test_operators_handle_extra_columns_and_empty_input(spark, odd_rows, name):
    baseline_df = OPERATORS[name](odd_rows)
    added_columns = [
        column for column in baseline_df.columns if column not in odd_rows.columns
    ]
    result_df = OPERATORS[name](
        odd_rows.withColumns(
            dict.fromkeys(added_columns + COLLIDING_COLUMN_NAMES, F.lit("theirs"))
        )
    )
    assert collect_ordered_rows(result_df) == [
        dict.fromkeys(COLLIDING_COLUMN_NAMES, "theirs") | row
        for row in collect_ordered_rows(baseline_df)
    ]
    assert collect_ordered_rows(
        baseline_df.select(*odd_rows.columns)
    ) == collect_ordered_rows(odd_rows)

    empty_df = OPERATORS[name](documents(spark, []))
    assert empty_df.dtypes == baseline_df.dtypes and not empty_df.collect()


def test_near_duplicate_detection_handles_extra_columns_and_empty_input(
    spark, odd_rows
):
    extra_columns = dict.fromkeys(
        [*COLLIDING_COLUMN_NAMES, "fingerprint", "component_id", "_row0", "_copies0"],
        "theirs",
    )
    input_df = odd_rows.withColumns(
        {name: F.lit(value) for name, value in extra_columns.items()}
    )
    assert collect_ordered_rows(drop_near_duplicates(input_df))[:-1] == [
        row | extra_columns for row in collect_ordered_rows(odd_rows)[2:-2]
    ]
    assert not find_near_duplicate_groups(documents(spark, [])).collect()
