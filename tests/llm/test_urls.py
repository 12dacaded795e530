"""Tests for URL rules and character n-gram models. All URLs are synthetic."""

import math
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from lexigrade.llm.queries import URL_RULES
from lexigrade.llm.urls import (
    ALLOW,
    BLOCK,
    Rule,
    apply_rules,
    filter_urls,
    fit_url_model,
)
from lexigrade.sources.tables import create_local_table
from tests.llm.samples import collect_ordered_rows, generate_text
from tests.support import LARGE_TABLE_CONF, session_settings


def make_pages_df(spark, urls):
    return create_local_table(spark, enumerate(urls), "row_no int, url string")


def mean_log_likelihood(url, train_urls, order):
    def extract_ngrams(text):
        padded = "\x02" * order + text + "\x03"
        return [
            (padded[end - order : end], padded[end])
            for end in range(order, len(padded))
        ]

    ngram_counts = defaultdict(Counter)
    for context, character in (
        ngram for text in train_urls for ngram in extract_ngrams(text)
    ):
        for start in range(order + 1):
            ngram_counts[context[start:]][character] += 1
    total = 0
    for context, character in extract_ngrams(url):
        prob = 1 / 256
        for counts in filter(
            None, (ngram_counts[context[start:]] for start in range(order, -1, -1))
        ):
            prob = (counts[character] + len(counts) * prob) / (
                counts.total() + len(counts)
            )
        total += math.log(prob)
    return total / (len(url) + 1)


def test_applies_longest_matching_rule(spark):
    cases = {
        "https://WWW.Example.com/en/x?q=/#f": (
            "www.example.com",
            "/en/x",
            "www.example.com/en/",
            ALLOW,
        ),
        "http://m.example.com/en/": ("m.example.com", "/en/", "example.com/en/", BLOCK),
        "http://badexample.com/en/": ("badexample.com", "/en/", "com/", ALLOW),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", ALLOW),
        "x://net/fr/a://b\nc": ("net", "/fr/a://b\nc", "net/fr/", BLOCK),
        "http://example.com?/en/": ("example.com", "", None, None),
        "http://É.com:80/": ("É.com:80", "/", None, None),
        "example.com/en/": ("", "", None, None),
        None: ("", "", None, None),
    }
    rows = collect_ordered_rows(apply_rules(make_pages_df(spark, cases), URL_RULES))
    assert [
        (row["host"], row["path"], row["rule"], row["verdict"]) for row in rows
    ] == list(cases.values())


def test_log_likelihood_ratios_match_smoothed_ngram_reference(spark):
    rows = [
        (f"http://{generate_text(seed, 1)}.example/{seed}", (ALLOW, BLOCK)[seed % 2])
        for seed in range(40)
    ]
    labelled_df = create_local_table(
        spark, rows + rows[:5], "url string, verdict string"
    )
    train_rows = (
        labelled_df.filter(F.pmod(F.xxhash64("url"), F.lit(5)) != 0)
        .distinct()
        .collect()
    )
    train_sets = [
        [row.url for row in train_rows if row.verdict == label]
        for label in (ALLOW, BLOCK)
    ]
    urls = [rows[0][0], "", "https://new.example/😀é\n", "a" * 20_000]
    ratios = dict(
        fit_url_model(labelled_df, order=3).ratios(make_pages_df(spark, urls)).collect()
    )
    for url in urls:
        allow_score, block_score = (
            mean_log_likelihood(url, train_urls, 3) for train_urls in train_sets
        )
        assert ratios[url] == pytest.approx(allow_score - block_score, abs=1e-7)


def test_ngram_shuffles_exclude_url_column(spark, capsys):
    pages_df = make_pages_df(spark, ["https://a.example/"])
    model = fit_url_model(pages_df.withColumn("verdict", F.lit(ALLOW)))
    with session_settings(spark, LARGE_TABLE_CONF):
        model.ratios(pages_df).explain("formatted")
    shuffle_inputs = re.findall(
        r"\) Exchange\nInput (.*event#.*)", capsys.readouterr().out
    )
    assert shuffle_inputs and not [
        columns for columns in shuffle_inputs if "url#" in columns
    ]


def test_falls_back_to_model_when_no_rule_matches(spark):
    def make_urls(host, alphabet, seeds):
        return [
            f"https://{host}/{generate_text(seed, 4, alphabet).replace(' ', '-')}"
            for seed in seeds
        ]

    matched = make_urls("a.example", "etaoinshr", range(150)) + make_urls(
        "b.example", "xqz0123", range(150)
    )
    unmatched = make_urls("c.example", "etaoinshr", range(200, 220)) + make_urls(
        "c.example", "xqz0123", range(200, 220)
    )
    urls = [
        *unmatched,
        f"https://b.example/{'-'.join(matched[:9])}",
        *matched,
        *matched[:1] * 200,
        None,
        "",
    ]
    rows = collect_ordered_rows(
        filter_urls(
            make_pages_df(spark, urls),
            [Rule(ALLOW, "a.example"), Rule(BLOCK, "b.example")],
        )
    )
    assert [row["url"] for row in rows] == urls
    assert [row["verdict"] for row in rows[:41]] == [ALLOW] * 20 + [BLOCK] * 21
    assert rows[40]["allow_probability"] > 0.5
    assert rows[-1]["verdict"] == rows[-2]["verdict"] is not None


def test_defaults_to_allow_without_training_data(spark):
    [row] = collect_ordered_rows(
        filter_urls(make_pages_df(spark, ["https://c.example/"]), [])
    )
    assert (row["rule"], row["verdict"], row["allow_probability"]) == (None, ALLOW, 0.5)
