"""Test landed files as input to downstream jobs. All files, including the corrupt ones, are synthetic."""

import lzma

import pytest

from lexigrade.cli import main
from lexigrade.sources import locations
from tests.support import LARGE_TABLE_CONF, session_settings, collect_sorted_tuples

TRAINING_LINES = [
    "1\tTrue\tleft\tred sky",
    "2\tTrue\tright\tblue sea",
    "3\tFalse\tleast\tgrey fog",
]


def encode_article_file(records):
    lines = [
        "\tid\thyperp\tbias\ttext",
        *(f"{index}\t{record}" for index, record in enumerate(records)),
    ]
    return lzma.compress("\n".join(lines).encode())


@pytest.fixture(scope="module")
def articles(spark, tmp_path_factory):
    """Land article files and return the source and landing paths. The file names sort differently if URL-encoded."""
    source_dir = tmp_path_factory.mktemp("files")
    landing_dir = tmp_path_factory.mktemp("landed")
    (source_dir / "a z.xz").write_bytes(encode_article_file(TRAINING_LINES * 30))
    (source_dir / "a!.xz").write_bytes(
        encode_article_file(["4\tTrue\tNA\tred", "5\tTrue\tleft\tred sky"])
    )
    (source_dir / "cut off.xz").write_bytes(encode_article_file(TRAINING_LINES)[:-3])
    main(["land-articles", str(source_dir), str(landing_dir)])
    return str(source_dir), str(landing_dir)


def test_landed_articles_match_source_files(spark, articles):
    source_dir, landing_dir = articles
    expected = collect_sorted_tuples(
        locations.read_articles(spark, source_dir, "train")
    )
    with session_settings(spark, LARGE_TABLE_CONF):
        assert (
            collect_sorted_tuples(locations.read_articles(spark, landing_dir, "train"))
            == expected
        )
    assert expected[-1] == (90, "5", True, "left", "red sky", "train")


@pytest.mark.slow
def test_job_trains_on_landed_articles_and_scores_raw_file(spark, articles, tmp_path):
    (tmp_path / "test.xz").write_bytes(
        encode_article_file(["09\tFalse\tleast\tgrey fog", "07\tTrue\tright\tred sky"])
    )
    main(["articles", articles[1], f"{tmp_path}/test.xz", f"{tmp_path}/output"])
    lines = "".join(
        path.read_text() for path in sorted(tmp_path.glob("output/lines/part-*"))
    )
    assert lines == "09 False least\n07 True left\n"
    quarantine = collect_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/output/quarantine"),
        "file_id",
        "corpus",
        "reason",
    )
    assert quarantine == [(2, "train", "damaged xz data")]


def test_duplicate_words_use_last_file_and_skip_quarantined_entries(spark, tmp_path):
    contents = [
        '{"a": [1], "b": [1], "c": [1]}',
        '{"a": [2], "b": null}',
        '{"a": [3], "c": [3',
    ]
    for index, content in enumerate(contents):
        (tmp_path / f"{index}.json").write_text(content)
    main(["land-vectors", f"{tmp_path}/*.json", f"{tmp_path}/landed"])
    assert collect_sorted_tuples(
        locations.read_word_vectors(spark, f"{tmp_path}/landed")
    ) == [("a", [2]), ("b", [1]), ("c", [1])]


def test_rejects_incomplete_landing(spark, tmp_path):
    (tmp_path / "vectors" / "_temporary").mkdir(parents=True)
    with pytest.raises(FileNotFoundError, match="not landed completely"):
        locations.read_word_vectors(spark, str(tmp_path))
