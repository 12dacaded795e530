"""Check that decoding finds the highest-scoring tag sequence and is accurate on held-out sentences."""

from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pytest
from lexigrade.plans import text
from tests import brute_force
from tests.support import collect_sorted_tuples


def total(path, emissions, transitions):
    return sum(
        scores[tag] + transitions[prev_tag][tag]
        for scores, (prev_tag, tag) in zip(emissions, pairwise([-1, *path]))
    )


def test_decodes_optimal_tag_sequence_for_held_out_sentences(
    spark, run, data_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        text, "scratch_folder", lambda *_: str(tmp_path / "transitions")
    )
    rows = sorted(
        run(text.tag_sequences, data_dir), key=itemgetter("sentence_id", "pos")
    )
    transition_rows = collect_sorted_tuples(
        spark.read.parquet(str(tmp_path / "transitions")), "previous", "tag", "score"
    )
    tags = sorted({tag for _, tag, _ in transition_rows})
    transitions = np.roll(
        np.reshape([score for *_, score in transition_rows], (-1, len(tags))),
        -1,
        axis=0,
    )
    for sentence_rows in (
        list(group) for _, group in groupby(rows, itemgetter("sentence_id"))
    ):
        path = [tags.index(row["predicted"]) for row in sentence_rows]
        emissions = [row["token_scores"] for row in sentence_rows]
        assert [row["step_scores"] for row in sentence_rows] == transitions[
            [-1, *path[:-1]]
        ].tolist()
        viterbi_scores = transitions[-1] + emissions[0]
        for token_scores in emissions[1:]:
            viterbi_scores = (viterbi_scores[:, None] + transitions[:-1]).max(
                axis=0
            ) + token_scores
        assert total(path, emissions, transitions) == pytest.approx(
            viterbi_scores.max(), abs=1e-6
        )

    sentences = brute_force.load_tagged_sentences(data_dir)
    labeled_rows = [row for row in rows if row["gold"] is not None]
    held_out = sentences[len(sentences) * 3 // 4 :]
    assert [tuple(row.values())[:4] for row in labeled_rows] == [
        (sentence_id, *pair) for sentence_id, pairs in held_out for pair in pairs
    ]
    accuracy = np.mean([row["predicted"] == row["gold"] for row in labeled_rows])
    assert accuracy > max(
        0.96,
        np.mean(
            [
                tags[np.argmax(row["token_scores"])] == row["gold"]
                for row in labeled_rows
            ]
        ),
    )
    assert accuracy >= np.mean(
        [
            row["predicted"] == row["gold"]
            for row in run(text.train_context_tagger, data_dir)
        ]
    )
