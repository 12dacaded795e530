"""Check SimHash near-duplicate groups against brute-force pairwise comparison."""

import random
from itertools import combinations

import pytest

from lexigrade.llm import simhash
from lexigrade.llm.components import connected_components
from lexigrade.llm.simhash import (
    covering_masks,
    drop_near_duplicates,
    find_near_duplicate_groups,
    find_spanning_edges,
)
from lexigrade.sources.tables import create_local_table
from tests.llm import plain
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    collect_ordered_rows,
    generate_text,
)
from tests.support import collect_sorted_tuples


@pytest.mark.parametrize("radius", [0, 1, 2, 3])
def test_masks_cover_all_bit_flips_within_hamming_radius(radius):
    for fixed_mask in (0, covering_masks(radius)[0]):
        masks, free_bits = covering_masks(radius, fixed_mask), [
            1 << bit for bit in range(64) if not fixed_mask >> bit & 1
        ]
        assert all(
            any(not mask & sum(bits) for mask in masks)
            for bits in combinations(free_bits, radius)
        )


@pytest.mark.parametrize("bucket_size", [2, 1024])
def test_spanning_edges_preserve_connectivity_in_skewed_buckets(spark, bucket_size):
    rng = random.Random(0)
    fingerprints = [rng.getrandbits(64) for _ in range(5)]
    for _ in range(250):
        fingerprints.append(
            rng.choice(fingerprints)
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 5)))
        )
    fingerprints = {fp - 2**63 for fp in fingerprints}
    edges = find_spanning_edges(
        create_local_table(spark, zip(fingerprints), "fingerprint bigint"),
        3,
        bucket_size,
    ).collect()
    assert plain.components(fingerprints, edges) == plain.hamming_components(
        fingerprints, 3
    )


def test_connected_components_of_long_chain_and_star(spark):
    chain = random.Random(1).sample(range(-100, 100), 120)
    edges = [
        *zip(chain, chain[1:]),
        *((500, leaf) for leaf in range(300, 700)),
        (900, 900),
    ]
    groups = plain.components({node for edge in edges for node in edge}, edges)
    expected = sorted(
        (node, min(group)) for node, group in groups.items() if node != min(group)
    )
    assert (
        collect_sorted_tuples(
            connected_components(create_local_table(spark, edges, "a bigint, b bigint"))
        )
        == expected
    )


def test_fingerprints_and_groups_match_reference(spark):
    base = generate_text(0, 1500)
    variants = [f"{base} {generate_text(seed, seed)}" for seed in range(1, 60, 4)]
    texts = [
        *variants,
        base.upper(),
        base,
        "two words",
        "TWO\twords",
        "a b " * 40_000,
        generate_text(1, 50),
        *EDGE_CASE_TEXTS,
    ]
    fingerprints = [plain.simhash(text) for text in texts]
    groups = plain.hamming_components(fingerprints, 3)
    expected = [
        (doc_id, fp, min(map(fingerprints.index, groups[fp])))
        for doc_id, fp in enumerate(fingerprints)
    ]
    actual = collect_sorted_tuples(find_near_duplicate_groups(documents(spark, texts)))
    assert [
        (doc_id, fp % 2**64, component_id) for doc_id, fp, component_id in actual
    ] == expected
    assert max(map(len, groups.values())) > 2


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    first, second, third, fourth = (generate_text(seed, 100) for seed in range(4))
    rows = [
        (7, first),
        (7, first),
        (9, first),
        (None, first),
        (7, second),
        (None, third),
        (None, third),
        (9, fourth),
    ]
    ids, texts = zip(*rows)
    deduped = collect_ordered_rows(drop_near_duplicates(documents(spark, texts, ids)))
    assert [(row["doc_id"], row["text"]) for row in deduped] == [
        (7, first),
        (7, second),
        (None, third),
        (9, fourth),
    ]


@pytest.mark.parametrize("slice_bytes", [1, 20])
def test_fingerprint_is_independent_of_slice_size(monkeypatch, slice_bytes):
    monkeypatch.setattr(simhash, "_SLICE_BYTES", slice_bytes)
    for text in (
        *EDGE_CASE_TEXTS[1:],
        f"Two{' ' * 50}words{' ' * 50}",
        generate_text(0, 3),
        generate_text(1, 200),
    ):
        assert int.from_bytes(
            simhash._fingerprint(text.encode(), 3), "little"
        ) == plain.simhash(text)
