"""Test SimHash fingerprints and connected components against brute-force reference versions."""

import itertools
import random

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from ledgerline.llm import hamming
from ledgerline.llm.simhash import near_duplicate_components, remove_near_duplicates
from ledgerline.plans.scratch import CHECKPOINT_SETTING
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    random_text,
    with_partitions,
)
from tests.support import count_rows_by_value, make_df


def plain_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [words[i : i + 4] for i in range(max(len(words) - 3, bool(words)))]
    hashes = [xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def find_connected_components(num_nodes: int, edges) -> list[int]:
    parents = list(range(num_nodes))

    def find_root(node: int) -> int:
        while parents[node] != node:
            node = parents[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parents[high] = low
    return [find_root(node) for node in range(num_nodes)]


def brute_force_clusters(codes: list[int], max_distance: int) -> list[int]:
    pairs = itertools.combinations(range(len(codes)), 2)
    edges = (
        (a, b) for a, b in pairs if (codes[a] ^ codes[b]).bit_count() <= max_distance
    )
    return find_connected_components(len(codes), edges)


@pytest.mark.parametrize(
    "distance, groups, tile_rows", [(4, None, 32), (4, 2, 4096), (7, None, 256)]
)
def test_spanning_links_match_brute_force_components(
    spark, distance, groups, tile_rows
):
    rng = random.Random(distance)
    codes = [rng.getrandbits(64) for _ in range(100)]
    codes += [codes[0] ^ rng.getrandbits(22) for _ in range(250)]
    for _ in range(450):
        flipped_bits = rng.sample(
            range(64), rng.choice([distance, distance, distance + 1])
        )
        codes.append(rng.choice(codes) ^ sum(1 << bit for bit in flipped_bits))
    codes = list(dict.fromkeys(codes))
    signed_codes = np.array(codes, np.uint64).view(np.int64).tolist()
    codes_df = with_partitions(
        make_df(spark, list(enumerate(signed_codes)), "id long, code long"), 2
    )
    edges = count_rows_by_value(
        hamming.spanning_links(codes_df, distance, groups, tile_rows)
    )
    assert find_connected_components(len(codes), edges) == brute_force_clusters(
        codes, distance
    )


def test_thresholds_minimize_cost_under_pigeonhole_constraint():
    costs = np.cumsum(
        np.random.default_rng(0).exponential(size=(3, 6, 50)) ** 3, axis=1
    )
    thresholds = hamming.allocate_thresholds(costs)
    assert (thresholds.sum(axis=0) == 4 - 3 + 1).all() and thresholds.min() == -1
    valid_allocations = [
        allocation
        for allocation in itertools.product(range(6), repeat=3)
        if sum(allocation) == 5
    ]
    for code in range(50):
        min_cost = min(
            costs[range(3), allocation, code].sum() for allocation in valid_allocations
        )
        assert costs[range(3), thresholds[:, code] + 1, code].sum() == pytest.approx(
            min_cost
        )


def test_correlated_bits_are_grouped_and_not_probed():
    bits = np.random.default_rng(1).integers(0, 2, (20_000, 64))
    bits[:, 1::3] = bits[:, [1]]
    groups = hamming.group_correlated_bits(bits.T.astype(float) @ bits, len(bits), 3)
    assert set(range(1, 64, 3)) <= set(groups[0]) and sorted(sum(groups, [])) == list(
        range(64)
    )
    layout = hamming.Layout(groups, 0)
    codes = np.packbits(bits.ravel(), bitorder="little").view("<u8")
    estimator = hamming.CandidateEstimator(layout, layout.histograms(codes), 4)
    assert (
        hamming.allocate_thresholds(estimator.costs(layout.arrange(codes)))[0] == -1
    ).all()


def test_fingerprints_and_components_match_reference(spark):
    texts = [random_text(seed // 4, 300) + f" Tail{seed % 3}" for seed in range(40)]
    texts += [*EDGE_CASE_TEXTS, "a b c d e", random_text(99, 70_000)]
    codes = list(map(plain_fingerprint, texts))
    actual = sorted(
        count_rows_by_value(
            near_duplicate_components(make_documents_df(spark, texts, 2))
        ).elements()
    )
    assert [code % 2**64 for _, code, _ in actual] == codes
    assert [component for *_, component in actual] == brute_force_clusters(codes, 4)
    assert len({component for *_, component in actual}) < len(set(codes))


def test_deduplication_keeps_one_row_per_component_and_preserves_columns(spark):
    text = random_text(1, 300)
    other_text = random_text(2, 300)
    rows = [
        (5, text, "a"),
        (3, text.upper(), "b"),
        (7, other_text, "c"),
        (7, other_text, "c"),
    ]
    rows += [(None, text, "d"), (8, None, "e"), (9, "", "f")]
    documents_df = make_df(spark, rows, "doc_id long, text string, id string")
    assert count_rows_by_value(remove_near_duplicates(documents_df)) == {
        rows[i]: 1 for i in (1, 2, 4, 5)
    }
    assert remove_near_duplicates(documents_df.limit(0)).isEmpty()


def test_very_large_inputs_use_fewer_bit_groups():
    assert [
        hamming.groups_for(num_codes, 4) for num_codes in (0, 10**6, 10**10)
    ] == [3, 3, 2]


def test_deduplication_cleans_up_intermediate_checkpoints(spark, configure, tmp_path):
    configure({"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"})
    configure({CHECKPOINT_SETTING: str(tmp_path)})
    deduplicated_df = remove_near_duplicates(
        make_documents_df(
            spark, [random_text(1, 50), random_text(1, 50), random_text(2, 50)]
        )
    )
    labels = {
        checkpoint_dir.name.split("-")[1] for checkpoint_dir in tmp_path.iterdir()
    }
    assert labels - {"code"} == {"verdicts"}
    assert count_rows_by_value(deduplicated_df, "doc_id") == {(0,): 1, (2,): 1}
