"""Link 64-bit codes within a Hamming distance, using the generalised pigeonhole principle.

See Qin et al., "GPH: Similarity Search in Hamming Space" (2018). Split the bits into m groups and
give them thresholds of -1 or more that sum to `distance - m + 1`. Then two codes within the
distance are within the threshold in at least one group. This holds for any such thresholds, so each
code uses those with the fewest estimated candidates. The estimates affect only the cost of the
search, never its result.

1. Correlated bits are put into the same group, which leaves the groups nearly independent.
2. Histograms of all codes estimate the candidate count for each threshold of each group.
3. Dynamic programming allocates each code's thresholds.
4. Codes are indexed by their value in each group, and probe the values within their thresholds.
   The index is partitioned into cells by value prefix, so only prefix bit flips are shuffled.
5. Candidates are verified locally, and only a spanning forest of the edges is kept.

To handle skew, both the index and probe sides of a large cell are split into tiles of bounded size.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm import arrays
from ledgerline.llm.tasks import get_block_count, ship_library
from ledgerline.plans.joins import BYTES_PER_CELL, join_lookup
from ledgerline.plans.scratch import materialize, release_materialized

BITS = 64
# A group's histogram is split into segments of at most this many bits, assumed to be independent.
_HISTOGRAM_BITS = 11
_CANDIDATE_BATCH_SIZE = 1 << 19


def spanning_links(
    codes: DataFrame, distance: int, groups: int | None = None, tile_rows: int = 1 << 15
) -> DataFrame:
    """Return id pairs (`one`, `other`) spanning the connected components of codes within `distance`.

    `codes` has distinct, non-null longs `id` and `code`. It is read three times, so materialize it
    first. By default the number of `groups` is derived from the number of codes. The result is
    materialized so that the much larger probe table can be freed; release it after use.
    """
    if not (0 <= distance < BITS and (groups is None or 2 <= groups <= BITS)):
        raise ValueError(
            f"the distance must be below {BITS}, and the groups 2 to {BITS}"
        )
    ship_library(codes.sparkSession)
    counts = _sum_counters(codes, _bit_pair_counts, (BITS + 1) ** 2).reshape(
        BITS + 1, BITS + 1
    )
    total = int(counts[BITS, BITS])
    groups = groups or groups_for(total, distance)
    cell_bits = (get_block_count(total, max(1, tile_rows // 4)) - 1).bit_length()
    layout = Layout(
        group_correlated_bits(counts[:BITS, :BITS], total, groups), cell_bits
    )
    histograms = _sum_counters(
        codes, layout.histograms, len(layout.pieces) << _HISTOGRAM_BITS
    )

    def generate_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        estimator = CandidateEstimator(layout, histograms, distance)
        for batch in batches:
            permuted = layout.arrange(_as_uint64(batch["code"]))
            thresholds = allocate_thresholds(estimator.costs(permuted))
            yield from _cell_entries(
                batch["id"].to_numpy(), permuted, thresholds, layout
            )

    entries = codes.mapInArrow(
        generate_entries, "group int, cell long, id long, code long, radius int"
    )
    entries = materialize(entries, "probes")
    tiles = _assign_tiles(entries, groups << cell_bits, tile_rows)
    forests = tiles.groupBy("group", "cell", "index_block", "probe_block").applyInArrow(
        lambda tile: _link_tile(tile, layout, distance), "one long, other long"
    )
    edges = materialize(forests, "forests")
    release_materialized(entries)
    return edges


def groups_for(codes: int, distance: int) -> int:
    """Return the cheapest group count among those that give thresholds of about 1 or more.

    Fewer groups mean more probes and fewer candidates, which pays off once there are far more codes
    than a group has values.
    """

    def estimate_cost(num_groups: int) -> float:
        width = BITS // num_groups
        budgets = map(len, np.array_split(range(distance + 1), num_groups))
        probes = sum(
            math.comb(width, flips) for budget in budgets for flips in range(budget)
        )
        return probes * (1 + codes / 2**width)

    return min(range(2, max(2, distance // 2 + 1) + 1), key=estimate_cost)


def group_correlated_bits(
    pair_counts: np.ndarray, total: int, groups: int
) -> list[list[int]]:
    """Greedily cluster the most correlated bits into groups of near-equal size.

    `pair_counts[i, j]` counts the codes in which both bits are set.
    """
    joint = pair_counts / max(total, 1)
    marginal = np.diag(joint)
    stddev = np.sqrt(np.maximum(marginal * (1 - marginal), 1e-12))
    correlation = np.abs(joint - np.outer(marginal, marginal)) / np.outer(
        stddev, stddev
    )
    np.fill_diagonal(correlation, 0)
    unused, result = list(range(BITS)), []
    for size in map(len, np.array_split(unused, groups)):
        group = [
            unused.pop(int(correlation[np.ix_(unused, unused)].max(axis=1).argmax()))
        ]
        while len(group) < size:
            group.append(
                unused.pop(int(correlation[np.ix_(unused, group)].sum(axis=1).argmax()))
            )
        result.append(group)
    return result


def allocate_thresholds(costs: np.ndarray) -> np.ndarray:
    """Return the minimum-cost valid thresholds, indexed by `[group, code]`.

    `costs[group, t + 1, code]` is the cost of threshold `t`, from -1 to the distance. For each
    code, the values of `t + 1` must sum to the distance plus one.
    """
    _, num_choices, num_codes = costs.shape
    min_costs, backpointers = costs[0], []
    for cost in costs[1:]:
        options = [
            min_costs[budget::-1] + cost[: budget + 1] for budget in range(num_choices)
        ]
        backpointers.append(np.array([option.argmin(axis=0) for option in options]))
        min_costs = np.array([option.min(axis=0) for option in options])
    remaining = np.full(num_codes, num_choices - 1)
    allocations = []
    for backpointer in reversed(backpointers):
        allocations.append(backpointer[remaining, np.arange(num_codes)])
        remaining = remaining - allocations[-1]
    return np.array([remaining, *reversed(allocations)]) - 1


@dataclass(frozen=True)
class Layout:
    """The bit groups, and the number of high-order bits of each group used as the cell key."""

    groups: list[list[int]]
    cell_bits: int

    def arrange(self, codes: np.ndarray) -> np.ndarray:
        """Permute the bits so that each group is contiguous. Hamming distances are preserved."""
        permuted_bits = _unpack_bits(codes)[:, np.concatenate(self.groups)]
        return np.packbits(permuted_bits.ravel(), bitorder="little").view("<u8")

    def values(self, permuted: np.ndarray, group: int) -> np.ndarray:
        shift = sum(map(len, self.groups[:group]))
        return (permuted >> shift & (1 << len(self.groups[group])) - 1).astype(np.int64)

    def inner_bits(self, group: int) -> int:
        """Return the number of bits of a group that vary within a cell."""
        return max(0, len(self.groups[group]) - self.cell_bits)

    @property
    def pieces(self) -> list[tuple[int, int, int]]:
        """The group, bit offset and width of each histogram segment."""
        return [
            (group, int(bits[0]), len(bits))
            for group, members in enumerate(self.groups)
            for bits in np.array_split(
                range(len(members)), get_block_count(len(members), _HISTOGRAM_BITS)
            )
        ]

    def piece_values(self, permuted: np.ndarray) -> Iterator[np.ndarray]:
        for group, shift, width in self.pieces:
            yield self.values(permuted, group) >> shift & (1 << width) - 1

    def histograms(self, codes: np.ndarray) -> np.ndarray:
        values = self.piece_values(self.arrange(codes))
        return np.concatenate(
            [np.bincount(v, minlength=1 << _HISTOGRAM_BITS) for v in values]
        )


class CandidateEstimator:
    """Estimates the cost of each threshold as the number of probes plus expected candidates."""

    def __init__(self, layout: Layout, histograms: np.ndarray, distance: int):
        self._layout, self._distance = layout, distance
        counts = histograms.reshape(-1, 1 << _HISTOGRAM_BITS)
        self._total = max(1, counts[0].sum())
        # Fraction of codes at each exact distance from each value: [segment, distance, value].
        self._shares = np.zeros((len(counts), distance + 1, counts.shape[1]))
        self._shares[:, 0] = counts / self._total
        for bit in range(_HISTOGRAM_BITS):
            self._shares[:, 1:] += self._shares[
                :, :-1, np.arange(counts.shape[1]) ^ 1 << bit
            ]

    def costs(self, permuted: np.ndarray) -> np.ndarray:
        """Return the cost of each threshold from -1, indexed by `[group, threshold + 1, code]`."""
        layout, steps = self._layout, self._distance + 1
        pmfs = np.zeros((len(layout.groups), steps, len(permuted)))
        pmfs[:, 0] = 1
        for piece, table, values in zip(
            layout.pieces, self._shares, layout.piece_values(permuted)
        ):
            acc, piece_pmf = pmfs[piece[0]], table[:, values]
            pmfs[piece[0]] = [
                (acc[d::-1] * piece_pmf[: d + 1]).sum(axis=0) for d in range(steps)
            ]
        probes = [
            [math.comb(len(bits), d) for d in range(steps)] for bits in layout.groups
        ]
        total_costs = np.cumsum(
            pmfs * self._total + np.array(probes)[:, :, None], axis=1
        )
        return np.pad(total_costs, ((0, 0), (1, 0), (0, 0)))


def _as_uint64(codes: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return codes.to_numpy().view(np.uint64)


def _unpack_bits(codes: np.ndarray) -> np.ndarray:
    return np.unpackbits(codes.astype("<u8").view(np.uint8), bitorder="little").reshape(
        -1, BITS
    )


def _bit_pair_counts(codes: np.ndarray) -> np.ndarray:
    """Count co-occurrences of set bits. An extra bit, always set, gives the total code count."""
    bits = np.pad(_unpack_bits(codes), ((0, 0), (0, 1)), constant_values=1).astype(
        np.float64
    )
    return (bits.T @ bits).astype(np.int64).ravel()


def _sum_counters(codes: DataFrame, count_fn, size: int) -> np.ndarray:
    """Sum a fixed number of counters over all codes, pre-aggregating within each partition."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = sum(
            (count_fn(_as_uint64(b["code"])) for b in batches), np.zeros(size, np.int64)
        )
        yield pa.record_batch(
            [np.flatnonzero(sums), sums[sums != 0]], ["counter", "count"]
        )

    partial_sums = codes.select("code").mapInArrow(
        sum_partition, "counter long, count long"
    )
    totals = (
        partial_sums.groupBy("counter").agg(F.sum("count").alias("count")).toArrow()
    )
    sums = np.zeros(size, np.int64)
    sums[totals["counter"].to_numpy()] = totals["count"].to_numpy()
    return sums


@lru_cache(maxsize=64)
def _bit_flip_masks(bits: int, radius: int) -> np.ndarray:
    """Return all masks of width `bits` with at most `radius` bits set."""
    subsets = (
        c for count in range(radius + 1) for c in combinations(range(bits), count)
    )
    return np.array([sum(1 << bit for bit in subset) for subset in subsets], np.int64)


def _generate_probes(
    values: np.ndarray, radii: np.ndarray, bits: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of (row indices, probe values), flipping low bits within each row's radius."""
    for radius in np.unique(radii[radii >= 0]).tolist():
        masks = _bit_flip_masks(bits, radius)
        rows = np.flatnonzero(radii == radius)
        batch_size = max(1, _CANDIDATE_BATCH_SIZE // len(masks))
        for start in range(0, len(rows), batch_size):
            batch_rows = rows[start : start + batch_size]
            yield np.repeat(batch_rows, len(masks)), (
                values[batch_rows, None] ^ masks
            ).ravel()


def _cell_entries(
    ids: np.ndarray, permuted: np.ndarray, thresholds: np.ndarray, layout: Layout
) -> Iterator[pa.RecordBatch]:
    """Yield each code's index entries (radius -1) and probe entries (the remaining radius)."""

    def build_batch(group: int, rows: np.ndarray, cells: np.ndarray, radii: np.ndarray):
        columns = [np.full(len(rows), group, np.int32), cells, ids[rows]]
        columns += [permuted[rows].view(np.int64), radii.astype(np.int32)]
        return pa.record_batch(columns, ["group", "cell", "id", "code", "radius"])

    for group, bits in enumerate(layout.groups):
        inner_bits = layout.inner_bits(group)
        index_cells = layout.values(permuted, group) >> inner_bits
        yield build_batch(
            group, np.arange(len(ids)), index_cells, np.full(len(ids), -1)
        )
        for rows, cells in _generate_probes(
            index_cells, thresholds[group], len(bits) - inner_bits
        ):
            remaining_radii = thresholds[group][rows] - np.bitwise_count(
                cells ^ index_cells[rows]
            )
            yield build_batch(group, rows, cells, remaining_radii)


def _assign_tiles(entries: DataFrame, num_cells: int, tile_rows: int) -> DataFrame:
    """Hash each side of a cell into blocks, and replicate each across the other side's blocks."""
    is_probe = F.col("radius") >= 0
    block_counts = entries.groupBy("group", "cell").agg(
        F.ceil(F.count_if(~is_probe) / tile_rows).alias("index_blocks"),
        F.ceil(F.count_if(is_probe) / tile_rows).alias("probe_blocks"),
    )
    block_counts = block_counts.filter("index_blocks > 0 AND probe_blocks > 0")
    max_bytes = 4 * BYTES_PER_CELL * num_cells
    joined = join_lookup(
        entries, block_counts, ["group", "cell"], "inner", max_bytes=max_bytes
    )

    def if_probe(probe_value, index_value):
        return F.when(is_probe, probe_value).otherwise(index_value)

    salt = F.pmod(
        F.xxhash64("code"), if_probe(F.col("probe_blocks"), F.col("index_blocks"))
    )
    other_salts = F.sequence(
        F.lit(0), if_probe(F.col("index_blocks"), F.col("probe_blocks")) - 1
    )
    return joined.withColumn("other", F.explode(other_salts)).select(
        *entries.columns,
        if_probe(F.col("other"), salt).alias("index_block"),
        if_probe(salt, F.col("other")).alias("probe_block"),
    )


def _link_tile(tile: pa.Table, layout: Layout, distance: int) -> pa.Table:
    """Probe a tile's index, verify candidates, and link ids to their component's minimum id."""
    group = tile["group"][0].as_py()
    codes = _as_uint64(tile["code"])
    radii = tile["radius"].to_numpy()
    inner_bits = layout.inner_bits(group)
    values = layout.values(codes, group) & (1 << inner_bits) - 1
    ids, nodes = np.unique(tile["id"].to_numpy(), return_inverse=True)
    index = np.flatnonzero(radii < 0)
    index = index[np.argsort(values[index])]
    keys, starts, sizes = np.unique(
        values[index], return_index=True, return_counts=True
    )
    roots = np.arange(len(ids))
    for probes, probe_keys in (
        _generate_probes(values, radii, inner_bits) if len(keys) else ()
    ):
        bucket = np.minimum(np.searchsorted(keys, probe_keys), len(keys) - 1)
        found = keys[bucket] == probe_keys
        probes, bucket = probes[found], bucket[found]
        for batch in arrays.bounded_slices(sizes[bucket], _CANDIDATE_BATCH_SIZE):
            left = np.repeat(probes[batch], sizes[bucket[batch]])
            right = index[
                arrays.concat_ranges(starts[bucket[batch]], sizes[bucket[batch]])
            ]
            is_match = np.bitwise_count(codes[left] ^ codes[right]) <= distance
            roots = union_components(
                roots, nodes[left[is_match]], nodes[right[is_match]]
            )
    is_child = roots != np.arange(len(ids))
    return pa.table({"one": ids[is_child], "other": ids[roots[is_child]]})


def union_components(roots: np.ndarray, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Merge edges into a union-find forest where each node points to its component's minimum."""
    while True:
        src, dst = roots[src], roots[dst]
        needs_merge = src != dst
        if not needs_merge.any():
            return roots
        src, dst = src[needs_merge], dst[needs_merge]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
