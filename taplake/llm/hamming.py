"""Hamming distance self-join of 64-bit fingerprints using the generalised pigeonhole principle (Qin et al., 2018).

Split the bits into m partitions and assign each a threshold of at least -1, such that the thresholds sum to
``max_distance - m + 1``. Two fingerprints within ``max_distance`` are then within the threshold on at least one
partition. Any such allocation is valid, so each fingerprint uses the one with the fewest estimated candidates: it
skips partitions where its bit values are common and uses a larger radius where they are rare.

Each partition's index is bucketed into *cells* by a subset of its bits. A probe is shuffled once to each cell within
its threshold, and flips of the remaining bits are enumerated inside the task.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cache, partial
from itertools import combinations
from math import ceil, comb, log2

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taplake.llm.batches import (
    Batches,
    chunk_by_size,
    map_batches,
    map_tiles,
    concat_ranges,
)
from taplake.operators.skew import lookup_join

BITS = 64
HISTOGRAM_BITS = 16
# One key lookup costs about as much as verifying this many candidates.
PROBE_COST = 8
MAX_VALUES_PER_BATCH = 1 << 19

_INDEXED = -1


def find_spanning_edges(
    fingerprints: DataFrame,
    max_distance: int,
    partitions: int | None = None,
    tile_rows: int = 32_000,
) -> DataFrame:
    """Return edges (``a``, ``b``) spanning the connected components of fingerprint pairs within ``max_distance`` bits.

    ``fingerprints`` must be materialized and have distinct, non-null ``fingerprint`` values. Every matching pair is
    found and verified, but each task emits only a spanning forest, so a dense cluster yields one edge per member
    rather than per pair. Cells with more than ``tile_rows`` entries or probes are split into tiles across tasks.
    ``partitions`` defaults to the lowest-cost count for the input size. Neither setting affects the components.
    """
    if not 0 <= max_distance < BITS:
        raise ValueError(f"max_distance must be from 0 to {BITS - 1}")
    fingerprints = fingerprints.select("fingerprint")
    layout = fingerprints.sparkSession.sparkContext.broadcast(
        fit_partitions(
            fingerprints, max_distance, partitions, cell_rows=max(1, tile_rows // 4)
        )
    )

    def route(batches: Batches) -> Batches:
        for batch in batches:
            yield from _route_fingerprints(
                layout.value, max_distance, _unsigned_fingerprints(batch)
            )

    def search(tile: pa.Table) -> pa.Table:
        return _search_tile(
            layout.value[tile["partition"][0].as_py()], max_distance, tile
        )

    routed = map_batches(
        fingerprints,
        route,
        "partition int, cell bigint, radius int, fingerprint bigint",
    )
    tile_keys = ["partition", "cell", "entry_tile", "probe_tile"]
    return map_tiles(
        _assign_tiles(routed, tile_rows), tile_keys, search, "a bigint, b bigint"
    )


@dataclass(frozen=True)
class BitPartition:
    """A set of bit positions and the distribution of their values across a table of ``size`` fingerprints.

    Histograms cover chunks of at most ``HISTOGRAM_BITS`` bits. ``shares[chunk][value, d]`` is the fraction of
    fingerprints that differ from ``value`` in exactly d bits of that chunk.
    """

    bits: np.ndarray
    cell_width: int
    size: int
    shares: list[np.ndarray]

    def costs(self, values: np.ndarray) -> np.ndarray:
        """Estimate each fingerprint's search cost at thresholds -1, 0, 1, ..., assuming independent chunks."""
        num_distances = self.shares[0].shape[1]
        distance_pmf = np.eye(1, num_distances)
        for chunk, fractions in zip(_chunk_bits(self.bits), self.shares):
            chunk_pmf = fractions[_extract_bits(values, chunk)]
            convolved = [
                (distance_pmf[:, : d + 1] * chunk_pmf[:, d::-1]).sum(axis=1)
                for d in range(num_distances)
            ]
            distance_pmf = np.column_stack(convolved)
        probe_counts = np.array(
            [float(comb(len(self.bits), d)) for d in range(num_distances)]
        )
        return np.pad(
            np.cumsum(self.size * distance_pmf + PROBE_COST * probe_counts, axis=1),
            ((0, 0), (1, 0)),
        )


def fit_partitions(
    fingerprints: DataFrame,
    max_distance: int,
    num_partitions: int | None,
    cell_rows: int,
) -> list[BitPartition]:
    """Fit bit partitions using two fixed-size aggregates over all rows: bit moments and histograms."""
    moments = _sum_count_vectors(fingerprints, _bit_moments, (BITS + 1) ** 2).reshape(
        BITS + 1, -1
    )
    num_rows = int(moments[BITS, BITS])
    means = moments[BITS, :BITS] / max(num_rows, 1)
    covariance = moments[:BITS, :BITS] / max(num_rows, 1) - np.outer(means, means)
    stddevs = np.sqrt(np.maximum(covariance.diagonal(), 1e-12))
    groups = group_bits(
        covariance / np.outer(stddevs, stddevs),
        num_partitions or optimal_partition_count(num_rows, max_distance),
    )

    chunks = [chunk for bits in groups for chunk in _chunk_bits(bits)]
    ends = np.cumsum([1 << len(chunk) for chunk in chunks])
    histograms = iter(
        np.split(
            _sum_count_vectors(fingerprints, partial(_histograms, chunks), ends[-1])
            / max(num_rows, 1),
            ends,
        )
    )
    cell_width = ceil(log2(max(1, num_rows / cell_rows)))
    group_fractions = [
        [
            _distance_histograms(next(histograms), max_distance)
            for _ in _chunk_bits(bits)
        ]
        for bits in groups
    ]
    return [
        BitPartition(bits, min(cell_width, len(bits)), num_rows, fractions)
        for bits, fractions in zip(groups, group_fractions)
    ]


def optimal_partition_count(num_rows: int, max_distance: int) -> int:
    """Return the lowest-cost partition count for ``num_rows`` uniformly distributed fingerprints.

    Larger inputs get fewer, wider partitions.
    """

    def estimate_cost(num_partitions: int) -> float:
        budgets = _split_evenly(max_distance + 1, num_partitions)
        return sum(
            sum(comb(width, d) for d in range(budget))
            * (PROBE_COST + num_rows / 2**width)
            for width, budget in zip(_split_evenly(BITS, num_partitions), budgets)
        )

    return min(range(1, max_distance + 2), key=estimate_cost)


def group_bits(correlation: np.ndarray, num_groups: int) -> list[np.ndarray]:
    """Split bit positions into evenly sized groups, greedily adding the bit most correlated with each group.

    This concentrates data skew in a few partitions, which threshold allocation can then avoid.
    """
    abs_correlation = np.abs(correlation) * (1 - np.eye(BITS))
    unassigned, groups = list(range(BITS)), []
    for width in _split_evenly(BITS, num_groups):
        group = [
            unassigned.pop(
                abs_correlation[np.ix_(unassigned, unassigned)].max(axis=1).argmax()
            )
        ]
        while len(group) < width:
            group.append(
                unassigned.pop(
                    abs_correlation[np.ix_(unassigned, group)].sum(axis=1).argmax()
                )
            )
        groups.append(np.array(group[::-1]))
    return groups


def allocate_thresholds(costs: list[np.ndarray]) -> np.ndarray:
    """Return the thresholds per fingerprint and partition that minimize the sum of ``BitPartition.costs``.

    Uses dynamic programming: threshold t consumes t + 1 units of a total budget of ``max_distance + 1``, and
    ``min_costs[:, s]`` is the minimum cost of allocating s units to the partitions processed so far.
    """
    rows = np.arange(len(costs[0]))
    num_states = costs[0].shape[1]
    min_costs, choices = costs[0], []
    for cost in costs[1:]:
        options = [
            min_costs[:, budget::-1] + cost[:, : budget + 1]
            for budget in range(num_states)
        ]
        choices.append(np.column_stack([option.argmin(axis=1) for option in options]))
        min_costs = np.column_stack([option.min(axis=1) for option in options])
    remaining = np.full(len(rows), num_states - 1)
    allocations = []
    for choice in reversed(choices):
        allocations.append(choice[rows, remaining])
        remaining = remaining - allocations[-1]
    return np.column_stack([remaining, *reversed(allocations)]) - 1


def _route_fingerprints(
    partitions: list[BitPartition], max_distance: int, values: np.ndarray
) -> Batches:
    """Emit index entries for each fingerprint's own cells, and probes with the remaining radius for cells in range."""

    def build_batch(
        partition_id: int,
        cells: np.ndarray,
        radii: np.ndarray | int,
        fingerprints: np.ndarray,
    ) -> pa.RecordBatch:
        cells, radii, fingerprints = (
            array.ravel() for array in np.broadcast_arrays(cells, radii, fingerprints)
        )
        return pa.record_batch(
            {
                "partition": np.full(len(cells), partition_id, np.int32),
                "cell": cells.view(np.int64),
                "radius": radii.astype(np.int32),
                "fingerprint": fingerprints.view(np.int64),
            }
        )

    thresholds = allocate_thresholds(
        [partition.costs(values) for partition in partitions]
    )
    for partition_id, partition in enumerate(partitions):
        cells = _extract_bits(values, partition.bits[: partition.cell_width])
        yield build_batch(partition_id, cells, _INDEXED, values)
        for threshold, rows, masks in _batch_by_radius(
            thresholds[:, partition_id], max_distance, partition.cell_width
        ):
            yield build_batch(
                partition_id,
                cells[rows, None] ^ masks,
                threshold - np.bitwise_count(masks),
                values[rows, None],
            )


def _assign_tiles(routed: DataFrame, tile_rows: int) -> DataFrame:
    """Salt each cell's entries and probes into buckets, replicating rows to cover every entry-probe bucket pair."""
    is_entry = F.col("radius") == _INDEXED
    tile_counts = routed.groupBy("partition", "cell").agg(
        F.ceil(F.count_if(is_entry) / tile_rows).alias("entry_tiles"),
        F.ceil(F.count_if(~is_entry) / tile_rows).alias("probe_tiles"),
    )
    tiled = lookup_join(
        routed,
        tile_counts.filter("entry_tiles > 0 and probe_tiles > 0"),
        ["partition", "cell"],
    )
    for side, is_on_side in (("entry", is_entry), ("probe", ~is_entry)):
        num_tiles = F.col(f"{side}_tiles")
        hashed_tile = F.array(F.pmod(F.xxhash64("fingerprint"), num_tiles))
        all_tiles = F.sequence(F.lit(0), num_tiles - 1)
        tiled = tiled.withColumn(
            f"{side}_tile",
            F.explode(F.when(is_on_side, hashed_tile).otherwise(all_tiles)),
        )
    return tiled.drop("entry_tiles", "probe_tiles")


def _search_tile(
    partition: BitPartition, max_distance: int, tile: pa.Table
) -> pa.Table:
    values = _unsigned_fingerprints(tile)
    radii = tile["radius"].to_numpy()
    nodes, node_ids = np.unique(values, return_inverse=True)
    roots = np.arange(len(nodes))
    key_bits = partition.bits[partition.cell_width :]
    keys = _extract_bits(values, key_bits)
    entries = np.flatnonzero(radii == _INDEXED)
    entries = entries[np.argsort(keys[entries])]
    entry_keys = keys[entries]
    for _, probes, masks in _batch_by_radius(radii, max_distance, len(key_bits)):
        probe_keys = (keys[probes, None] ^ masks).ravel()
        probe_rows = np.repeat(probes, len(masks))
        starts = np.searchsorted(entry_keys, probe_keys)
        counts = np.searchsorted(entry_keys, probe_keys, "right") - starts
        for chunk in chunk_by_size(counts, MAX_VALUES_PER_BATCH):
            left = np.repeat(probe_rows[chunk], counts[chunk])
            right = entries[concat_ranges(starts[chunk], counts[chunk])]
            is_match = np.bitwise_count(values[left] ^ values[right]) <= max_distance
            roots = _union_sets(
                roots, node_ids[left[is_match]], node_ids[right[is_match]]
            )
    has_parent = roots != np.arange(len(nodes))
    return pa.table(
        {
            "a": nodes[has_parent].view(np.int64),
            "b": nodes[roots[has_parent]].view(np.int64),
        }
    )


def _batch_by_radius(
    radii: np.ndarray, max_distance: int, width: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (radius, row indices, masks) in bounded batches. The masks flip up to ``radius`` of ``width`` bits."""
    for radius in range(max_distance + 1):
        if len(rows := np.flatnonzero(radii == radius)):
            masks = _flip_masks(width, radius)
            for batch in np.array_split(
                rows,
                min(len(rows), ceil(len(rows) * len(masks) / MAX_VALUES_PER_BATCH)),
            ):
                yield radius, batch, masks


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge the sets of each node pair using union-find. ``roots`` maps each node to the smallest node in its set."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots


def _sum_count_vectors(
    fingerprints: DataFrame,
    count_fn: Callable[[np.ndarray], np.ndarray],
    num_slots: int,
) -> np.ndarray:
    """Apply ``count_fn`` to each batch and sum the resulting vectors of ``num_slots`` counts."""

    def sum_partition(batches: Batches) -> Batches:
        sums = sum(
            (count_fn(_unsigned_fingerprints(batch)) for batch in batches),
            np.zeros(num_slots, np.int64),
        )
        yield pa.record_batch({"slot": np.flatnonzero(sums), "count": sums[sums != 0]})

    sums = (
        map_batches(fingerprints, sum_partition, "slot bigint, count bigint")
        .groupBy("slot")
        .sum("count")
        .toArrow()
    )
    return np.bincount(sums[0].to_numpy(), sums[1].to_numpy(), num_slots)


def _bit_moments(values: np.ndarray) -> np.ndarray:
    """Return the flattened co-occurrence matrix of set bits, with an extra final bit that is always set."""
    bits = (values[:, None] >> np.arange(BITS, dtype=np.uint64)) & np.uint64(1)
    bits = np.column_stack([bits, np.ones(len(values))])
    return (bits.T @ bits).astype(np.int64).ravel()


def _histograms(runs: list[np.ndarray], values: np.ndarray) -> np.ndarray:
    return np.concatenate(
        [
            np.bincount(
                _extract_bits(values, bits).view(np.int64), minlength=1 << len(bits)
            )
            for bits in runs
        ]
    )


def _distance_histograms(histogram: np.ndarray, max_distance: int) -> np.ndarray:
    """Return the total histogram weight at each Hamming distance from each value."""
    values = np.arange(len(histogram))
    weights = np.outer(histogram, np.eye(1, max_distance + 1)).astype(np.float32)
    for bit in range(len(histogram).bit_length() - 1):
        weights[:, 1:] += weights[values ^ (1 << bit), :-1]
    return weights


@cache
def _flip_masks(width: int, radius: int) -> np.ndarray:
    bit_subsets = (
        bits
        for num_flips in range(radius + 1)
        for bits in combinations(range(width), num_flips)
    )
    return np.array([sum(1 << bit for bit in bits) for bits in bit_subsets], np.uint64)


def _extract_bits(values: np.ndarray, bits: np.ndarray) -> np.ndarray:
    """Extract the given bits from each value and pack them into a contiguous key."""
    keys = np.zeros(len(values), np.uint64)
    for position, bit in enumerate(bits.tolist()):
        keys |= (values >> bit & 1) << position
    return keys


def _chunk_bits(bits: np.ndarray) -> list[np.ndarray]:
    return np.array_split(bits, ceil(len(bits) / HISTOGRAM_BITS))


def _split_evenly(total: int, num_parts: int) -> list[int]:
    return [total // num_parts + (i < total % num_parts) for i in range(num_parts)]


def _unsigned_fingerprints(batch: pa.RecordBatch | pa.Table) -> np.ndarray:
    return batch["fingerprint"].to_numpy().view(np.uint64)
