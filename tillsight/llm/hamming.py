"""Hamming distance search over 64-bit codes, using the general pigeonhole principle (Qin et al., ICDE 2018).

Split the bits into ``m`` partitions and give each a threshold of at least -1. If the thresholds sum to
``distance - m + 1``, a code within ``distance`` is within the threshold in at least one partition. Any such
allocation finds every match, so each code uses the one with the fewest estimated candidates.

Each partition's index is sharded by its leading bits. A code is sent only to the shards within its threshold, where
the remaining threshold is the search radius for probing the other bits. Candidates are never shuffled.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.llm.batches import batch_ranges_by_size, distributed_sum, ragged_indices
from tillsight.operators.joins import lookup
from tillsight.sources.workspace import materialize

BITS = 64
TILE_CODES = 4096
# Candidate counts are estimated from exact histograms over cells of this many bits, assuming independent cells.
_CELL_BITS = 11
# One probe costs about as much as verifying this many candidates.
_PROBE_COST = 20
_BATCH_VALUES = 2**19


@dataclass(frozen=True)
class ProbePlan:
    """The bit ``partitions`` and, for each of their cells, the fraction of ``codes`` by distance and cell value."""

    distance: int
    codes: int
    partitions: Sequence[np.ndarray]
    shares: Sequence[Sequence[np.ndarray]]

    def costs(self, bits: np.ndarray) -> np.ndarray:
        """Estimate the search cost for each partition, threshold (-1 to ``distance``) and code."""
        num_distances = self.distance + 1
        costs = np.zeros((len(self.partitions), num_distances + 1, len(bits)))
        for partition_idx, (partition, tables) in enumerate(
            zip(self.partitions, self.shares)
        ):
            distance_pmf = np.eye(num_distances, 1)
            for cell, table in zip(_split_into_cells(partition), tables):
                cell_pmf = table[:, _pack_selected_bits(bits, cell)]
                distance_pmf = np.array(
                    [
                        (distance_pmf[: dist + 1] * cell_pmf[dist::-1]).sum(axis=0)
                        for dist in range(num_distances)
                    ]
                )
            probe_counts = np.array(
                [[math.comb(len(partition), dist)] for dist in range(num_distances)]
            )
            costs[partition_idx, 1:] = np.cumsum(
                self.codes * distance_pmf + _PROBE_COST * probe_counts, axis=0
            )
        return costs


def find_spanning_edges(
    codes: DataFrame, distance: int, partitions: int = 3, tile_codes: int = TILE_CODES
) -> DataFrame:
    """Return edges spanning each component of the graph that links distinct ``code`` values within ``distance`` bits.

    Large shards are split into tiles of about ``tile_codes`` codes per side, and each tile returns a spanning forest
    instead of all its edges. The number of bit ``partitions`` only affects performance: use three for up to about
    half a billion codes, and two above that.
    """
    if not 2 <= partitions <= BITS or not 0 <= distance < BITS:
        raise ValueError(
            f"there must be 2 to {BITS} partitions, and the distance must be from 0 to {BITS - 1}"
        )
    codes = codes.select("code")
    plan = plan_probes(codes, distance, partitions)
    shard_bits = min((plan.codes // tile_codes).bit_length(), BITS // partitions)
    repartitioned = codes.repartition(
        int(codes.sparkSession.conf.get("spark.sql.shuffle.partitions")), "code"
    )
    entries = materialize(
        repartitioned.mapInArrow(
            partial(_build_shard_entries, plan, shard_bits),
            "shard long, code long, radius long",
        )
    )
    return _build_tiles(entries, tile_codes).mapInArrow(
        partial(_build_spanning_forests, plan, shard_bits), "code long, linked long"
    )


def plan_probes(codes: DataFrame, distance: int, partitions: int) -> ProbePlan:
    """Build a probe plan in two passes over the codes: one for bit correlations and one for cell histograms."""

    def compute_moments(arrays: Iterator[pa.Array]) -> Iterator[np.ndarray]:
        for array in arrays:
            bits = np.column_stack([bit_matrix(array.to_numpy()), np.ones(len(array))])
            yield (bits.T @ bits).ravel()

    sums = distributed_sum(codes, compute_moments, (BITS + 1) ** 2).reshape(
        BITS + 1, BITS + 1
    )
    num_codes = max(sums[BITS, BITS], 1)
    means = sums[BITS, :BITS] / num_codes
    bit_partitions = group_correlated_bits(
        sums[:BITS, :BITS] / num_codes - np.outer(means, means), partitions
    )
    cells = [
        cell for partition in bit_partitions for cell in _split_into_cells(partition)
    ]

    def compute_histograms(arrays: Iterator[pa.Array]) -> Iterator[np.ndarray]:
        for array in arrays:
            bits = bit_matrix(array.to_numpy())
            yield np.concatenate(
                [
                    np.bincount(
                        _pack_selected_bits(bits, cell), minlength=2**_CELL_BITS
                    )
                    for cell in cells
                ]
            )

    histograms = iter(
        distributed_sum(codes, compute_histograms, len(cells) << _CELL_BITS).reshape(
            len(cells), -1
        )
        / num_codes
    )
    tables = [
        [
            _shares_by_distance(next(histograms), distance)
            for _ in _split_into_cells(partition)
        ]
        for partition in bit_partitions
    ]
    return ProbePlan(distance, int(num_codes), bit_partitions, tables)


def group_correlated_bits(covariance: np.ndarray, partitions: int) -> list[np.ndarray]:
    """Group the bits into evenly sized partitions, greedily adding the bit most correlated with the current group.

    This concentrates skew in a few partitions, which codes with frequent values in them can then skip. Within each
    partition, the least correlated bits come first.
    """
    stddevs = np.sqrt(np.maximum(covariance.diagonal(), 1e-12))
    correlation = np.abs(covariance) / np.outer(stddevs, stddevs) * (1 - np.eye(BITS))
    unassigned, groups = list(range(BITS)), []
    for size in map(len, np.array_split(unassigned, partitions)):
        group = [
            unassigned.pop(
                correlation[np.ix_(unassigned, unassigned)].sum(axis=1).argmax()
            )
        ]
        while len(group) < size:
            group.append(
                unassigned.pop(
                    correlation[np.ix_(unassigned, group)].sum(axis=1).argmax()
                )
            )
        groups.append(np.array(group[::-1]))
    return groups


def optimise_thresholds(costs: np.ndarray) -> np.ndarray:
    """Return the minimum-cost threshold allocation, by partition and code, using dynamic programming.

    A threshold of ``t`` uses ``t + 1`` units of a budget of ``distance + 1``, which must be fully allocated.
    """
    _, num_thresholds, num_codes = costs.shape
    min_costs, choices = costs[0], []
    for partition_costs in costs[1:]:
        totals = [
            partition_costs[: budget + 1] + min_costs[budget::-1]
            for budget in range(num_thresholds)
        ]
        choices.append(np.array([total.argmin(axis=0) for total in totals]))
        min_costs = np.array([total.min(axis=0) for total in totals])
    remaining = np.full(num_codes, num_thresholds - 1)
    allocations = []
    for choice in reversed(choices):
        allocations.append(choice[remaining, np.arange(num_codes)])
        remaining = remaining - allocations[-1]
    return np.array([remaining, *reversed(allocations)]) - 1


def bit_matrix(codes: np.ndarray) -> np.ndarray:
    """Unpack each code into a row of 64 bits, least significant first."""
    return np.unpackbits(codes.view(np.uint8), bitorder="little").reshape(-1, BITS)


def _split_into_cells(partition: np.ndarray) -> list[np.ndarray]:
    return np.array_split(partition, math.ceil(len(partition) / _CELL_BITS))


def _pack_selected_bits(bits: np.ndarray, positions: np.ndarray) -> np.ndarray:
    return bits[:, positions] @ (1 << np.arange(len(positions)))


def _shares_by_distance(histogram: np.ndarray, distance: int) -> np.ndarray:
    shares = np.eye(distance + 1, 1) * histogram
    for bit in range(_CELL_BITS):
        shares[1:] += shares[:-1, np.arange(len(histogram)) ^ (1 << bit)]
    return shares


def _flip_masks(width: int, num_flips: int) -> np.ndarray:
    """Return all ``width``-bit masks with exactly ``num_flips`` bits set."""
    return np.array(
        [
            sum(1 << bit for bit in positions)
            for positions in combinations(range(width), num_flips)
        ],
        np.int64,
    )


def _iter_neighbours(
    values: np.ndarray, radii: np.ndarray, width: int
) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """Yield the neighbours within each value's radius as bounded batches of (value indices, neighbours, distance)."""
    for dist in range(min(radii.max(initial=-1), width) + 1):
        masks = _flip_masks(width, dist)
        active_idx = np.flatnonzero(radii >= dist)
        for indices in np.array_split(
            active_idx, math.ceil(len(active_idx) * len(masks) / _BATCH_VALUES)
        ):
            yield indices.repeat(len(masks)), (
                values[indices, None] ^ masks
            ).ravel(), dist


def _build_shard_entries(
    plan: ProbePlan, shard_bits: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit each code as a member (radius -1) of one shard per partition, and as probes with their remaining radius."""
    for batch in batches:
        codes = batch["code"].to_numpy()
        bits = bit_matrix(codes)
        for partition_idx, (partition, thresholds) in enumerate(
            zip(plan.partitions, optimise_thresholds(plan.costs(bits)))
        ):
            member_shards = (
                _pack_selected_bits(bits, partition[:shard_bits]) | partition_idx << 32
            )
            yield pa.record_batch(
                {
                    "shard": member_shards,
                    "code": codes,
                    "radius": np.full(len(codes), -1),
                }
            )
            for code_idx, probe_shards, dist in _iter_neighbours(
                member_shards, thresholds, shard_bits
            ):
                yield pa.record_batch(
                    {
                        "shard": probe_shards,
                        "code": codes[code_idx],
                        "radius": thresholds[code_idx] - dist,
                    }
                )


def _build_tiles(entries: DataFrame, tile_codes: int) -> DataFrame:
    """Split each ``shard`` into tiles of ``probes`` and ``members`` that together cover every probe-member pair."""
    is_probe = F.col("radius") >= 0
    grid_sizes = entries.groupBy("shard").agg(
        F.ceil(F.count_if(is_probe) / tile_codes).alias("rows"),
        F.ceil(F.count_if(~is_probe) / tile_codes).alias("columns"),
    )
    joined = lookup(
        entries,
        materialize(grid_sizes.filter("rows > 0 AND columns > 0")),
        "shard",
        spread_by="code",
        how="inner",
    )

    def bucket_and_replicate(
        df: DataFrame, axis: str, other_axis: str, output_col: str
    ) -> DataFrame:
        bucket = F.pmod(F.xxhash64("code"), F.col(f"{axis}s")).alias(axis)
        bucketed = df.groupBy("shard", bucket, f"{other_axis}s").agg(
            F.collect_list(F.struct("code", "radius")).alias(output_col)
        )
        return bucketed.select(
            "shard",
            axis,
            output_col,
            F.explode(F.sequence(F.lit(0), F.col(f"{other_axis}s") - 1)).alias(
                other_axis
            ),
        )

    probes = bucket_and_replicate(joined.filter(is_probe), "row", "column", "probes")
    members = bucket_and_replicate(joined.filter(~is_probe), "column", "row", "members")
    return probes.join(members.hint("merge"), ["shard", "row", "column"]).select(
        "shard", "probes", "members"
    )


def _build_spanning_forests(
    plan: ProbePlan, shard_bits: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Probe each tile's sorted members, verify the candidates, and link each code to the smallest in its component."""
    for shard, probe_list, member_list in (
        tile for batch in batches for tile in zip(*batch.columns)
    ):
        probes, radii, members, _ = map(
            np.asarray, (*probe_list.values.flatten(), *member_list.values.flatten())
        )
        remaining_bits = plan.partitions[shard.as_py() >> 32][shard_bits:]
        codes, nodes = np.unique(np.concatenate([probes, members]), return_inverse=True)
        values = _pack_selected_bits(bit_matrix(codes), remaining_bits)
        roots = np.arange(len(codes))
        probe_nodes, member_nodes = np.split(nodes, [len(probes)])
        member_nodes = member_nodes[np.argsort(values[member_nodes])]
        for probe_idx, keys, _ in _iter_neighbours(
            values[probe_nodes], radii, len(remaining_bits)
        ):
            match_starts = np.searchsorted(values[member_nodes], keys)
            match_counts = (
                np.searchsorted(values[member_nodes], keys, side="right") - match_starts
            )
            for start, stop in batch_ranges_by_size(match_counts, _BATCH_VALUES):
                key_idx, offsets = ragged_indices(match_counts[start:stop])
                src = probe_nodes[probe_idx[start + key_idx]]
                dst = member_nodes[match_starts[start + key_idx] + offsets]
                is_match = (
                    np.bitwise_count((codes[src] ^ codes[dst]).view(np.uint64))
                    <= plan.distance
                )
                roots = _union_components(roots, src[is_match], dst[is_match])
        is_non_root = roots != np.arange(len(codes))
        yield pa.record_batch(
            {"code": codes[is_non_root], "linked": codes[roots[is_non_root]]}
        )


def _union_components(
    roots: np.ndarray, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Add edges to an in-memory union-find and return each node's root, the smallest node in its component."""
    while (roots_differ := roots[src] != roots[dst]).any():
        src = roots[src[roots_differ]]
        dst = roots[dst[roots_differ]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots
