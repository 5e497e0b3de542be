"""Exact top-k maximum inner product search (MIPS) between two tables of ``factors``, without a cross join.

Candidates are partitioned into sectors by direction and norm, and small sectors are packed into blocks. A bounded
set of the largest-norm candidates in each direction gives every query a lower bound on its top-k scores. A query then
probes only the blocks with a sector whose upper bound reaches that lower bound. It is shuffled once per slab (a group
of consecutive blocks), with a bitmask of the blocks to probe. Each task holds one bounded-size tile of candidates in
memory and multiplies the streamed queries by their probed blocks, pruning candidates whose norm is too small to reach
the top k (Teflioudi, Gemulla and Mykytiuk, "LEMP", SIGMOD 2015). Pruning never drops a top-k match.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.concurrency import run_concurrently
from tillsight.functions.arrays import matrix_to_list_array, iter_run_slices
from tillsight.operators.cones import SHELLS, Cones
from tillsight.operators.ranking import select_top_n
from tillsight.operators.sampling import sample_exactly
from tillsight.reporting import log
from tillsight.sources.literals import create_literal_df
from tillsight.sources.workspace import materialize

TILE_ROWS = 262_144
MAX_COUNT = 100
_AXIS_SAMPLE_SIZE = 8_192
_BLOCKS_PER_TILE = 64
# A slab's block bitmask must fit in a long. A slab is smaller than a tile because its last sector may overflow it.
_BLOCKS_PER_SLAB = 60
_QUERIES_PER_TASK = 32_768
_TILES_PER_CORE = 2
_MIN_PAIRS_PER_TASK = 2**30
_MIN_BLOCK_ROWS = 1_024
_MIN_SHARD_ROWS = 1_000
_MAX_TASKS = 50_000
_QUERIES_PER_BATCH = 256
_MIN_STRIPES = 64
_STRIPE_DEPTH = 32
_FLOAT32_TOLERANCE = 4 * float(np.finfo(np.float32).eps)
_NO_MATCHES = (np.empty(0, int), np.empty(0, int), np.empty(0))
_MATCHES_SCHEMA = "query string, candidate string, score double"
_GRID_SCHEMA = "slab int, first_tile long, height long, width long"


def top_inner_products(
    queries: DataFrame,
    query_key: str,
    candidates: DataFrame,
    candidate_key: str,
    count: int,
    decimals: int,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return each query's top ``count`` candidates as ``query_key``, ``rank``, ``candidate_key`` and ``score``.

    Both tables must have a unique string key. Scores are rounded to ``decimals`` places, and ties are broken by
    ascending candidate key. Logs the number of pairs left to score after pruning and the number of rows shuffled.
    """
    if not 0 < count <= MAX_COUNT:
        raise ValueError(
            f"the number of matches must be from 1 to {MAX_COUNT}, not {count}"
        )
    factors = F.col("factors").cast("array<float>").alias("factors")
    candidate_factors = candidates.select(
        F.col(candidate_key).alias("candidate"), factors
    )
    # Duplicate vectors tie for every query, so only the first ``count`` of them can appear in the results.
    eligible_candidates = materialize(
        select_top_n(candidate_factors, ["candidate"], count, ["factors"]).drop("rank")
    )
    if num_candidates := eligible_candidates.count():
        sample = sample_exactly(
            eligible_candidates, "candidate", _AXIS_SAMPLE_SIZE
        ).toArrow()
        cones = Cones.fit(_to_factor_matrix(sample), math.isqrt(num_candidates))
        assigned_candidates = materialize(
            _assign_candidates(eligible_candidates, cones)
        )
        query_factors = queries.select(F.col(query_key).alias("query"), factors)
        sectors = _Sectors.of(
            assigned_candidates, cones, count, tile_rows // _BLOCKS_PER_TILE
        )
        probes = materialize(
            _build_query_probes(query_factors, sectors, count, decimals)
        )
        matches = _find_matches(
            probes, assigned_candidates, sectors, count, decimals, tile_rows
        )
    else:
        matches = create_literal_df(queries.sparkSession, [], _MATCHES_SCHEMA)
    ranked = select_top_n(matches, [F.desc("score"), "candidate"], count, ["query"])
    return ranked.toDF(query_key, "rank", candidate_key, "score")


def _assign_candidates(candidates: DataFrame, cones: Cones) -> DataFrame:
    def assign_sectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _split_batches(batches):
            assignments = dict(
                zip(
                    ["sector", "length", "angle"], cones.place(_to_factor_matrix(batch))
                )
            )
            yield pa.record_batch(
                {
                    "candidate": batch["candidate"],
                    "factors": batch["factors"],
                    **assignments,
                }
            )

    schema = "candidate string, factors array<float>, sector int, length double, angle double"
    return candidates.mapInArrow(assign_sectors, schema)


@dataclass(frozen=True)
class _Sectors:
    """A small in-memory index of each non-empty sector's maximum norm and angle, size, slab and block bit.

    ``champions`` holds the largest-norm vectors of each cone, which are used to compute score lower bounds.
    """

    cones: Cones
    numbers: np.ndarray
    longest: np.ndarray
    widest: np.ndarray
    sizes: np.ndarray
    slabs: np.ndarray
    bits: np.ndarray
    champions: np.ndarray

    @classmethod
    def of(
        cls, candidates: DataFrame, cones: Cones, count: int, block_rows: int
    ) -> "_Sectors":
        """Pack sectors into blocks in shell order, and blocks into slabs large enough to amortize query shuffling."""
        by_cone = candidates.withColumn("cone", F.floor(F.col("sector") / SHELLS))
        sector_stats, top_by_norm = run_concurrently(
            candidates.sparkSession,
            candidates.groupBy("sector")
            .agg(F.max("length"), F.max("angle"), F.count("*"))
            .toArrow,
            select_top_n(
                by_cone, [F.desc("length"), "candidate"], count, ["cone"]
            ).toArrow,
        )
        shell_order = np.lexsort(np.divmod(sector_stats["sector"].to_numpy(), SHELLS))
        sector_ids, max_norms, max_angles, sizes = (
            column.to_numpy()[shell_order] for column in sector_stats.columns
        )
        block_rows = max(
            min(block_rows, max(sizes.sum() // _BLOCKS_PER_SLAB + 1, _MIN_BLOCK_ROWS)),
            1,
        )
        slabs, blocks = np.divmod(
            (np.cumsum(sizes) - sizes) // block_rows, _BLOCKS_PER_SLAB
        )
        slabs = np.unique(slabs, return_inverse=True)[1]
        return cls(
            cones,
            sector_ids,
            max_norms,
            max_angles,
            sizes,
            slabs,
            1 << blocks,
            _to_factor_matrix(top_by_norm),
        )


def _build_query_probes(
    queries: DataFrame, sectors: _Sectors, count: int, decimals: int
) -> DataFrame:
    """Return one row per query, where ``wanted`` holds a per-slab bitmask of the blocks that may contain a match."""

    def build_probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slab_starts = np.flatnonzero(np.diff(sectors.slabs, prepend=-1))
        for batch in _split_batches(batches):
            vectors = _to_factor_matrix(batch).astype(np.float64)
            lower_bounds = np.full(len(batch), -np.inf)
            if len(sectors.champions) >= count:
                lower_bounds = np.partition(vectors @ sectors.champions.T, -count)[
                    :, -count
                ]
            upper_bounds = sectors.cones.ceilings(
                vectors, sectors.numbers, sectors.longest, sectors.widest
            )
            should_probe = (
                upper_bounds * (1 + _FLOAT32_TOLERANCE)
                >= lower_bounds[:, None] - 10.0**-decimals
            )
            block_masks = np.bitwise_or.reduceat(
                should_probe * sectors.bits, slab_starts, axis=1
            )
            pair_counts = np.add.reduceat(
                should_probe * sectors.sizes, slab_starts, axis=1
            )
            probe_cols = {
                "floor": lower_bounds,
                "wanted": matrix_to_list_array(block_masks),
                "pairs": matrix_to_list_array(pair_counts),
            }
            yield pa.record_batch(
                {"query": batch["query"], "factors": batch["factors"], **probe_cols}
            )

    num_tasks = max(
        queries.sparkSession.sparkContext.defaultParallelism,
        math.ceil(queries.count() / _QUERIES_PER_TASK),
    )
    repartitioned = queries.repartition(min(num_tasks, _MAX_TASKS), "query")
    schema = "query string, factors array<float>, floor double, wanted array<long>, pairs array<long>"
    return repartitioned.mapInArrow(build_probes, schema)


def _find_matches(
    probes: DataFrame,
    candidates: DataFrame,
    sectors: _Sectors,
    count: int,
    decimals: int,
    tile_rows: int,
) -> DataFrame:
    """Return each query's top matches per tile. A slab's tiles form a grid of its queries by its probed candidates.

    Queries are streamed against a tile's candidates, so they are sharded only for parallelism.
    """
    spark = probes.sparkSession
    by_slab = F.posexplode(F.arrays_zip("wanted", "pairs")).alias("slab", "ask")
    probes = (
        probes.select("*", by_slab)
        .select("query", "factors", "floor", "slab", "ask.*")
        .filter(F.col("wanted") != 0)
    )
    slab_stats = sorted(
        probes.groupBy("slab")
        .agg(F.count("*"), F.bit_or("wanted"), F.sum("pairs"))
        .collect()
    )
    if not slab_stats:
        return create_literal_df(spark, [], _MATCHES_SCHEMA)
    total_pairs = sum(row[-1] for row in slab_stats)
    target_tiles = _TILES_PER_CORE * spark.sparkContext.defaultParallelism
    grids, num_tiles, shuffle_rows = [], 0, 0
    for slab, num_queries, block_mask, slab_pairs in slab_stats:
        is_probed = (sectors.slabs == slab) & (sectors.bits & block_mask != 0)
        num_candidates = int(sectors.sizes[is_probed].sum())
        width = math.ceil(num_candidates / tile_rows)
        height = math.ceil(
            min(
                num_queries / _MIN_SHARD_ROWS,
                target_tiles * slab_pairs / total_pairs / width,
            )
        )
        probed_sectors = zip(
            sectors.numbers[is_probed].tolist(), sectors.bits[is_probed].tolist()
        )
        grids += [
            (sector, bit, slab, num_tiles, height, width)
            for sector, bit in probed_sectors
        ]
        num_tiles += height * width
        shuffle_rows += num_queries * width + num_candidates * height
    log.info(
        "Top matches: at most %d pairs to score in %d tiles; %d rows to shuffle",
        total_pairs,
        num_tiles,
        shuffle_rows,
    )

    def assign_tiles(
        df: DataFrame, columns: list[str], hash_dim: str, replicate_dim: str
    ) -> DataFrame:
        df = df.withColumn(
            f"in_{hash_dim}", F.pmod(F.xxhash64(columns[0]), F.col(hash_dim))
        )
        df = df.withColumn(
            f"in_{replicate_dim}",
            F.explode(F.sequence(F.lit(0), F.col(replicate_dim) - 1)),
        )
        tile_id = (
            F.col("first_tile")
            + F.col("in_height") * F.col("width")
            + F.col("in_width")
        )
        return df.select(*columns, tile_id.alias("tile"))

    slab_grids = create_literal_df(spark, {grid[2:] for grid in grids}, _GRID_SCHEMA)
    sector_grids = create_literal_df(
        spark, grids, f"sector int, bit long, {_GRID_SCHEMA}"
    )
    grid_queries = probes.join(F.broadcast(slab_grids), "slab")
    grid_candidates = candidates.join(F.broadcast(sector_grids), "sector")
    tiled_queries = assign_tiles(
        grid_queries, ["query", "factors", "floor", "wanted"], "height", "width"
    )
    tiled_candidates = assign_tiles(
        grid_candidates, ["candidate", "factors", "bit", "length"], "width", "height"
    )
    # Tiles are small but compute-heavy, so assign them to partitions round-robin rather than by size.
    num_tasks = max(
        min(
            num_tiles, max(target_tiles, total_pairs // _MIN_PAIRS_PER_TASK), _MAX_TASKS
        ),
        1,
    )
    combined = tiled_candidates.unionByName(tiled_queries, allowMissingColumns=True)
    repartitioned = combined.repartitionById(
        num_tasks, (F.col("tile") % num_tasks).cast("int")
    )
    ordered = repartitioned.sortWithinPartitions(
        "tile", F.asc_nulls_last("bit"), F.desc("length"), "wanted"
    )
    return ordered.mapInArrow(
        lambda batches: _match_tiles(batches, count, decimals), _MATCHES_SCHEMA
    )


def _split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from (
            batch.slice(start, _QUERIES_PER_BATCH)
            for start in range(0, len(batch), _QUERIES_PER_BATCH)
        )


@dataclass(frozen=True)
class _Tile:
    """Candidates sorted by block, then by descending norm. ``ranks`` holds each candidate's rank in key order."""

    keys: pa.Array
    ranks: np.ndarray
    vectors: np.ndarray
    lengths: np.ndarray
    blocks: list[tuple[int, slice]]

    @classmethod
    def of(cls, batches: Iterable[pa.RecordBatch]) -> "_Tile":
        """Build a tile from rows that are already sorted by block and descending norm."""
        table = pa.Table.from_batches(batches)
        keys = table["candidate"].combine_chunks()
        blocks = list(iter_run_slices(table["bit"].to_numpy()))
        return cls(
            keys,
            pc.rank(keys).to_numpy(),
            _to_factor_matrix(table),
            table["length"].to_numpy(),
            blocks,
        )


def _match_tiles(
    batches: Iterator[pa.RecordBatch], count: int, decimals: int
) -> Iterator[pa.RecordBatch]:
    """Score rows sorted by tile, candidates first. Only one tile's candidates are held in memory at a time."""
    chunks = (
        (divmod(group_key, 2), batch[run])
        for batch in batches
        for group_key, run in iter_run_slices(
            2 * batch["tile"].to_numpy()
            + batch["bit"].is_null().to_numpy(zero_copy_only=False)
        )
    )
    tile_cache = {}
    for (tile_id, is_query), group in groupby(chunks, itemgetter(0)):
        group_batches = map(itemgetter(1), group)
        if not is_query:
            tile_cache.clear()
            tile_cache[tile_id] = _Tile.of(group_batches)
        elif tile_id in tile_cache:
            yield from (
                _find_top_matches(batch, tile_cache[tile_id], count, decimals)
                for batch in _split_batches(group_batches)
            )


def _find_top_matches(
    batch: pa.RecordBatch, tile: _Tile, count: int, decimals: int
) -> pa.RecordBatch:
    """Return each query's top matches in the tile that could reach its lower bound (``floor``), by descending score."""
    queries = _to_factor_matrix(batch)
    query_idx, candidate_idx = _shortlist_pairs(
        queries,
        batch["wanted"].to_numpy(),
        batch["floor"].to_numpy(),
        tile,
        count,
        decimals,
    )
    scores = np.einsum(
        "ij,ij->i", queries[query_idx], tile.vectors[candidate_idx], dtype=np.float64
    ).round(decimals)
    order = np.lexsort((tile.ranks[candidate_idx], -scores, query_idx))
    top_idx = order[
        np.arange(len(order)) - np.searchsorted(query_idx[order], query_idx[order])
        < count
    ]
    pairs = {
        "query": batch["query"].take(query_idx[top_idx]),
        "candidate": tile.keys.take(candidate_idx[top_idx]),
    }
    return pa.record_batch({**pairs, "score": scores[top_idx]})


def _shortlist_pairs(
    queries: np.ndarray,
    block_masks: np.ndarray,
    lower_bounds: np.ndarray,
    tile: _Tile,
    count: int,
    decimals: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return query and candidate indices for a small superset of the top-k pairs, computed in single precision.

    Candidates are assigned to stripes round-robin. Each stripe's maximum score comes from a different candidate, so
    the ``count``-th largest maximum is a lower bound on the top-k scores, and stripes below it are pruned.
    """
    norms = np.linalg.norm(queries, axis=1)
    num_stripes = max(_MIN_STRIPES, 2 * count)
    chunk_size = num_stripes * _STRIPE_DEPTH
    max_norm = max(tile.lengths[run.start] for _, run in tile.blocks)
    # Maximum error that rounding and single precision can introduce when comparing two scores.
    tolerance = (
        10.0**-decimals + _FLOAT32_TOLERANCE * queries.shape[1] * norms * max_norm
    )
    thresholds = (lower_bounds - tolerance).astype(np.float32)
    stripe_max = np.full((len(queries), num_stripes), -np.inf, np.float32)
    shortlist = [_NO_MATCHES]
    for bit, start, end in (
        (bit, offset, run.stop)
        for bit, run in tile.blocks
        for offset in range(run.start, run.stop, chunk_size)
    ):
        active = np.flatnonzero(
            (block_masks & bit != 0) & (norms * tile.lengths[start] >= thresholds)
        )
        if not len(active):
            continue
        scores = tile.vectors[start : min(start + chunk_size, end)] @ queries[active].T
        if len(scores) % num_stripes:
            scores = np.pad(
                scores,
                [(0, -len(scores) % num_stripes), (0, 0)],
                constant_values=-np.inf,
            )
        striped_scores = scores.reshape(-1, num_stripes, len(active))
        chunk_max = striped_scores.max(axis=0)
        stripe_max[active] = running_max = np.maximum(stripe_max[active], chunk_max.T)
        thresholds[active] = np.maximum(
            thresholds[active],
            np.partition(running_max, -count)[:, -count] - tolerance[active],
        )
        stripe_idx, active_idx = np.nonzero(chunk_max > thresholds[active])
        depth, hit_idx = np.nonzero(
            striped_scores[:, stripe_idx, active_idx] > thresholds[active[active_idx]]
        )
        candidate_idx = depth * num_stripes + stripe_idx[hit_idx]
        active_idx = active_idx[hit_idx]
        shortlist.append(
            (
                active[active_idx],
                candidate_idx + start,
                scores[candidate_idx, active_idx],
            )
        )
    query_idx, candidate_idx, scores = map(np.concatenate, zip(*shortlist))
    meets_threshold = scores >= thresholds[query_idx]
    return query_idx[meets_threshold], candidate_idx[meets_threshold]


def _to_factor_matrix(table: pa.Table | pa.RecordBatch) -> np.ndarray:
    return pc.list_flatten(table["factors"]).to_numpy().reshape(table.num_rows, -1)
