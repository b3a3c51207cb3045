"""Pairwise comparison within hash buckets of any size, without materializing a row per pair.

Each bucket is split into blocks of bounded size. A tile is a single block or a pair of blocks to compare. Rows are
hash-partitioned by tile, and each task compares a tile's members in memory and emits one result per member.
"""

from collections.abc import Callable, Iterator
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from airledger.llm.frames import salted_join
from airledger.operators.grouping import aggregate
from airledger.session import checkpoint

_TILES_PER_BATCH = 256


def assign_tiles(members: DataFrame) -> DataFrame:
    """Replicate each member to every ``tile`` that includes its block, and add its ``side`` in that tile.

    Members have a ``bucket`` and a ``block`` index below ``n_blocks``. The first ``n_open`` blocks are paired with all
    blocks, including themselves; the rest aren't paired with each other. ``side`` is -1 or 1, or 0 in a single-block tile.
    """
    partner_expr = (
        "explode(sequence(0L, if(block < n_open, n_blocks, n_open) - 1)) AS partner"
    )
    return members.selectExpr("*", partner_expr).selectExpr(
        "* EXCEPT (bucket, block, partner, n_open, n_blocks)",
        "xxhash64(bucket, least(block, partner), greatest(block, partner)) AS tile",
        "int(sign(block - partner)) AS side",
    )


def find_mixed_buckets(members: DataFrame, block_weight: int) -> DataFrame:
    """Return each ``bucket`` with more than one ``component``, with its ``group_size`` and heaviest component, ``main``.

    Based on total ``weight``, the main component needs ``n_main`` blocks and the remaining members need ``n_open``.
    """
    component_totals = aggregate(
        members, ["bucket", "component"], "count(*) AS n", "sum(weight) AS load"
    )
    bucket_totals = aggregate(
        component_totals,
        ["bucket"],
        "sum(n) AS group_size",
        "sum(load) AS total",
        "max(struct(load, component)) AS main",
    )
    mixed_buckets = bucket_totals.filter("total > main.load").selectExpr(
        "bucket",
        "group_size",
        "main.component AS main",
        f"ceil((total - main.load) / {block_weight}) AS n_open",
        f"ceil(main.load / {block_weight}) AS n_main",
    )
    return checkpoint(mixed_buckets)


def assign_mixed_bucket_tiles(
    members: DataFrame, mixed_buckets: DataFrame, id_col: str
) -> DataFrame:
    """Assign tiles for the buckets from `find_mixed_buckets`, skipping pairs within a bucket's main component."""
    hash_expr = f"xxhash64({id_col})"
    block_expr = f"if(component = main, n_open + pmod({hash_expr}, n_main), pmod({hash_expr}, n_open)) AS block"
    with_bucket_stats = salted_join(members, mixed_buckets, "bucket", id_col)
    drop_cols = "weight, group_size, main, n_main"
    return assign_tiles(
        with_bucket_stats.selectExpr(
            f"* EXCEPT ({drop_cols})", "n_open + n_main AS n_blocks", block_expr
        )
    )


def _iter_complete_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        rows = pa.concat_batches([*pending, batch])
        tile_ids = rows["tile"].to_numpy()
        starts = [0, *(np.flatnonzero(tile_ids[1:] != tile_ids[:-1]) + 1).tolist()]
        yield from (rows[start:stop] for start, stop in pairwise(starts))
        pending = [rows[starts[-1] :]]
    yield from pending


def map_tiles(
    tiled_members: DataFrame,
    compare: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Apply ``compare`` to every tile with more than one member, passing its rows sorted by ``node``."""

    def compare_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = (
            compare(tile) for tile in _iter_complete_tiles(batches) if tile.num_rows > 1
        )
        while chunk := list(islice(results, _TILES_PER_BATCH)):
            yield pa.concat_batches(chunk)

    # Tiles are compute-heavy for their size, so set the partition count explicitly to prevent AQE coalescing.
    n_partitions = int(
        tiled_members.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return (
        tiled_members.repartition(n_partitions, "tile")
        .sortWithinPartitions("tile", "node")
        .mapInArrow(compare_tiles, schema)
    )


def get_tile_pairs(tile: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row indices of a tile's two sides, and a mask that selects each pair of distinct rows once."""
    side = tile["side"].to_numpy()
    left = np.flatnonzero(side <= 0)
    right = np.flatnonzero(side >= 0)
    return left, right, (left[:, None] < right) | (side[0] != 0)


def label_tile_components(n_rows: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label each tile row with the smallest row index in its connected component, given edges ``(src[i], dst[i])``."""
    parent = np.arange(n_rows)
    while (unmerged := parent[src] != parent[dst]).any():
        src = parent[src[unmerged]]
        dst = parent[dst[unmerged]]
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while (parent[parent] != parent).any():
            parent = parent[parent]
    return parent
