"""Near-duplicate detection using MinHash LSH, a signature prefilter, and exact Jaccard verification.

Documents with identical shingle sets collapse into one node. Each bucket's members are first compared with its
leader (smallest node), which connects a large cluster of near-duplicates in linear time. Members that remain in
different components are then compared tile by tile, so no candidate pair is skipped. A bucket that would need many
tiles is first partitioned into families with no edges between them. Texts are fetched only for those buckets and
for nodes that pass the signature prefilter.
"""

import math
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from airledger.llm.batches import (
    Words,
    make_sliced_udf,
    flatten_bytes,
    splitmix64,
    to_struct_array,
)
from airledger.llm.families import cluster_by_overlap
from airledger.llm.frames import (
    ROWS_PER_SALT,
    aggregate_groups,
    filter_kept_documents,
    flag_bloom_matches,
    salted_join,
    add_join_salt,
)
from airledger.llm.stars import star_components
from airledger.llm.tiles import (
    get_tile_pairs,
    label_tile_components,
    map_tiles,
    find_mixed_buckets,
    assign_mixed_bucket_tiles,
)
from airledger.operators.grouping import aggregate
from airledger.session import checkpoint

# A node's weight is this base value plus its shingle count, which bounds both a block's row count and its text size.
_NODE_WEIGHT = 256
_SHINGLES_AT_ONCE = 512

# The tile count is quadratic in a bucket's open blocks. Above this threshold, splitting the bucket is cheaper.
_CROWDED = "n_open > 4"


@dataclass(frozen=True)
class MinHashConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    Two texts match if their sets of ``shingle_words``-word shingles have a Jaccard similarity of at least
    ``percent / 100``. The number of bands (of ``band_rows`` MinHash values each) and the signature prefilter
    threshold are each chosen to keep the false negative rate below ``miss_chance`` for a pair at exactly that
    similarity. ``block_weight`` controls the tile size and has no effect on results.
    """

    shingle_words: int = 5
    percent: int = 80
    band_rows: int = 5
    miss_chance: float = 1e-6
    block_weight: int = 2**18
    seed: int = 0

    def __post_init__(self):
        if not (
            0 < self.percent < 100
            and 0 < self.miss_chance < 1
            and min(self.shingle_words, self.band_rows) > 0
        ):
            raise ValueError(f"parameters out of range in {self}")

    @cached_property
    def n_bands(self) -> int:
        """The number of LSH bands, each of which assigns a text to one bucket."""
        return math.ceil(
            math.log(self.miss_chance)
            / math.log1p(-((self.percent / 100) ** self.band_rows))
        )

    @cached_property
    def min_agreement(self) -> int:
        """The number of MinHash values two signatures must share for their texts to be compared."""
        n = self.n_bands * self.band_rows
        p = self.percent / 100
        log_pmf = (
            math.log(math.comb(n, k)) + k * math.log(p) + (n - k) * math.log1p(-p)
            for k in range(n + 1)
        )
        return next(
            k
            for k, cdf in enumerate(accumulate(map(math.exp, log_pmf)))
            if cdf > self.miss_chance
        )

    @cached_property
    def _hash_family(self) -> tuple[np.ndarray, np.ndarray]:
        random_bits = splitmix64(
            np.arange(1, self.n_bands * self.band_rows + 1) + (self.seed << 32)
        )[:, None]
        return random_bits.astype(np.uint32) | np.uint32(1), (
            random_bits >> np.uint64(32)
        ).astype(np.uint32)

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's distinct shingles as sorted 64-bit hashes.

        If a text has fewer than ``shingle_words`` words, they form a single shingle.
        """
        words = Words.of(texts)
        hashes = words.hashes()
        words_left = words.bounds[1:][words.owners()] - np.arange(len(hashes))
        shingles = hashes.copy()
        for step in range(1, self.shingle_words):
            np.copyto(
                shingles[:-step],
                splitmix64(shingles[:-step]) + hashes[step:],
                where=words_left[:-step] > step,
            )
        shingle_sets = []
        for start, stop in pairwise(words.bounds.tolist()):
            ordered = np.sort(
                shingles[start:stop][: max(stop - start - self.shingle_words + 1, 1)]
            )
            shingle_sets.append(
                np.concatenate([ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]])
            )
        return shingle_sets

    def shingle_lists(self, texts: pa.Array) -> pa.Array:
        """Return `shingle_sets` as arrays of signed 64-bit integers for Spark."""
        return pa.array(
            [shingles.view(np.int64) for shingles in self.shingle_sets(texts)],
            pa.list_(pa.int64()),
        )

    def signature(self, shingles: np.ndarray) -> bytes:
        """Compute the MinHash signature: the low 16 bits of the minimum under each multiply-add hash."""
        multipliers, offsets = self._hash_family
        keys = (shingles >> np.uint64(32)).astype(np.uint32)
        min_hashes = np.full(len(multipliers), 2**32 - 1, np.uint32)
        for start in range(0, len(keys), _SHINGLES_AT_ONCE):
            hashes = multipliers * keys[start : start + _SHINGLES_AT_ONCE]
            hashes += offsets
            np.minimum(min_hashes, hashes.min(axis=1), out=min_hashes)
        return min_hashes.astype("<u2").tobytes()

    def sketch(self, texts: pa.Array) -> pa.Array:
        """Compute the size, 128-bit digest and MinHash signature of each text's shingle set."""
        shingle_sets = self.shingle_sets(texts)
        return to_struct_array(
            n_shingles=[len(shingles) for shingles in shingle_sets],
            digest=[xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets],
            signature=[self.signature(shingles) for shingles in shingle_sets],
        )

    def screen(self, tile: pa.RecordBatch) -> pa.RecordBatch:
        """Filter a tile to the rows whose signature is similar to that of a node in another component.

        Pairs that already collided in an earlier band are skipped.
        """
        left, right, pair_mask = get_tile_pairs(tile)
        components = tile["component"].to_numpy()
        band = tile["band"][0].as_py()
        signatures = (
            flatten_bytes(tile["signature"])[0]
            .view("<u2")
            .reshape(-1, self.n_bands, self.band_rows)
        )
        is_candidate = np.zeros(tile.num_rows, bool)
        for row, row_mask in zip(left, pair_mask):
            other_rows = right[row_mask & (components[right] != components[row])]
            hash_matches = signatures[other_rows] == signatures[row]
            is_similar = hash_matches.sum(axis=(1, 2)) >= self.min_agreement
            candidates = other_rows[is_similar][
                ~hash_matches[is_similar, :band].all(axis=2).any(axis=1)
            ]
            is_candidate[candidates] = True
            is_candidate[row] |= len(candidates) > 0
        return tile.select(["tile", "side", "node"]).filter(is_candidate)

    def confirm(self, tile: pa.RecordBatch) -> pa.RecordBatch:
        """Verify pairs by exact Jaccard similarity, and map matched nodes to the first node of their tile component."""
        left, right, pair_mask = get_tile_pairs(tile)
        shingle_sets = self.shingle_sets(tile["text"])
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        vocabulary, shingle_ids = np.unique(
            np.concatenate(shingle_sets), return_inverse=True
        )
        bounds = np.concatenate([[0], np.cumsum(sizes)])
        in_row = np.zeros(len(vocabulary), bool)
        for row, row_mask in zip(left, pair_mask):
            row_shingle_ids = shingle_ids[bounds[row] : bounds[row + 1]]
            in_row[row_shingle_ids] = True
            overlap = np.diff(
                np.searchsorted(np.flatnonzero(in_row[shingle_ids]), bounds)
            )[right]
            in_row[row_shingle_ids] = False
            row_mask &= (overlap > 0) & (
                100 * overlap >= self.percent * (sizes[row] + sizes[right] - overlap)
            )
        left_indices, right_indices = np.nonzero(pair_mask)
        nodes = tile["node"].to_numpy()
        roots = nodes[
            label_tile_components(
                tile.num_rows, left[left_indices], right[right_indices]
            )
        ]
        return pa.record_batch(
            {"node": nodes[roots != nodes], "component": roots[roots != nodes]}
        )


@dataclass(frozen=True)
class _NodeTexts:
    """The ``node`` and ``text`` of all documents, and whether any id is duplicated."""

    rows: DataFrame
    repeated: bool

    def including(self, nodes: DataFrame) -> DataFrame:
        """Return the texts of the given nodes, plus some Bloom filter false positives.

        Rows are deduplicated so that duplicates don't inflate a tile.
        """
        matches = (
            flag_bloom_matches(self.rows, nodes, ["node"])
            .filter("possible AND node IS NOT NULL")
            .drop("possible")
        )
        return matches.distinct() if self.repeated else matches


def _find_bucket_members(nodes: DataFrame, config: MinHashConfig) -> DataFrame:
    """Return the members of each LSH ``bucket``, excluding its ``leader`` (the smallest node)."""
    band_bytes = 2 * config.band_rows
    banded = nodes.selectExpr(
        "*", f"explode(sequence(0, {config.n_bands - 1})) AS band"
    ).selectExpr(
        f"xxhash64(band, substring(signature, band * {band_bytes} + 1, {band_bytes})) AS bucket",
        "band",
        "node",
        f"n_shingles + {_NODE_WEIGHT} AS weight",
    )
    buckets = aggregate_groups(
        banded,
        ["bucket"],
        "min(node) AS leader",
        "sum(weight) AS load",
        having="group_size > 1",
    )
    candidates = (
        flag_bloom_matches(banded, buckets, ["bucket"])
        .filter("possible")
        .drop("possible")
    )
    return checkpoint(
        salted_join(candidates, buckets, "bucket", "node").filter("node != leader")
    )


def _assign_leader_tiles(members: DataFrame, config: MinHashConfig) -> DataFrame:
    """Assign tiles that compare each leader once with every other member of its buckets."""
    # A node can be a bucket leader in every band, so each bucket may fill only 1 / n_bands of a block.
    n_blocks = f"ceil(max(load) * {config.n_bands} / {config.block_weight})"
    leader_pairs = aggregate(members, ["leader", "node"], f"{n_blocks} AS n_blocks")
    assignments = leader_pairs.selectExpr(
        "xxhash64(leader, n_blocks, pmod(xxhash64(node), n_blocks)) AS tile",
        "stack(2, -1, leader, 1, node) AS (side, seated)",
    )
    return assignments.distinct().selectExpr(
        "tile", "side", "seated AS node", "seated AS component", "0 AS band"
    )


def _split_large_buckets(
    labelled: DataFrame,
    mixed_buckets: DataFrame,
    texts: _NodeTexts,
    config: MinHashConfig,
) -> DataFrame:
    """Return the members of mixed buckets, with each oversized bucket split into one bucket per family."""
    with_sizes = checkpoint(
        salted_join(
            labelled,
            mixed_buckets.select("bucket", "group_size", "n_open"),
            "bucket",
            "node",
        )
    )
    large_bucket_nodes = checkpoint(
        with_sizes.filter(_CROWDED).select("node").distinct()
    )
    shingles = make_sliced_udf(config.shingle_lists, "array<bigint>")("text").alias(
        "shingles"
    )
    shingle_sets = (
        texts.including(large_bucket_nodes)
        .join(large_bucket_nodes.hint("shuffle_hash"), "node")
        .select("node", shingles)
    )
    with_families = with_sizes.join(
        cluster_by_overlap(checkpoint(shingle_sets), config.percent), "node", "left"
    )
    bucket = expr(f"if({_CROWDED}, xxhash64(bucket, nvl(family, node)), bucket)")
    return checkpoint(
        with_families.withColumn("bucket", bucket).select(labelled.columns)
    )


def _assign_remaining_tiles(
    members: DataFrame, components: DataFrame, texts: _NodeTexts, config: MinHashConfig
) -> DataFrame:
    """Assign tiles for the buckets whose members span more than one connected component."""
    labelled = members.filter("group_size > 2").join(components, "node", "left")
    labelled = checkpoint(
        labelled.selectExpr(
            "bucket", "band", "node", "weight", "nvl(component, node) AS component"
        )
    )
    mixed_buckets = find_mixed_buckets(labelled, config.block_weight)
    if not mixed_buckets.filter(_CROWDED).isEmpty():
        labelled = _split_large_buckets(labelled, mixed_buckets, texts, config)
        mixed_buckets = find_mixed_buckets(labelled, config.block_weight)
    return assign_mixed_bucket_tiles(labelled, mixed_buckets, "node")


def _verify_candidate_pairs(
    assignments: DataFrame, nodes: DataFrame, texts: _NodeTexts, config: MinHashConfig
) -> DataFrame:
    """Prefilter each tile by signature, then verify the remaining candidates against their full texts.

    The joins are salted because the leader of a large cluster appears in many tiles.
    """
    assignments = checkpoint(assignments)
    hot_nodes = aggregate_groups(
        assignments, ["node"], having=f"group_size > {ROWS_PER_SALT}"
    )
    salted_tiles, signatures = add_join_salt(
        assignments, nodes.select("node", "signature"), hot_nodes, "node", "tile"
    )
    with_signatures = salted_tiles.join(signatures, ["node", "_salt"]).drop("_salt")
    candidates = checkpoint(
        map_tiles(with_signatures, config.screen, "tile bigint, side int, node bigint")
    )

    salted_tiles, salted_texts = add_join_salt(
        candidates, texts.including(candidates), hot_nodes, "node", "tile"
    )
    with_texts = salted_texts.join(
        salted_tiles.hint("shuffle_hash"), ["node", "_salt"]
    ).select("tile", "side", "node", "text")
    return map_tiles(with_texts, config.confirm, "node bigint, component bigint")


def near_duplicates(
    docs: DataFrame,
    config: MinHashConfig = MinHashConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Cluster near-duplicates, returning ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` per input row.

    Texts are split into words on ASCII whitespace, and only A to Z are lowercased. ``component_id`` is the smallest
    integer id in the connected component, and that document is the one kept.

    Null texts and texts without words match nothing. Rows with a null id also match nothing; they are kept and have
    a null component. Duplicate rows get identical results, and different texts with the same id share their matches.
    Other columns are ignored.
    """
    df = docs.select(
        col(id_col).cast("bigint").alias("doc_id"), col(text_col).alias("text")
    )
    sketch_udf = make_sliced_udf(
        config.sketch, "struct<n_shingles: bigint, digest: binary, signature: binary>"
    )
    sketches = checkpoint(
        df.select("doc_id", sketch_udf("text").alias("sketch")).selectExpr(
            "doc_id",
            "sketch.n_shingles",
            "sketch.signature",
            "if(doc_id IS NOT NULL AND sketch.n_shingles > 0, sketch.digest, NULL) AS digest",
        )
    )
    nodes = aggregate_groups(
        sketches.filter("digest IS NOT NULL"),
        ["digest"],
        "min(doc_id) AS node",
        "any_value(n_shingles) AS n_shingles",
        "any_value(signature) AS signature",
    )

    id_counts = aggregate(
        sketches.filter("doc_id IS NOT NULL"), ["doc_id"], "count(*) AS n_rows"
    )
    texts = _NodeTexts(
        df.toDF("node", "text"), repeated=not id_counts.filter("n_rows > 1").isEmpty()
    )

    members = _find_bucket_members(nodes, config)
    components = star_components(
        _verify_candidate_pairs(
            _assign_leader_tiles(members, config), nodes, texts, config
        )
    )
    new_edges = checkpoint(
        _verify_candidate_pairs(
            _assign_remaining_tiles(members, components, texts, config),
            nodes,
            texts,
            config,
        )
    )
    if not new_edges.isEmpty():
        components = star_components(components.union(new_edges))

    duplicate_nodes = nodes.join(components, "node", "left").filter(
        "group_size > 1 OR component IS NOT NULL"
    )
    digest_components = checkpoint(
        duplicate_nodes.selectExpr(
            "digest", "group_size", "nvl(component, node) AS component"
        )
    )
    return (
        salted_join(
            sketches.drop("signature"), digest_components, "digest", "doc_id", "left"
        )
        .selectExpr("doc_id", "n_shingles", "nvl(component, doc_id) AS component_id")
        .selectExpr("*", "doc_id <=> component_id AS kept")
    )


def drop_near_duplicates(
    docs: DataFrame,
    config: MinHashConfig = MinHashConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the documents that `near_duplicates` marks as kept, deduplicated and with all their columns."""
    return filter_kept_documents(
        docs, near_duplicates(docs, config, id_col, text_col), id_col, text_col
    )
