"""Near-duplicate detection using a multi-index Hamming join of b-bit MinHash signatures.

The index follows Norouzi, Punjani and Fleet, "Fast search in Hamming space with multi-index hashing" (2012). By the
pigeonhole principle, two signatures within the radius have a chunk with only a few mismatches. Every signature is
indexed by each chunk with each allowed set of mismatch positions masked out, so every such pair shares a bucket.

Candidate pairs are never materialized. Near-duplicates collide in dozens of buckets, so overlapping buckets are first
merged into neighbourhoods, which are split into tiles. A task compares the signatures in a tile, verifies close pairs
on their full shingle sets, and returns one edge per text. Every tile of a large neighbourhood includes its most
representative text, the hub. Texts connected to the hub need no further comparison with each other, so a cluster of
near-duplicates takes linear work. The rest are compared across tiles, which takes work for each pair of tiles but uses
only signatures until a close pair is found.

Only candidate texts are shuffled. All other documents stay in their partitions; see `findings`.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    count,
    expr,
    greatest,
    least,
    sha2,
    struct,
    unhex,
    when,
)

from ordermill.llm.arrays import (
    binary_array,
    connected_components,
    text_bytes,
    make_text_udf,
)
from ordermill.llm.duplicates import with_components
from ordermill.llm.findings import ROW_LOCATOR, Corpus, Findings
from ordermill.llm.signatures import MinHash
from ordermill.llm.words import count_distinct_hashes
from ordermill.operators.skew import lookup_join, salted_join, shuffle_join
from ordermill.session import get_shuffle_partitions
from ordermill.sources.scratch import checkpointed, stored

# A text counts as at least this many bytes, so that a tile's size also bounds its number of texts.
MIN_TEXT_BYTES = 2048
TILE_BYTES = 2 << 20
MEMBER_COLUMNS = ("neighbourhood", "node", "signature")
WEIGHT_EXPR = f"greatest(octet_length(text), {MIN_TEXT_BYTES})"


def near_duplicates(
    docs: DataFrame, minhash: MinHash = MinHash(), tile_bytes: int = TILE_BYTES
) -> DataFrame:
    """Cluster documents that match, directly or transitively, under the similarity criteria of `minhash`.

    Returns `doc_id`, `n_shingles` (shingle set size), `component_id` (lowest id in the cluster) and `kept` for each row.
    `tile_bytes` is the approximate text size of a tile; a task holds at most two. It does not affect the result.

    Texts are never truncated. A text shorter than one shingle is treated as a single shingle. A row without words,
    text or id matches nothing and is kept. Duplicate rows get the same result. Different texts that share an id are
    compared separately; those with no duplicate under a lower id count as one document, which merges their clusters.
    """
    return _cluster_documents(Corpus(docs).texts, minhash, tile_bytes).select(
        "doc_id", "n_shingles", "component_id", "kept"
    )


def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Keep the document with the lowest id in each `near_duplicates` cluster, preserving all its columns."""
    corpus = Corpus(docs)
    duplicates = Findings.file(
        _cluster_documents(corpus.texts, minhash, TILE_BYTES).filter("NOT kept"),
        "component_id",
    )

    def is_original(homes: pa.Array, row_hashes: pa.Array) -> pa.Array:
        return duplicates.at(homes, row_hashes).is_null()

    return corpus.docs.filter(arrow_udf(is_original, "boolean")(*corpus.address))


def assign_neighbourhoods(signatures: DataFrame, minhash: MinHash) -> DataFrame:
    """Assign nodes to neighbourhoods so that any two whose `signature`s are within the radius share at least one.

    Adds `neighbourhood` and `company`, the total size of the `node`'s buckets in that neighbourhood. A bucket's leader
    is its lowest node, and the bucket is assigned to the neighbourhood of the lowest node that shares a bucket with the
    leader. Merging stops after these two hops, so chains of weak similarity do not collapse into one huge set.
    """
    entries = _build_index_entries(signatures, minhash)
    buckets = entries.groupBy("bucket").agg(
        F.min("node").alias("leader"), count("*").alias("size")
    )
    node_leaders = checkpointed(
        salted_join(entries, buckets.filter("size > 1"), ["bucket"], ["node"])
        .groupBy("node", "leader")
        .agg(F.sum("size").alias("company"))
    )
    leader_neighbourhoods = (
        node_leaders.groupBy("node")
        .agg(F.min("leader"))
        .toDF("leader", "neighbourhood")
    )
    members = (
        lookup_join(
            node_leaders,
            leader_neighbourhoods,
            ["leader"],
            ["node"],
            at_most=node_leaders.count(),
        )
        .groupBy("neighbourhood", "node")
        .agg(F.sum("company").alias("company"))
    )
    return checkpointed(shuffle_join(members, signatures, ["node"]))


def _cluster_documents(docs: DataFrame, minhash: MinHash, tile_bytes: int) -> DataFrame:
    sketch = make_text_udf(
        partial(_compute_sketches, minhash),
        "struct<n_shingles: long, signature: binary>",
    )("text")
    digest = when(
        (sketch["n_shingles"] > 0) & col("doc_id").isNotNull(), unhex(sha2("text", 256))
    )
    columns = {
        "n_shingles": sketch["n_shingles"],
        "signature": sketch["signature"],
        "digest": digest,
    }
    sketches = stored(
        docs.withColumns(columns | {"weight": expr(WEIGHT_EXPR)}).drop("text"),
        "sketches",
    )
    distinct_sketches = (
        sketches.filter("digest IS NOT NULL")
        .groupBy("digest", "signature", "weight")
        .agg(F.min(struct(col("doc_id").alias("node"), *ROW_LOCATOR)).alias("first"))
        .select("digest", "signature", "weight", "first.*")
    )
    # Spark would coalesce these small rows into a few partitions, although each explodes into about 100 index entries.
    distinct_sketches = checkpointed(
        distinct_sketches.repartition(get_shuffle_partitions(docs.sparkSession), "node")
    )

    members = assign_neighbourhoods(distinct_sketches.drop("digest"), minhash)
    within_tiles = checkpointed(_link_within_tiles(members, docs, minhash, tile_bytes))
    across_tiles = _link_across_tiles(
        within_tiles.filter("text IS NOT NULL"), minhash, tile_bytes
    )
    edges = within_tiles.select("node", "lowest").union(across_tiles).toDF("a", "b")
    return with_components(
        sketches.drop("signature", "weight"),
        "doc_id",
        distinct_sketches.select("digest", "node"),
        edges,
    )


def _compute_sketches(minhash: MinHash, texts: pa.Array) -> pa.Array:
    shingles = minhash.shingles(texts)
    hashes = shingles.hashes(shingles.tokens.hashes())
    offsets = shingles.offsets
    signature_bytes = minhash.signatures(hashes, offsets).view(np.uint8)
    signatures = binary_array(
        signature_bytes.ravel(), signature_bytes.shape[1] * np.arange(len(texts) + 1)
    ).cast(pa.binary())
    return pa.StructArray.from_arrays(
        [count_distinct_hashes(hashes, offsets), signatures],
        ["n_shingles", "signature"],
    )


def _build_index_entries(signatures: DataFrame, minhash: MinHash) -> DataFrame:
    """Return one (`node`, `bucket`) row per signature and error pattern."""
    symbol_bytes = minhash.symbol_type.itemsize
    patterns = [
        [
            pattern_id,
            1 + symbol_bytes * chunk.start,
            symbol_bytes * len(chunk),
            *(1 + symbol_bytes * position for position in error_positions),
        ]
        for pattern_id, (chunk, error_positions) in enumerate(minhash.error_patterns())
    ]
    patterns_sql = ", ".join(
        f"array({', '.join(map(str, pattern))})" for pattern in patterns
    )
    masked_chunk = "substring(signature, pattern[1], pattern[2])"
    for error_index in range(minhash.chunk_errors):
        masked_chunk = f"overlay({masked_chunk} PLACING X'{'00' * symbol_bytes}' FROM pattern[{3 + error_index}])"
    exploded = signatures.selectExpr(
        "node", "signature", f"explode(array({patterns_sql})) AS pattern"
    )
    return exploded.selectExpr(
        "node", f"xxhash64(pattern[0], {masked_chunk}) AS bucket"
    )


def _link_within_tiles(
    members: DataFrame, docs: DataFrame, minhash: MinHash, tile_bytes: int
) -> DataFrame:
    """Partition each neighbourhood into tiles and link the near-duplicates within each tile.

    `text` is retained only for neighbourhoods with multiple tiles, and only once for the hub.
    """
    tile_plans = members.groupBy("neighbourhood").agg(
        expr(f"ceil(sum(weight) / {tile_bytes}) AS tiles"),
        expr("max_by(node, company) AS hub"),
    )
    planned = lookup_join(
        members, checkpointed(tile_plans), ["neighbourhood"], ["node"]
    )
    memberships = planned.groupBy(*ROW_LOCATOR).agg(
        collect_list(struct(*MEMBER_COLUMNS, "hub", "tiles")).alias("memberships")
    )
    membership_lookup = Findings.file(memberships, "memberships")

    def attach_memberships(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matches = membership_lookup.at(*batch.select(ROW_LOCATOR).columns)
            yield pa.record_batch(
                {"text": batch["text"], "memberships": matches}
            ).filter(matches.is_valid())

    tile_ids_expr = (
        "if(node = hub, sequence(0, tiles - 1), array(pmod(xxhash64(node), tiles)))"
    )
    tile_members = (
        docs.mapInArrow(
            attach_memberships,
            f"text string, {memberships.drop(*ROW_LOCATOR).schema.toNullable().toDDL()}",
        )
        .selectExpr("text", "inline(memberships)")
        .selectExpr(
            *MEMBER_COLUMNS,
            "text",
            "node = hub AS reaches_hub",
            "tiles",
            f"posexplode({tile_ids_expr}) AS (seat, tile)",
        )
    )
    return _link_tile_members(tile_members, minhash, "tile").selectExpr(
        *MEMBER_COLUMNS,
        "lowest",
        "reaches_hub",
        "if(tiles > 1 AND seat = 0, text, NULL) AS text",
    )


def _link_across_tiles(
    members: DataFrame, minhash: MinHash, tile_bytes: int
) -> DataFrame:
    """Compare each block of texts not yet connected to their hub against every block in the same neighbourhood."""
    block_counts = members.groupBy("neighbourhood").agg(
        expr(f"ceil(sum(if(reaches_hub, 0, {WEIGHT_EXPR})) / {tile_bytes}) AS open"),
        expr(f"ceil(sum(if(reaches_hub, {WEIGHT_EXPR}, 0)) / {tile_bytes}) AS settled"),
    )
    block_expr = "if(reaches_hub, open + pmod(xxhash64(node), settled), pmod(xxhash64(node), open))"
    pair_members = (
        lookup_join(
            members,
            checkpointed(block_counts.filter("open > 0")),
            ["neighbourhood"],
            ["node"],
        )
        .selectExpr(
            "*",
            f"{block_expr} AS block",
            "explode(sequence(0, open - 1 + if(reaches_hub, 0, settled))) AS other",
        )
        .withColumns(
            {"first": least("block", "other"), "second": greatest("block", "other")}
        )
        .select(*MEMBER_COLUMNS, "block", "first", "second")
    )

    def filter_candidates(block_pair: pa.Table) -> pa.Table:
        signatures = _signature_matrix(block_pair, minhash)
        blocks = block_pair["block"].to_numpy()
        first, second = (
            np.flatnonzero(blocks == block_pair[side].to_numpy())
            for side in ("first", "second")
        )
        is_close = minhash.are_close(signatures[first], signatures[second]) & (
            first[:, None] != second
        )
        return block_pair.drop_columns("signature").take(
            np.union1d(first[is_close.any(1)], second[is_close.any(0)])
        )

    block_pairs = pair_members.groupBy("neighbourhood", "first", "second")
    candidates = block_pairs.applyInArrow(
        filter_candidates, pair_members.drop("signature").schema
    )
    with_texts = shuffle_join(
        candidates, members.drop("lowest"), ["neighbourhood", "node"]
    )
    return _link_tile_members(with_texts, minhash, "first", "second").select(
        "node", "lowest"
    )


def _signature_matrix(rows: pa.Table, minhash: MinHash) -> np.ndarray:
    data, _ = text_bytes(rows["signature"].combine_chunks())
    return data.view(minhash.symbol_type).reshape(-1, minhash.symbols)


def _link_tile_members(
    tile_members: DataFrame, minhash: MinHash, *tile_key: str
) -> DataFrame:
    """Add `lowest`, the minimum node of each text's connected component within its tile, and update `reaches_hub`."""

    def link_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("node")
        left, right = minhash.links(
            tile["text"].combine_chunks(), _signature_matrix(tile, minhash)
        )
        hub_connected = np.flatnonzero(tile["reaches_hub"].to_numpy()).astype(np.int32)
        components = connected_components(
            len(tile),
            np.append(left, hub_connected[:-1]),
            np.append(right, hub_connected[1:]),
        )
        output_columns = {
            "lowest": tile["node"].take(components),
            "reaches_hub": np.isin(components, components[hub_connected[:1]]),
        }
        return pa.table(dict(zip(tile.column_names, tile.columns)) | output_columns)

    return tile_members.groupBy("neighbourhood", *tile_key).applyInArrow(
        link_tile, f"{tile_members.schema.toDDL()}, lowest long"
    )
