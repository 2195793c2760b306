"""Measure how each source's term distribution diverges from other sources and from its language as a whole.

All arithmetic uses integers, so results do not depend on summation order. A vocabulary term's share in a group is
`1 + floor(SCALE * (count + 1) / mass)`, where the mass is the group's total count of vocabulary terms plus the
vocabulary size (add-one smoothing). The divergence of a share `p` from a share `q` is `floor((p - q) ** 2 / q)`, one
summand of Pearson's chi-squared statistic.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lit, make_valid_utf8

from ordermill.llm.vocabulary import (
    SHARD_BYTES,
    Vocabulary,
    build_vocabulary,
    count_vocabulary_terms,
)
from ordermill.operators.skew import lookup_join
from ordermill.sources.scratch import checkpointed, stored

SCALE = 1_000_000_000
# The source-by-term share matrix is compared in tiles of BAND_SOURCES sources by BLOCK_TERMS terms.
BAND_SOURCES = 64
BLOCK_TERMS = 4096
SHARE_BITS = 32
GROUP_KEY = ["lang", "source"]


def source_divergence(
    docs: DataFrame,
    least_documents: int = 3,
    top_terms: int = 200,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Compare the sources within each `lang`, using terms that occur in at least `least_documents` of its texts.

    Returns `lang`, `source`, `part`, `item`, `value` and `rank`. Where `part` is `pair`, the item is another source and
    the value is the divergence from it, summed over the vocabulary. Where `part` is `term`, the items are the source's
    `top_terms` most overrepresented terms, each with its divergence from the language-wide share. Ranks start at 1 per
    source and part, ordered by descending value and then by the item's bytes. `shard_bytes` does not affect the result.

    A null text, language or source is treated as empty, and texts are never truncated. Sources without terms are still
    compared, and all values are 0 for a language with an empty vocabulary. Duplicate rows are counted each time. Empty
    input returns no rows.
    """
    texts = docs.select(
        *(
            coalesce(make_valid_utf8(name), lit("")).alias(name)
            for name in (*GROUP_KEY, "text")
        )
    )
    vocabulary = build_vocabulary(texts, least_documents, shard_bytes)
    counts = stored(count_vocabulary_terms(texts, vocabulary), "ordinal-counts")
    source_stats = _compute_source_stats(texts, counts, vocabulary)
    shares = lookup_join(counts, source_stats, GROUP_KEY, ["ordinal"]).selectExpr(
        "*", f"{share('count', 'mass')} AS p"
    )
    pairs = _compute_pairwise_divergence(shares, source_stats).selectExpr(
        *GROUP_KEY, "'pair' AS part", "item", "value", "rank"
    )
    terms = _top_overrepresented_terms(shares, vocabulary, top_terms).selectExpr(
        *GROUP_KEY, "'term' AS part", "item", "value", "rank"
    )
    return pairs.union(terms)


def share(count: str, mass: str) -> str:
    """Build the SQL expression for a term's share. Counts above nine billion overflow 64 bits and fall back to DECIMAL."""
    long_product = f"try_multiply({count} + 1, {SCALE}L)"
    decimal_product = f"CAST({count} + 1 AS DECIMAL(19)) * {SCALE}"
    return f"1 + coalesce({long_product} div {mass}, {decimal_product} div {mass})"


def _compute_source_stats(
    texts: DataFrame, counts: DataFrame, vocabulary: Vocabulary
) -> DataFrame:
    """Return `source_no` and `mass` per language and source, along with the language's `lang_mass` and `n_terms`."""
    totals = (
        texts.select(*GROUP_KEY)
        .unionByName(counts, True)
        .groupBy(*GROUP_KEY)
        .agg(F.sum("count").alias("total"))
    )
    vocab_sizes = vocabulary.shards.groupBy("lang").agg(
        F.sum("n_terms").alias("n_terms")
    )
    # The final report has a row per pair of sources in a language, so the sources are few enough for one window partition.
    return checkpointed(
        totals.join(vocab_sizes, "lang", "left")
        .fillna(0)
        .selectExpr(
            *GROUP_KEY,
            "n_terms",
            "total + n_terms AS mass",
            "sum(total) OVER (PARTITION BY lang) + n_terms AS lang_mass",
            "row_number() OVER (PARTITION BY lang ORDER BY source) - 1 AS source_no",
        )
    )


def _top_overrepresented_terms(
    shares: DataFrame, vocabulary: Vocabulary, top_terms: int
) -> DataFrame:
    """Rank each source's overrepresented terms. Ties break on ordinal, so only the top terms need their text joined in."""
    return (
        shares.selectExpr(
            "*", "sum(count) OVER (PARTITION BY ordinal, lang) AS lang_count"
        )
        .selectExpr("*", f"{share('lang_count', 'lang_mass')} AS q")
        .filter("p > q")
        .selectExpr(*GROUP_KEY, "ordinal", "(p - q) * (p - q) div q AS value")
        .selectExpr("*", _rank_expr("ordinal"))
        .filter(f"rank <= {top_terms}")
        .join(vocabulary.terms.withColumnRenamed("term", "item"), ["lang", "ordinal"])
    )


def _compute_pairwise_divergence(
    shares: DataFrame, source_stats: DataFrame
) -> DataFrame:
    """Compute the divergence between sources. Tiles are sparse: absent terms default to the source's `unseen` share."""
    band = expr(f"source_no div {BAND_SOURCES} AS band")
    block = expr(f"ordinal div {BLOCK_TERMS} AS block")
    cell_index = f"source_no % {BAND_SOURCES} * {BLOCK_TERMS} + ordinal % {BLOCK_TERMS}"
    packed_shares = shares.groupBy(block, "lang", band).agg(
        expr(f"collect_list(shiftleft({cell_index}, {SHARE_BITS}) + p) AS seen")
    )
    source_struct = f"struct(source, {share('0L', 'greatest(mass, 1)')} AS unseen)"
    tiles = stored(
        source_stats.groupBy("lang", "n_terms", band)
        .agg(expr(f"sort_array(collect_list({source_struct})) AS members"))
        .selectExpr(
            "*",
            f"explode(sequence(0, greatest(n_terms - 1, 0) div {BLOCK_TERMS})) AS block",
        )
        .join(packed_shares, ["block", "lang", "band"], "left")
        .selectExpr(
            "lang",
            "block",
            f"least(n_terms - block * {BLOCK_TERMS}, {BLOCK_TERMS}) AS width",
            "struct(members.source, members.unseen, coalesce(seen, array()) AS seen) AS own",
        ),
        "share-tiles",
    )
    return (
        tiles.join(tiles.selectExpr("lang", "block", "own AS other"), ["lang", "block"])
        .mapInArrow(
            _compare_tiles, "lang string, source string, item string, value long"
        )
        .filter("source != item")
        .groupBy(*GROUP_KEY, "item")
        .agg(F.sum("value").alias("value"))
        .selectExpr("*", _rank_expr("item"))
    )


def _rank_expr(tie_breaker: str) -> str:
    return f"row_number() OVER (PARTITION BY lang, source ORDER BY value DESC, {tie_breaker}) AS rank"


def _compare_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the divergence of each source in one tile from each source in the other, over the terms in their block."""
    for batch in batches:
        for lang, width, *tiles in zip(
            batch["lang"], batch["width"].to_pylist(), batch["own"], batch["other"]
        ):
            (left_shares, left_terms), (right_shares, right_terms) = (
                _share_matrix(tile, width) for tile in tiles
            )
            # The extra last column represents all terms that occur in neither tile.
            columns = np.append(np.union1d(left_terms, right_terms), width)
            weights = np.append(
                np.ones(len(columns) - 1, np.int64), width - len(columns) + 1
            )
            q = right_shares[:, columns]
            values = np.concatenate(
                [(p - q) ** 2 // q @ weights for p in left_shares[:, columns]]
            )
            source_indices = np.divmod(np.arange(len(values)), len(right_shares))
            source_names = (
                tile["source"].values.take(indices)
                for tile, indices in zip(tiles, source_indices)
            )
            yield pa.record_batch(
                [pa.repeat(lang, len(values)), *source_names, values],
                [*GROUP_KEY, "item", "value"],
            )


def _share_matrix(tile: pa.StructScalar, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a tile's dense source-by-term share matrix, with an extra unseen-share column, and its observed terms."""
    packed_shares = tile["seen"].values.to_numpy()
    sources, terms = np.divmod(packed_shares >> SHARE_BITS, BLOCK_TERMS)
    matrix = np.repeat(tile["unseen"].values.to_numpy()[:, None], width + 1, axis=1)
    matrix[sources, terms] = packed_shares & ((1 << SHARE_BITS) - 1)
    return matrix, terms
