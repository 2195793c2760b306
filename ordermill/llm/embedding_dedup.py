"""Near-duplicate vector detection with an epsilon grid order join (Böhm, Braunmüller, Krebs and Kriegel, 2001).

Unit vectors with cosine similarity of at least `t` are within distance `epsilon = sqrt(2 - 2t)`. Vectors are sorted by
cell in a grid of that width over the leading principal axes. The sorted sequence is then self-joined recursively:
intervals are split, and a pair is pruned once its bounding boxes are more than epsilon apart. Projection never
increases a distance, so no match is lost. Spark joins recurse down to intervals that fit in a task. Each task takes two
intervals and recurses down to blocks, so a vector is shuffled once per candidate interval rather than once per block.

Pruning effectiveness depends on the data. If vectors are spread evenly over many dimensions, few interval pairs can be
pruned and the cost approaches comparing all pairs of blocks within a label.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from math import isqrt, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, col, expr, floor, size

from ordermill.llm.arrays import list_array, connected_components
from ordermill.llm.duplicates import with_components
from ordermill.operators.ordering import running_sums
from ordermill.session import get_shuffle_partitions
from ordermill.sources.scratch import checkpointed

# Vectors are compared only within these groups.
GROUP_KEY = ["label", "width"]
PARTS_PER_INTERVAL = 16
LEAF_SIZE = 256
MIN_BLOCKS_PER_INTERVAL = 8
INTERVAL_BYTES = 32 << 20
ROUNDING_MARGIN = 1e-6
IS_VALID_VECTOR = (
    "vec_id IS NOT NULL AND label IS NOT NULL AND exists(embedding, x -> x != 0) "
    "AND forall(embedding, x -> x IS NOT NULL AND abs(x) < double('infinity'))"
)


def find_embedding_duplicates(
    vectors: DataFrame,
    threshold: float = 0.93,
    axes: int = 8,
    interval_bytes: int = INTERVAL_BYTES,
    fit_rows: int = 8192,
) -> DataFrame:
    """Link vectors with the same `label` whose double-precision cosine similarity is at least `threshold`.

    For each row, returns `vec_id`, `n_links` (the number of other rows linked directly), `component_id` (the lowest id
    in its connected component) and `kept`. The grid's `axes` are fitted on at most `fit_rows` vectors, and an interval
    holds at most `interval_bytes` of vectors; all three affect only performance. Identical vectors are deduplicated
    before comparison, and each task emits a count and one edge per vector instead of all matching pairs.

    A row has no links if its id, label or vector is null, or if the vector is empty, all zeros, or has a null or
    non-finite component. Vectors of different dimensions are never linked. A duplicate row counts as another copy.
    """
    if not -1 <= threshold <= 1:
        raise ValueError("a cosine lies between -1 and 1")
    digest_expr = f"if({IS_VALID_VECTOR}, unhex(sha2(to_json(struct(label, embedding)), 256)), NULL) AS digest"
    hashed_df = checkpointed(
        vectors.selectExpr(
            "bigint(vec_id) AS vec_id", "label", "embedding", digest_expr
        )
    )
    distinct_df = checkpointed(
        hashed_df.filter("digest IS NOT NULL")
        .groupBy("digest", "label")
        .agg(
            F.min("vec_id").alias("node"),
            F.count("*").alias("copies"),
            F.first("embedding").alias("embedding"),
        )
    )
    count = distinct_df.count()
    grid = Grid(_fit_principal_axes(distinct_df, count, axes, fit_rows), threshold)
    # Use the longest intervals that still produce enough pairs to keep every task busy.
    length = max(
        count // isqrt(2 * get_shuffle_partitions(vectors.sparkSession)),
        MIN_BLOCKS_PER_INTERVAL * LEAF_SIZE,
    )
    interval_expr = f"(position - 1) div least({length}, greatest({interval_bytes} div (8 * width), 1)) AS interval_no"
    sorted_df = checkpointed(
        _sort_by_grid(distinct_df, grid).selectExpr("*", interval_expr)
    )
    explode_pair_expr = "explode(array_distinct(array(first, second))) AS interval_no"
    pair_intervals_df = find_candidate_interval_pairs(sorted_df, grid).selectExpr(
        "*", explode_pair_expr
    )
    matches_df = checkpointed(
        sorted_df.drop("point")
        .join(pair_intervals_df, [*GROUP_KEY, "interval_no"])
        .repartition(
            get_shuffle_partitions(vectors.sparkSession), *GROUP_KEY, "first", "second"
        )
        .groupBy(*GROUP_KEY, "first", "second")
        .applyInArrow(
            lambda pair: _join_intervals(grid, pair),
            "node long, links long, lowest long",
        )
    )
    link_counts_df = distinct_df.select("digest", "node", "copies").join(
        matches_df.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
    )
    edges_df = matches_df.selectExpr("node AS a", "lowest AS b")
    return with_components(
        hashed_df.select("vec_id", "digest"), "vec_id", link_counts_df, edges_df
    ).selectExpr(
        "vec_id",
        "coalesce(copies - 1, 0) + coalesce(links, 0) AS n_links",
        "component_id",
        "kept",
    )


@dataclass(frozen=True)
class Grid:
    """Orthonormal projection axes, one per column, and the minimum cosine similarity for linking vectors."""

    axes: np.ndarray
    threshold: float

    @property
    def epsilon(self) -> float:
        return sqrt(2 - 2 * self.threshold) + ROUNDING_MARGIN

    def points(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Project vectors onto the axes, truncating or padding them as needed, which never increases a distance."""
        shared_dims = min(unit_vectors.shape[1], len(self.axes))
        return unit_vectors[:, :shared_dims] @ self.axes[:shared_dims]

    def close_blocks(
        self, points: np.ndarray, first: range, second: range
    ) -> Iterator[tuple[range, range]]:
        """Bisect two intervals of points into blocks and yield the pairs whose bounding boxes are within epsilon."""

        @cache
        def get_bounding_box(interval: range) -> tuple[np.ndarray, np.ndarray]:
            return points[interval.start : interval.stop].min(0), points[
                interval.start : interval.stop
            ].max(0)

        stack = [(first, second)]
        while stack:
            first, second = stack.pop()
            (low, high), (other_low, other_high) = get_bounding_box(
                first
            ), get_bounding_box(second)
            gaps = np.maximum(low - other_high, other_low - high).clip(min=0)
            if first[0] >= second[-1] or gaps @ gaps > self.epsilon**2:
                continue
            if len(first) > max(len(second), LEAF_SIZE):
                stack += [
                    (first[: len(first) // 2], second),
                    (first[len(first) // 2 :], second),
                ]
            elif len(second) > LEAF_SIZE:
                stack += [
                    (first, second[: len(second) // 2]),
                    (first, second[len(second) // 2 :]),
                ]
            else:
                yield first, second


def find_candidate_interval_pairs(sorted_df: DataFrame, grid: Grid) -> DataFrame:
    """Return each group's `interval_no` pairs, `first` <= `second`, whose `point` bounding boxes are within epsilon."""
    box_aggs = [
        array(*(agg_func(col(name)[axis]) for axis in range(grid.axes.shape[1]))).alias(
            name
        )
        for name, agg_func in (("low", F.min), ("high", F.max))
    ]
    points_df = sorted_df.selectExpr(
        *GROUP_KEY, "interval_no", "point AS low", "point AS high"
    )
    boxes_df = checkpointed(points_df.groupBy(*GROUP_KEY, "interval_no").agg(*box_aggs))
    max_interval_no = boxes_df.agg(F.max("interval_no")).first()[0] or 0
    spans = [1]
    while spans[-1] * PARTS_PER_INTERVAL <= max_interval_no:
        spans.append(spans[-1] * PARTS_PER_INTERVAL)

    squared_gap = " + ".join(
        f"pow(greatest(a.low[{axis}] - b.high[{axis}], b.low[{axis}] - a.high[{axis}], 0), 2)"
        for axis in range(grid.axes.shape[1])
    )
    pairs_df = boxes_df.filter("interval_no = 0").selectExpr(
        *GROUP_KEY, "interval_no AS first", "interval_no AS second"
    )
    for span in reversed(spans):
        parts_df = boxes_df.groupBy(
            *GROUP_KEY, expr(f"interval_no div {span} AS part")
        ).agg(*box_aggs)
        parent = f"part div {PARTS_PER_INTERVAL}"
        box = "struct(part, low, high)"
        pairs_df = (
            pairs_df.join(
                parts_df.selectExpr(*GROUP_KEY, f"{parent} AS first", f"{box} AS a"),
                [*GROUP_KEY, "first"],
            )
            .join(
                parts_df.selectExpr(*GROUP_KEY, f"{parent} AS second", f"{box} AS b"),
                [*GROUP_KEY, "second"],
            )
            .filter(f"a.part <= b.part AND {squared_gap} <= {grid.epsilon**2}D")
            .selectExpr(*GROUP_KEY, "a.part AS first", "b.part AS second")
        )
    return pairs_df


def _normalize_vectors(embeddings: pa.Array) -> np.ndarray:
    """Return vectors of equal dimension as L2-normalized matrix rows, rescaling first to avoid overflow."""
    matrix = (
        embeddings.flatten().to_numpy().astype(np.float64).reshape(len(embeddings), -1)
    )
    np.ldexp(matrix, -np.frexp(np.abs(matrix).max(1, keepdims=True))[1], out=matrix)
    return np.divide(matrix, np.linalg.norm(matrix, axis=1, keepdims=True), out=matrix)


def _fit_principal_axes(
    distinct_df: DataFrame, rows: int, count: int, fit_rows: int
) -> np.ndarray:
    fraction = min(1.0, fit_rows / max(rows, 1))
    sample_df = (
        distinct_df.select("embedding")
        .sample(fraction=fraction, seed=0)
        .limit(fit_rows)
    )
    sample = sample_df.toArrow()["embedding"].combine_chunks()
    if not len(sample):
        return np.ones((1, 1))
    widths = sample.value_lengths().to_numpy()
    unit_vectors = _normalize_vectors(
        sample.filter(widths == np.bincount(widths).argmax())
    )
    unit_vectors -= unit_vectors.mean(0)
    return (
        np.linalg.eigh(unit_vectors.T @ unit_vectors)
        .eigenvectors[:, ::-1][:, :count]
        .copy()
    )


def _sort_by_grid(distinct_df: DataFrame, grid: Grid) -> DataFrame:
    """Add each vector's projected `point` and its `position` in grid order within its group."""
    axis_count = grid.axes.shape[1]

    def project(embeddings: pa.Array) -> pa.Array:
        widths = embeddings.value_lengths().to_numpy()
        points = np.empty((len(embeddings), axis_count))
        for width in np.unique(widths):
            points[widths == width] = grid.points(
                _normalize_vectors(embeddings.filter(widths == width))
            )
        return list_array(points.ravel(), axis_count * np.arange(len(embeddings) + 1))

    point = arrow_udf(project, "array<double>")("embedding")
    cell_cols = {
        f"cell_{axis}": floor(col("point")[axis] / grid.epsilon)
        for axis in range(axis_count)
    }
    # Projection rounding may differ between task attempts, so checkpoint to keep the sort order consistent.
    points_df = checkpointed(
        distinct_df.drop("digest").withColumns(
            {"width": size("embedding"), "point": point}
        )
    )
    cells_df = points_df.withColumns(cell_cols)
    return running_sums(
        cells_df, GROUP_KEY, [*cell_cols, "node"], keys=cells_df, position="1"
    ).drop(*cell_cols)


def _join_intervals(grid: Grid, pair: pa.Table) -> pa.Table:
    """Join two intervals, or self-join one. Return each linked vector's link count and lowest connected node id."""
    pair = pair.sort_by("position")
    unit_vectors = _normalize_vectors(pair["embedding"].combine_chunks())
    nodes, copies, interval_nos = (
        pair[name].to_numpy() for name in ("node", "copies", "interval_no")
    )
    id_order = np.argsort(nodes)
    indices = np.arange(len(pair))
    links = np.zeros(len(pair), np.int64)
    rank = np.argsort(id_order)
    edges = [(indices, indices)]
    unmerged_count = 0

    intervals = (
        range(*np.searchsorted(interval_nos, [n, n + 1]))
        for n in (interval_nos[0], interval_nos[-1])
    )
    for blocks in grid.close_blocks(grid.points(unit_vectors), *intervals):
        first, second = (slice(block.start, block.stop) for block in blocks)
        is_linked = unit_vectors[first] @ unit_vectors[second].T >= grid.threshold
        if is_linked.any():
            is_linked &= indices[first, None] < indices[second]
            links[first] += is_linked @ copies[second]
            links[second] += copies[first] @ is_linked
            left, right = np.nonzero(is_linked)
            edges.append((rank[first][left], rank[second][right]))
            unmerged_count += len(left)
        if unmerged_count > len(pair):
            edges = [(indices, connected_components(len(pair), *np.hstack(edges)))]
            unmerged_count = 0
    roots = connected_components(len(pair), *np.hstack(edges))
    return pa.table(
        {"node": nodes, "links": links, "lowest": nodes[id_order[roots[rank]]]}
    ).filter(links > 0)
