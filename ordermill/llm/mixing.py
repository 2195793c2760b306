"""Mix sources to target weights using systematic sampling (Madow, "On the theory of systematic sampling, II", 1949).

A document's expected number of copies is its source's target divided by the source's size. A running sum of expected
copies is computed per source and shifted by one random offset, and a document is emitted once for each integer the sum
crosses at that document. Each document therefore gets its expected copies, rounded up or down. Documents are summed in
descending size order, so rounding errors cancel and a source misses its target by less than its largest document.
"""

from math import inf

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, regexp_count, struct

from ordermill.llm.columns import unique_column_name
from ordermill.operators.ordering import running_sums
from ordermill.operators.skew import lookup_join
from ordermill.sources.scratch import checkpointed

# Fixed-point scale for expected copies, so that their sums do not depend on how rows are partitioned.
UNIT = 10**15
# Null-safe join key: two such structs compare equal even if their source is null.
SOURCE_KEY = "struct(source) AS source_key"


def word_count(text_column: str = "text") -> Column:
    """Count the words separated by ASCII whitespace in the full text, or 0 for null. A typical `size` for a mix."""
    return coalesce(regexp_count(text_column, lit(r"[^\x20\x09-\x0D]+")), lit(0)).cast(
        "long"
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_repeats: float = 3.0,
    seed: int = 0,
) -> DataFrame:
    """Emit each document as many times as `plan_mix` specifies, with a 1-based `copy_no`."""
    planned = _build_mix_plan(docs, weights, share, max_repeats, seed)
    temp_column = unique_column_name(docs, "copies")
    exploded = planned.filter("copies > 0").selectExpr(
        "row.*", f"explode(sequence(1, copies)) AS {temp_column}"
    )
    return exploded.withColumn("copy_no", col(temp_column)).drop(temp_column)


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_repeats: float = 3.0,
    seed: int = 0,
) -> DataFrame:
    """Add each document's number of `copies` in the mix, and the `source_size` and `target` of its source.

    `docs` has `doc_id`, `source` and a `size`, such as its `word_count`. `weights` has a `weight` per `source`; see
    `compute_source_targets`. Sampling depends only on the rows and `seed`. Rows are shuffled once, into evenly sized
    partitions regardless of source skew. They are read several times, so persist sizes that are expensive to compute.

    Null is a valid source and a valid id. A null or negative size counts as 0. Ties in size are broken by a seeded hash
    of the id and, if the column exists, `text`. Duplicate rows count as separate documents.
    """
    planned = _build_mix_plan(docs, weights, share, max_repeats, seed)
    temp_column = unique_column_name(docs, "plan")
    output_columns = ["source_size", "target", "copies"]
    unpacked = planned.select("row.*", struct(*output_columns).alias(temp_column))
    return unpacked.withColumns(
        {name: col(temp_column)[name] for name in output_columns}
    ).drop(temp_column)


def compute_source_targets(
    sources: DataFrame, share: float = 1.0, max_repeats: float = 3.0
) -> DataFrame:
    """Add `target` to `sources`, which has one row per source with its `source_size` and `weight`.

    A budget of `share` times the total size is allocated by weight. Each target is capped at `max_repeats` times its
    source's size, and the excess is redistributed until none exceeds its cap. If all are capped, the mix falls short of
    the budget. A source whose weight is null or not a finite positive number gets a target of 0.
    """
    if not (0 <= share < inf and 0 <= max_repeats <= 1_000):
        raise ValueError(
            "the share must not be negative, and a document can be repeated 0 to 1,000 times"
        )
    weight = "if(weight > 0 AND weight < double('inf'), double(weight), 0)"
    cap = f"{max_repeats}D * source_size"
    sources = checkpointed(sources)
    size_per_weight = 0.0
    prev_num_capped = -1
    while True:
        is_capped = f"{size_per_weight}D * {weight} >= {cap}"
        num_capped, remaining_budget, uncapped_weight = sources.selectExpr(
            f"count_if({is_capped})",
            f"{share}D * sum(source_size) - {max_repeats}D * sum(if({is_capped}, source_size, 0))",
            # Sum as decimals so that the result does not depend on row order.
            f"double(sum(CAST(if({is_capped}, 0, {weight}) AS DECIMAL(38, 18))))",
        ).first()
        if num_capped <= prev_num_capped or not uncapped_weight:
            return sources.withColumn(
                "target", expr(f"least({cap}, {size_per_weight}D * {weight})")
            )
        size_per_weight = remaining_budget / uncapped_weight
        prev_num_capped = num_capped


def _build_mix_plan(
    docs: DataFrame, weights: DataFrame, share: float, max_repeats: float, seed: int
) -> DataFrame:
    """Return each document as a `row` struct, along with its `copies`, `source_size` and `target`."""
    text_hash_arg = ", text" if "text" in map(str.lower, docs.columns) else ""
    rows = docs.selectExpr(
        "struct(*) AS row",
        SOURCE_KEY,
        "-greatest(bigint(size), 0) AS falling_size",
        f"xxhash64({seed}L, bigint(doc_id){text_hash_arg}) AS draw",
    )
    source_sizes = rows.groupBy("source_key").agg(
        expr("-sum(falling_size) AS source_size")
    )
    source_weights = weights.groupBy(expr(SOURCE_KEY)).agg(
        F.max("weight").alias("weight")
    )
    targets = compute_source_targets(
        source_sizes.join(source_weights, "source_key", "left"), share, max_repeats
    ).selectExpr(
        "source_key",
        "source_size",
        "target",
        f"CAST(least(target / greatest(source_size, 1), {max_repeats}D) * {UNIT} AS DECIMAL(20)) AS expected",
        f"pmod(xxhash64({seed}L, source_key), {UNIT}) AS offset",
    )
    with_targets = lookup_join(rows, targets, ["source_key"], ["draw"])
    cumulative = running_sums(
        with_targets,
        ["source_key"],
        ["falling_size", "draw"],
        keys=rows,
        reached="expected",
    )
    copies_expr = (
        f"(offset + reached) div {UNIT} - (offset + reached - expected) div {UNIT}"
    )
    return cumulative.selectExpr(
        "row", "source_size", "target", f"int({copies_expr}) AS copies"
    )
