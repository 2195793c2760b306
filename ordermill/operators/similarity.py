"""Fuzzy string matching by edit distance, without an all-pairs comparison."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from ordermill.operators.skew import salted_join
from ordermill.sources.scratch import checkpointed


def find_fuzzy_matches(
    texts_df: DataFrame, blocking_cols: Sequence[str], max_edits: int
) -> DataFrame:
    """Return all pairs `text_a` < `text_b` in a block whose Levenshtein distance, `edits`, is at most `max_edits`.

    `texts_df` must contain `blocking_cols` and `text`. Uses the symmetric delete algorithm: two strings within k edits
    can be reduced to a common string by at most k deletions each, so an equi-join on their deletion variants finds
    every pair, regardless of block size.
    """
    distinct_texts_df = texts_df.select(*blocking_cols, "text").distinct()
    multi_text_blocks_df = (
        texts_df.groupBy(*blocking_cols)
        .agg(expr("min(text) != max(text) AS varied"))
        .filter("varied")
    )
    candidates_df = salted_join(
        distinct_texts_df, multi_text_blocks_df, blocking_cols, ["text"], "left_semi"
    )

    variants_expr = "array(text)"
    for _ in range(max_edits):
        # Deleting at the index past the last character is a no-op, which retains the variants with fewer deletions.
        single_deletions = "transform(sequence(0, length(form)), at -> concat(left(form, at), substr(form, at + 2)))"
        variants_expr = f"array_distinct(flatten(transform({variants_expr}, form -> {single_deletions})))"
    variants_df = checkpointed(
        candidates_df.selectExpr("*", f"explode({variants_expr}) AS shortened")
    )
    left_df, right_df = (
        variants_df.withColumnRenamed("text", f"text_{side}") for side in "ab"
    )
    return (
        salted_join(left_df, right_df, [*blocking_cols, "shortened"], ["text_a"])
        .filter("text_a < text_b")
        .selectExpr(
            *blocking_cols, "text_a", "text_b", "levenshtein(text_a, text_b) AS edits"
        )
        .filter(f"edits <= {max_edits}")
        .distinct()
    )
