"""Synthetic test data and naive reference implementations of steps shared by several operators."""

from collections.abc import Iterable, Sequence
from random import Random

from pyspark.sql import DataFrame, SparkSession

from ordermill.sources.tables import create_local_df

SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo zu ön ça".split()
EDGE_CASE_TEXTS = [None, "", " \t\r\n", "x", "\x00", "Ünï ▁ ﬁ 漢字 😀  ", "a" * 5_000]


def random_words(rng: Random, num_words: int) -> list[str]:
    return [
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    ]


def random_text(rng: Random, num_words: int) -> str:
    return " ".join(random_words(rng, num_words))


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return create_local_df(spark, rows, "doc_id bigint, text string")


def with_conflicting_columns(df: DataFrame, column_names: str) -> DataFrame:
    """Add columns that collide with an operator's internal or output columns, plus one with a dot in its name."""
    return df.selectExpr(
        "*", *(f"'given' AS `{name}`" for name in [*column_names.split(), "a.b"])
    )


def compute_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    component_by_node = {node: {node} for node in nodes}
    for src, dst in edges:
        if component_by_node[src] is not component_by_node[dst]:
            merged = component_by_node[src] | component_by_node[dst]
            component_by_node.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in component_by_node.items()}


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
