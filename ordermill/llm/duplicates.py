"""The final step of every deduplication: assign each row to a cluster, given edges between distinct contents."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col

from ordermill.operators.graphs import connected_components
from ordermill.operators.skew import salted_join, shuffle_join


def with_components(
    df: DataFrame, id_column: str, representatives: DataFrame, edges: DataFrame
) -> DataFrame:
    """Add `component_id`, the lowest ID in the row's connected component, and `kept`, whether the row has that ID.

    Rows with the same `digest` are exact duplicates, and a row with a null digest is its own component.
    `representatives` has one row per digest, with the lowest ID among its duplicates as `node`; its other columns are
    also added to the output. `edges` connects nodes `a` and `b`.
    """
    components = connected_components(edges).select("node", "lowest")
    digest_components = shuffle_join(representatives, components, ["node"], "left")
    component_id = coalesce("lowest", "node", id_column)
    return (
        salted_join(df, digest_components, ["digest"], [id_column], "left")
        .withColumns(
            {
                "component_id": component_id,
                "kept": component_id.eqNullSafe(col(id_column)),
            }
        )
        .drop("digest", "node", "lowest")
    )
