"""Bounded sampling of labelled documents for classifier training."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast

from ordermill.sources.scratch import checkpointed

HASH_BUCKETS = 1 << 40


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Return `doc_id`, `text` and `label` for up to `max_rows` labelled ids, taking those with the lowest hashes.

    Labels other than 0 and 1, and labels with a null id or no matching document, are ignored. If an id has conflicting
    labels, 1 takes precedence.
    """
    valid_labels_df = labels.filter(
        "doc_id IS NOT NULL AND label IN (0, 1)"
    ).selectExpr(
        "doc_id",
        "int(label) AS label",
        f"pmod(xxhash64(bigint(doc_id)), {HASH_BUCKETS}) AS draw",
    )
    # Pre-filter by hash so that each task does not send its own `max_rows` candidates to the final sort.
    hash_cutoff = HASH_BUCKETS * (2 * max_rows + 100) // max(valid_labels_df.count(), 1)
    sample_df = (
        valid_labels_df.filter(f"draw <= {hash_cutoff}")
        .groupBy("draw", "doc_id")
        .agg(F.max("label").alias("label"))
        .orderBy("draw", "doc_id")
        .limit(max_rows)
    )
    return docs.select("doc_id", "text").join(
        broadcast(checkpointed(sample_df.drop("draw"))), "doc_id"
    )
