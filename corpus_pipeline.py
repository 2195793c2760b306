"""Corpus preprocessing pipeline: five sequential stages that turn raw documents into SentencePiece ids.

Each stage takes the session, the documents and the data directory, which contains the labels and the benchmark. All
stages but the last preserve the input columns. Documents with null or empty text are kept, unless the toxicity model
rejects the empty text, and encode to no pieces. Duplicate rows are kept or dropped together. Rows with a null id can be
filtered as toxic or contaminated, but are excluded from deduplication, which orders by id. Texts are scored and encoded
without truncation, every stage accepts an empty DataFrame, and extra columns pass through unchanged regardless of their
names.

Stages that use Python workers set `ARROW_BATCH_SETTING` on the session, because it must still be in effect when their
output is written. `run` restores the previous value.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from ordermill.llm.columns import unique_column_name
from ordermill.llm.decontamination import drop_contaminated
from ordermill.llm.line_dedup import remove_repeated_chunks
from ordermill.llm.minhash_dedup import drop_near_duplicates
from ordermill.llm.queries import as_pieces, read_table, train_toxicity_model
from ordermill.llm.signatures import MinHash
from ordermill.llm.toxicity import drop_toxic
from ordermill.session import scoped_settings
from ordermill.sources.scratch import stored
from ordermill.sources.tables import repartition_if_few_splits

# Cap the batch size: Python workers and Arrow buffers retain the memory of their largest batch across stages.
ARROW_BATCH_SETTING = ("spark.sql.execution.arrow.maxBytesPerBatch", "4m")


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labels in `sf_dir`."""
    spark.conf.set(*ARROW_BATCH_SETTING)
    return drop_toxic(docs, train_toxicity_model(spark, sf_dir))


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate passages, update `n_chars` if present, and drop documents that become empty as a result."""
    spark.conf.set(*ARROW_BATCH_SETTING)
    removed_count_col = unique_column_name(docs, "n_removed_lines")
    is_unchanged = col(removed_count_col) == 0
    deduped_df = remove_repeated_chunks(docs, count_column=removed_count_col).filter(
        is_unchanged | (col("text") != "")
    )
    if "n_chars" in docs.columns:
        deduped_df = deduped_df.withColumn(
            "n_chars", when(is_unchanged, col("n_chars")).otherwise(length("text"))
        )
    return deduped_df.drop(removed_count_col)


def minhash_near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (at least 80% similarity on five-word shingles)."""
    spark.conf.set(*ARROW_BATCH_SETTING)
    return drop_near_duplicates(docs, MinHash(shingle_words=5, similarity=0.8))


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which benchmark passages make up at least 5% of the words."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def sentence_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document with a sampled segmentation and verify the encode/decode round trip."""
    spark.conf.set(*ARROW_BATCH_SETTING)
    return as_pieces(docs)


STAGES = [
    ("toxicity", toxicity),
    ("line_dedup", line_dedup),
    ("minhash_near_dedup", minhash_near_dedup),
    ("decontamination", decontamination),
    ("sentence_pieces", sentence_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    with scoped_settings(spark, dict([ARROW_BATCH_SETTING])):
        for name, stage in STAGES:
            docs = stored(
                stage(spark, repartition_if_few_splits(docs, "doc_id"), sf_dir), name
            )
    return docs
