"""Replay a stored table through a streaming job for backfills or testing."""

from pyspark.sql import DataFrame

from ordermill.session import scoped_settings, get_shuffle_partitions
from ordermill.sources.filesystem import HadoopFolder
from ordermill.sources.scratch import generate_scratch_path
from ordermill.streaming.job import StreamJob


def replay(
    df: DataFrame, job: StreamJob, batches_per_start: tuple[int, ...] = (2, 1)
) -> DataFrame:
    """Stream `df` through the job in micro-batches and return the job's result.

    The job is started once per entry of `batches_per_start` and stopped after that many batches. Rows are assigned
    to batches round-robin, so each batch contains late data relative to the previous one.
    """
    spark = df.sparkSession
    folder = HadoopFolder(spark, generate_scratch_path(spark, "replay"))
    batched_df = df.selectExpr(
        "*", f"pmod(monotonically_increasing_id(), {sum(batches_per_start)}) AS batch"
    )
    batched_df.write.partitionBy("batch").parquet(f"{folder.location}/held")
    folder.create("landed")
    source = spark.readStream.schema(df.schema).parquet(
        f"{folder.location}/landed", recursiveFileLookup=True
    )

    # Each shuffle partition keeps a state store permanently, so cap the count at the number of cores for small tables.
    num_partitions = min(
        get_shuffle_partitions(spark),
        max(spark.sparkContext.defaultParallelism, df.rdd.getNumPartitions()),
    )
    batch_numbers = iter(range(sum(batches_per_start)))
    for batch_count in batches_per_start:
        with scoped_settings(spark, {"spark.sql.shuffle.partitions": num_partitions}):
            queries = job.start(source)
        try:
            for _ in range(batch_count):
                batch_number = next(batch_numbers)
                if folder.exists(f"held/batch={batch_number}"):
                    folder.publish(
                        f"held/batch={batch_number}", f"landed/{batch_number}"
                    )
                for query in queries:
                    query.processAllAvailable()
        finally:
            for query in queries:
                query.stop()
    return job.result()
