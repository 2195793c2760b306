"""Shared streaming components: the base job class, state store settings, and an upsert table."""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from ordermill.functions.sql import comma_join
from ordermill.session import scoped_settings
from ordermill.sources.warehouse import Table, Warehouse

STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
BATCHES_PER_COMPACTION = 50


class StreamJob(ABC):
    """A streaming job that stores its checkpoints and output under `location` and resumes from there on restart."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location

    @abstractmethod
    def start(self, source: DataFrame) -> list[StreamingQuery]:
        """Start the job's queries on a streaming DataFrame."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output for all input processed so far."""

    def _launch(
        self, writer: DataStreamWriter, query_name: str = "main"
    ) -> StreamingQuery:
        with scoped_settings(self.spark, STATE_STORE_SETTINGS):
            return writer.option(
                "checkpointLocation", f"{self.location}/checkpoints/{query_name}"
            ).start()


class UpsertTable:
    """A merge-on-read table that micro-batches upsert into by key.

    Each batch appends only its changed rows and readers take the latest row per key, so unchanged rows add no write
    cost and replaying a batch is idempotent. Periodic compaction drops superseded rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: str,
        key: Sequence[str],
        batches_per_compaction: int = BATCHES_PER_COMPACTION,
    ):
        self._table = Table("updates", f"{schema}, batch_id bigint")
        self._warehouse = Warehouse(spark, location, [self._table])
        self._key = key
        self._batches_per_compaction = batches_per_compaction

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        with self._warehouse.transaction() as txn:
            txn.append(
                self._table, batch_df.selectExpr("*", f"{batch_id}L AS batch_id")
            )
        if self._warehouse.batch_count(self._table) >= self._batches_per_compaction:
            with self._warehouse.transaction() as txn:
                txn.replace(self._table, self._latest())

    def updated_by(self, aggregated_df: DataFrame) -> DataStreamWriter:
        """Return a writer that upserts the results of a streaming aggregation into this table."""
        return aggregated_df.writeStream.outputMode("update").foreachBatch(self.update)

    def rows(self) -> DataFrame:
        return self._latest().drop("batch_id")

    def _latest(self) -> DataFrame:
        value_cols = comma_join(
            name for name in self._table.columns if name not in self._key
        )
        grouped = self._warehouse.read(self._table).groupBy(*self._key)
        return grouped.agg(
            expr(f"max_by(struct({value_cols}), batch_id) AS latest")
        ).select(*self._key, "latest.*")
