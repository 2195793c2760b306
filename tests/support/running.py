"""Running queries and keeping what the tests want to know about them."""

from collections import defaultdict
from collections.abc import Callable, Iterable
from concurrent.futures import Future, ThreadPoolExecutor
from typing import NamedTuple

import pyarrow as pa
import pytest
from pyspark.sql import DataFrameWriter, SparkSession
from pyspark.sql.classic.dataframe import DataFrame

from ordermill.plans.catalogue import all_queries
from ordermill.session import scoped_settings

PARALLEL_QUERIES = 4
# Spark would merge small tables into one partition, and so hide mistakes at the borders between partitions.
NO_COALESCE_SETTINGS = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


class QueryRun(NamedTuple):
    """A query's rows, and the physical plans of its result and of everything it checkpointed or wrote on the way."""

    result: pa.Table
    plans: str


class QueryRunner:
    """Runs each query once on one folder. On small tables planning is most of the work, so several run at a time."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self._spark = spark
        self._data_dir = data_dir
        self._runs: dict[str, Future[QueryRun]] = {}

    def __call__(self, name: str) -> QueryRun:
        self.prepare([name])
        return self._runs[name].result()

    def prepare(self, names: Iterable[str]) -> None:
        steps = defaultdict(list)

        def noting(action: Callable, rows_of: Callable[..., DataFrame]) -> Callable:
            def act(owner, *args, **options):
                steps[rows_of(owner).sparkSession].append(rows_of(owner))
                return action(owner, *args, **options)

            return act

        def run(name: str, session: SparkSession) -> QueryRun:
            with scoped_settings(session, NO_COALESCE_SETTINGS):
                rows = all_queries()[name](session, self._data_dir)
                result = rows.toArrow()
            plans = (
                step._jdf.queryExecution().executedPlan().toString()
                for step in [*steps[session], rows]
            )
            return QueryRun(result, "\n".join(plans))

        # PySpark sets up `foreachBatch` on first use, and not in a thread-safe way, so streams take turns.
        batches = ThreadPoolExecutor(PARALLEL_QUERIES)
        streams = ThreadPoolExecutor(1)
        with pytest.MonkeyPatch.context() as patch, batches, streams:
            patch.setattr(
                DataFrame, "checkpoint", noting(DataFrame.checkpoint, lambda rows: rows)
            )
            for write in (
                DataFrameWriter.parquet,
                DataFrameWriter.text,
                DataFrameWriter.csv,
                DataFrameWriter.json,
            ):
                patch.setattr(
                    DataFrameWriter,
                    write.__name__,
                    noting(write, lambda writer: writer._df),
                )
            for name in sorted(set(names) - set(self._runs)):
                pool = streams if name.startswith("stream_") else batches
                self._runs[name] = pool.submit(run, name, self._spark.newSession())
