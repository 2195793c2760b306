"""Working space that outlives any executor, inside the shared folder named by `spark.checkpoint.dir`."""

import tempfile
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from ordermill.config.rows import ConfigError
from ordermill.sources.filesystem import escape_glob


def generate_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch folder path without creating the folder."""
    return f"{_get_checkpoint_root(spark)}/{prefix}-{uuid4().hex[:12]}"


def checkpointed(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame and truncate its lineage with a reliable checkpoint, which survives executor loss."""
    _get_checkpoint_root(rows.sparkSession)
    return rows.checkpoint()


def stored(rows: DataFrame, prefix: str) -> DataFrame:
    """Like `checkpointed`, but materialize as Parquet for compression, cheap counts and column pruning."""
    folder = generate_scratch_path(rows.sparkSession, prefix)
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(escape_glob(folder))


def _get_checkpoint_root(spark: SparkSession) -> str:
    """Return the checkpoint folder, setting it on first use. `spark.checkpoint.dir` is optional only in local mode."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if sc.getCheckpointDir() is None:
        if configured_dir is None and sc.master.partition("[")[0] != "local":
            raise ConfigError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="ordermill-"))
    return (configured_dir or sc.getCheckpointDir()).rstrip("/")
