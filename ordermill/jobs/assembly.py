"""Concatenate a bulk export into one file per run or delivery, for consumers that cannot read part files."""

from pathlib import PurePosixPath

from pyspark.sql import DataFrame, SparkSession

from ordermill.functions.sql import comma_join, literal
from ordermill.jobs.bulk_export import DELIVERIES
from ordermill.operators.skew import shuffle_join
from ordermill.sources.filesystem import HadoopFolder, generate_folder_name
from ordermill.sources.single_files import (
    FILE_STATS_COLUMNS,
    concat_parts,
    compute_file_stats,
)
from ordermill.sources.text_files import (
    MANIFEST,
    read_manifest_parts,
    list_manifest_files,
)

MANIFEST_SCHEMA = "file string, line_count bigint, byte_count bigint, sha256 string"


def assemble_files(
    spark: SparkSession, export_folder: str, output_folder: str
) -> DataFrame:
    """Concatenate the part files of each run or delivery into a single file under `output_folder`.

    Files are named after their partition keys, e.g. `run_id=4.txt`. `_manifest` in the same folder lists each `file`
    with its `line_count`, `byte_count` and `sha256`, as JSON Lines. Returns `file` and `fault` for the files that could
    not be assembled because a part is missing or truncated, or the file name is already in use.

    A file only gets its final name once it is complete. The job is safe to rerun after an interruption or after a part
    has been repaired: it keeps the existing files and adds the missing ones.
    """
    export_dir = HadoopFolder(spark, export_folder)
    output_dir = HadoopFolder(spark, output_folder)
    staging_name = f"_draft_{generate_folder_name(0)}"
    parts_path = (
        f"{export_dir.location}/{DELIVERIES}"
        if export_dir.exists(DELIVERIES)
        else export_dir.location
    )
    file_name_expr = f"concat(if(subfolder = '', {literal(PurePosixPath(parts_path).stem)}, subfolder), '.txt') AS file"
    try:
        results_df = concat_parts(
            read_manifest_parts(spark, parts_path).selectExpr("*", file_name_expr),
            output_dir.location,
            output_dir.path(staging_name),
        )
    finally:
        output_dir.remove_if_own(staging_name)
    new_files_df = results_df.filter("fault IS NULL").join(
        _manifest(spark, output_folder), "file", "left_anti"
    )
    if not output_dir.exists(MANIFEST) or not new_files_df.isEmpty():
        new_files_df.select("file", *FILE_STATS_COLUMNS).write.mode("append").json(
            output_dir.path(MANIFEST)
        )
    return results_df.filter("fault IS NOT NULL").select("file", "fault")


def verify_files(spark: SparkSession, folder: str) -> DataFrame:
    """Re-read every file in the manifest written by `assemble_files` and verify it, as a consumer would.

    Returns `file`, its actual `line_count`, `byte_count` and `sha256`, and `is_intact`, which is true if these match
    the manifest.
    """
    if not list_manifest_files(spark, folder):
        raise FileNotFoundError(f"{folder} has no manifest")
    stats_struct = f"struct({comma_join(FILE_STATS_COLUMNS)})"
    expected_df = _manifest(spark, folder).selectExpr(
        "file", f"{stats_struct} AS stated"
    )
    comparison_df = shuffle_join(
        compute_file_stats(expected_df, HadoopFolder(spark, folder).location),
        expected_df,
        ["file"],
    )
    return comparison_df.selectExpr(
        "file", *FILE_STATS_COLUMNS, f"{stats_struct} = stated AS is_intact"
    )


def _manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read and deduplicate the manifest, since an interrupted write can leave duplicate rows."""
    return (
        spark.read.schema(MANIFEST_SCHEMA)
        .json(list_manifest_files(spark, folder))
        .distinct()
    )
