"""Replay quarantined lines to complete their stored records after the missing tags have been added to the layout.

The quarantine stores each rejected line in full, with its error offset. Everything before that offset is already
stored, so a replay does not read or rewrite the source files or the existing segments.
"""

from itertools import batched
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from ordermill.config.layout import Layout
from ordermill.config.rows import ConfigError
from ordermill.functions.sql import is_in
from ordermill.jobs.maintenance import detach_partitions
from ordermill.jobs.saved_views import save_views, load_saved_layout
from ordermill.operators.decoding import (
    RECORD_KEY,
    UNKNOWN_TAG,
    extract_decode_errors,
    explode_segments,
    split_lines,
    with_decode_errors,
)
from ordermill.session import run_concurrently
from ordermill.sources.scratch import checkpointed
from ordermill.sources.store import LAYOUT, REJECTS, SEGMENTS, VIEWS, Store
from ordermill.sources.warehouse import Transaction

SHARDS_PER_COMMIT = 1_000

# The count and total length of the segments that start before a line's previous error offset.
_PARSED_PREFIX_EXPR = """aggregate(raws, struct(0 AS segments, 0 AS chars), (read, raw) ->
    if(read.chars < start_offset, struct(read.segments + 1 AS segments, read.chars + length(raw) AS chars), read))"""


class ReplayResult(NamedTuple):
    """Counts of segments added, lines recovered, and replayed lines that remain quarantined."""

    added_segments: int = 0
    recovered_lines: int = 0
    still_faulty_lines: int = 0


def replay_rejects(
    spark: SparkSession,
    store_location: str,
    layout: Layout,
    shards_per_commit: int = SHARDS_PER_COMMIT,
) -> ReplayResult:
    """Resume parsing every quarantined line that failed on an unknown tag that `layout` now defines.

    Afterwards, the segments and quarantine match a fresh load with this layout, and saved views use it. The layout
    may add tags, but is rejected if it is found to change the boundaries of stored segments.

    The quarantine is processed in batches of shards. Each batch commits its new segments and quarantine updates
    atomically, so a restart neither loses nor duplicates segments, and the replay is idempotent.
    """
    store = Store(spark, store_location)
    totals = ReplayResult()
    if store.shards(LAYOUT):
        _update_layout(store, layout)
    is_replayable = f"reason = '{UNKNOWN_TAG}' AND {is_in('tag', layout.tags)}"
    for shard_batch in batched(sorted(store.shards(REJECTS)), shards_per_commit):
        with store.transaction() as txn:
            rejects = detach_partitions(
                store,
                txn,
                REJECTS,
                set(shard_batch),
                lambda df: df.filter(is_replayable),
            )
            if rejects is not None:
                batch_result = _resume_parsing(
                    txn,
                    rejects.filter(is_replayable),
                    rejects.filter(f"NOT ({is_replayable})"),
                    layout,
                )
                totals = ReplayResult(*map(sum, zip(totals, batch_result)))
    return totals


def _update_layout(store: Store, layout: Layout) -> None:
    widths = {segment.tag: segment.width for segment in layout.segments}
    if changed_tags := [
        old.tag
        for old in load_saved_layout(store).segments
        if widths.get(old.tag) != old.width
    ]:
        raise ConfigError(
            f"the layout drops or resizes the stored segments {', '.join(changed_tags)}"
        )
    save_views(store, store.read(VIEWS, shards=[]), layout)


def _resume_parsing(
    txn: Transaction,
    replayable_rejects: DataFrame,
    other_rejects: DataFrame,
    layout: Layout,
) -> ReplayResult:
    """Append the segments from the previous error offset on. Quarantine `other_rejects` and lines that fail again."""
    parsed_lines = with_decode_errors(
        split_lines(
            replayable_rejects.select(*RECORD_KEY, "line", "start_offset"), layout
        ),
        layout,
    )
    decoded_lines = checkpointed(
        parsed_lines.selectExpr("*", f"{_PARSED_PREFIX_EXPR} AS stored")
    )
    misaligned_count, *metrics = decoded_lines.selectExpr(
        "count_if(stored.chars != start_offset)",
        "sum(size(raws) - stored.segments)",
        "count_if(fault IS NULL)",
        "count(fault)",
    ).first()
    if misaligned_count:
        raise ConfigError(
            f"the layout cuts the stored segments of {misaligned_count} lines otherwise; load their files again"
        )
    new_segments = explode_segments(decoded_lines, layout, keep=["stored"]).filter(
        "seg_no > stored.segments"
    )
    new_rejects = extract_decode_errors(
        decoded_lines, layout, [*RECORD_KEY, "line"]
    ).select(*REJECTS.columns)
    run_concurrently(
        replayable_rejects.sparkSession,
        lambda: txn.append(SEGMENTS, new_segments),
        lambda: txn.append(REJECTS, other_rejects.unionByName(new_rejects)),
    )
    return ReplayResult(*metrics)
