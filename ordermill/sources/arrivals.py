"""Detection of inbox files that are ready to load, while senders may still be writing others."""

import time
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from ordermill.functions.sql import any_of, literal
from ordermill.sources.inbox import Inbox, create_inbox_from_listing
from ordermill.sources.scratch import checkpointed
from ordermill.sources.tables import create_local_df
from ordermill.sources.task_files import list_files

_FILE_STATE_COLUMNS = ["location", "size", "modified_at"]


@dataclass(frozen=True)
class ReadinessPolicy:
    """Rules for deciding when a file is complete.

    Its size and modification time must match the previous poll and have been stable for `quiet_seconds`. If
    `marker_suffix` is set, readiness depends only on a marker file `name + marker_suffix`, which must not be older
    than the data file. Marker files and files ending in one of the `draft_suffixes`, such as `.part`, are never loaded.
    """

    quiet_seconds: float = 0
    marker_suffix: str | None = None
    draft_suffixes: tuple[str, ...] = ()


class InboxWatcher:
    """Polls a folder for complete files. Per-file state stays on the executors.

    The quiet period is measured with the watcher's own `clock`, since a sender's clock may be skewed and a copied
    file can keep its original modification time. State does not survive a restart, so the quiet period then starts
    over for every file.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        readiness: ReadinessPolicy = ReadinessPolicy(),
        clock: Callable[[], float] = time.monotonic,
    ):
        self._spark = spark
        self._folder = folder
        self._readiness = readiness
        self._clock = clock
        self._sightings = create_local_df(
            spark,
            [],
            "location string, size bigint, modified_at timestamp, since double",
        )

    def look(self) -> Inbox:
        """Poll the folder and return all complete files, including those returned by earlier polls."""
        is_temp_file = any_of(
            f"endswith(location, {literal(suffix)})"
            for suffix in self._readiness.draft_suffixes
        )
        poll_start = self._clock()
        listing = list_files(self._spark, self._folder).filter(f"NOT {is_temp_file}")
        if self._readiness.marker_suffix:
            return create_inbox_from_listing(
                _filter_files_with_marker(listing, self._readiness.marker_suffix)
            )
        file_states = checkpointed(
            listing.join(self._sightings, _FILE_STATE_COLUMNS, "left")
        )
        self._sightings = file_states.fillna({"since": self._clock()})
        return create_inbox_from_listing(
            file_states.filter(
                f"since <= {poll_start - self._readiness.quiet_seconds}D"
            )
        )

    def has_changed(self, inbox: Inbox) -> bool:
        """Return whether any file in `inbox` has been modified or removed since it was polled."""
        snapshot = inbox.files.withColumnRenamed("arrived_at", "modified_at")
        return not snapshot.join(
            list_files(self._spark, self._folder), _FILE_STATE_COLUMNS, "left_anti"
        ).isEmpty()


def _filter_files_with_marker(listing: DataFrame, suffix: str) -> DataFrame:
    is_marker = f"endswith(location, {literal(suffix)})"
    markers = listing.filter(is_marker).selectExpr(
        f"left(location, length(location) - {len(suffix)}) AS location",
        "modified_at AS announced_at",
    )
    return (
        listing.filter(f"NOT {is_marker}")
        .join(markers, "location")
        .filter("announced_at >= modified_at")
    )
