"""Persist business views in the store, along with the layout that defines their columns."""

from pyspark.sql import DataFrame

from ordermill.config.layout import OPENING_TAG, Layout
from ordermill.config.rows import ConfigError, collect_config_rows
from ordermill.operators.views import (
    register_segment_tables,
    register_views,
    segment_table_name,
)
from ordermill.sources.store import LAYOUT, VIEWS, Store
from ordermill.sources.tables import create_local_df


def save_views(store: Store, definitions: DataFrame, layout: Layout) -> DataFrame:
    """Save view definitions (`view_no`, `view_name`, `tags`) in `view_no` order.

    A definition is rejected if it uses a tag missing from the layout, or if its name conflicts (case-insensitively)
    with another view or a segment table. Return the `view_no`, `view_name` and `reason` of each rejected definition;
    valid definitions are still saved. Saving an existing definition again is a no-op, not a rejection.
    """
    with store.transaction() as txn:
        saved_views = [
            (row.view_no, row.view_name, row.tags)
            for row in collect_config_rows(store.read(VIEWS), "the saved views")
        ]
        if missing_tags := {tag for _, _, tags in saved_views for tag in tags} - set(
            layout.tags
        ):
            raise ConfigError(
                f"saved views need segments that this layout lacks: {', '.join(sorted(missing_tags))}"
            )
        used_names = {name.lower() for _, name, _ in saved_views} | set(
            map(segment_table_name, layout.tags)
        )
        accepted, rejected = [], []
        for row in sorted(
            collect_config_rows(definitions, "the view definitions"),
            key=lambda row: row.view_no,
        ):
            view = (row.view_no, row.view_name, sorted(set(row.tags) - {OPENING_TAG}))
            if unknown_tags := [tag for tag in view[2] if tag not in layout.tags]:
                rejected.append(
                    (*view[:2], f"the layout has no segment {', '.join(unknown_tags)}")
                )
            elif row.view_name.lower() not in used_names:
                used_names.add(row.view_name.lower())
                accepted.append(view)
            elif view not in saved_views:
                rejected.append((*view[:2], "the name is taken"))
        if accepted:
            txn.append(
                VIEWS, create_local_df(store.spark, accepted, VIEWS.schema).coalesce(1)
            )
        if not store.shards(LAYOUT) or load_saved_layout(store) != layout:
            txn.replace(
                LAYOUT,
                create_local_df(
                    store.spark, layout.table_rows(), LAYOUT.schema
                ).coalesce(1),
            )
    return create_local_df(
        store.spark, rejected, "view_no bigint, view_name string, reason string"
    )


def load_saved_layout(store: Store) -> Layout:
    if not store.shards(LAYOUT):
        raise ConfigError(f"{store.location} has no saved views")
    return Layout.from_table(store.read(LAYOUT))


def open_views(
    store: Store,
    segments: DataFrame | None = None,
    only_in: str | None = None,
    gather_once: bool = False,
) -> dict[str, list[str]]:
    """Register the saved views and segment tables for SQL in this session, and return each view's tags by view name.

    They read from `segments` if given, otherwise from the runs currently in the store. If `only_in` is set, only those
    whose names appear in that text are registered. See `register_views` for `gather_once`.
    """

    def is_needed(name: str) -> bool:
        return only_in is None or name.lower() in only_in.lower()

    layout = load_saved_layout(store)
    segments = store.segments() if segments is None else segments
    saved_views = sorted(collect_config_rows(store.read(VIEWS), "the saved views"))
    tags_by_view = {
        row.view_name: row.tags for row in saved_views if is_needed(row.view_name)
    }
    register_segment_tables(
        segments,
        layout,
        [tag for tag in layout.tags if is_needed(segment_table_name(tag))],
    )
    register_views(segments, layout, tags_by_view, gather_once)
    return tags_by_view
