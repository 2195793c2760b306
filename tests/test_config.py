"""Tests for configuration validation, which runs before any data is processed."""

from dataclasses import replace

import pytest

from ordermill.config import rows
from ordermill.config.layout import Field, Layout, Segment
from ordermill.config.lookups import Carrier, CarrierRegistry
from ordermill.config.mapping import Candidate, FieldMapping, FieldRule
from ordermill.config.rows import ConfigError
from ordermill.operators.masking import address_fields
from ordermill.operators.views import business_view


def make_layout_row(
    tag: str,
    field_no: int,
    field: str,
    start: int = 0,
    width: int = 2,
    min_count: int | None = 0,
) -> tuple:
    return (tag, "name", field_no, field, start, width, "text", min_count, 1)


@pytest.mark.parametrize(
    ("layout_rows", "complaint"),
    [
        ([make_layout_row("11", 1, "a")], "no segment FT"),
        (
            [make_layout_row("FT", 1, "a"), make_layout_row("FT", 2, "a")],
            "declared twice",
        ),
        (
            [make_layout_row("FT", 1, "a"), make_layout_row("FT", 2, "A")],
            "declared twice",
        ),
        (
            [make_layout_row(tag, 1, "a") for tag in ("FT", "B7", "b7")],
            "declared twice",
        ),
        ([make_layout_row("FT", 1, "a", width=0)], "width from 1"),
        ([make_layout_row("FT", 1, "a"), make_layout_row("ST01", 1, "a")], "narrower"),
    ],
)
def test_rejects_invalid_layouts(table, layout_rows, complaint):
    with pytest.raises(ConfigError, match=complaint):
        Layout.from_table(table("source_layout", layout_rows))


def test_segment_takes_width_from_last_field_and_count_bounds_from_any_row(table):
    fields = [
        make_layout_row("FT", 2, "b", start=3, min_count=1),
        make_layout_row("FT", 1, "a", width=9, min_count=None),
    ]
    segment = Layout.from_table(table("source_layout", fields)).segment("FT")
    assert (segment.width, segment.min_count) == (5, 1)


@pytest.mark.parametrize(
    ("mapping_rows", "complaint"),
    [
        ([(1, "ZZ", "a", 1, None, None)], "unknown target tag"),
        (
            [
                (
                    1,
                    "FT",
                    "a",
                    1,
                    None,
                    [{"tag": "FT", "field": "x"}, {"tag": None, "field": "#nope"}],
                )
            ],
            "unknown keyword",
        ),
        (
            [(1, "FT", "a", 1, None, None), (2, "FT", "a", 1, None, None)],
            "declared twice",
        ),
    ],
)
def test_rejects_invalid_mappings(table, mapping_rows, complaint):
    with pytest.raises(ConfigError, match=complaint):
        FieldMapping.from_table(table("field_mapping", mapping_rows))


def test_source_field_triggers_only_the_rule_that_lists_it_earliest():
    segments = (
        Segment(tag, tag, (Field(tag, "satzart", 0, 2), Field(tag, "x", 2, 1)))
        for tag in ("FT", "11")
    )
    source_layout = Layout(tuple(segments))
    field, keyword = Candidate("11", "x"), Candidate(None, "#reserve")
    mapping = FieldMapping(
        (
            FieldRule("13", "named_second", 1, candidates=(keyword, field)),
            FieldRule("14", "named_first", 1, candidates=(field,)),
            FieldRule("11", "named_first_but_later", 1, candidates=(field,)),
            FieldRule("15", "tag_only", 1, candidates=(Candidate("11", "satzart"),)),
            FieldRule("95", "constant", 1, candidates=(keyword,)),
        )
    )
    assert mapping.triggers(source_layout) == {"14": ["11"]}


def test_rejects_mapping_that_would_leave_address_partially_unmasked(rules):
    widened_rules = [
        replace(rule, width=40) if rule.name == "ortBerechtigterOTBC" else rule
        for rule in rules.mapping.rules
    ]
    with pytest.raises(ConfigError, match="B3 needs the town"):
        address_fields(FieldMapping(tuple(widened_rules)))


def test_shared_panr_resolves_to_last_carrier_and_ignores_other_carriers_locks():
    registry = CarrierRegistry(
        (
            Carrier(2, ("970", "001")),
            Carrier(1, ("001", "002"), locked_panrs=("001", "002")),
        )
    )
    assert registry.by_panr["001"].carrier_no == 2
    assert registry.locked_panrs == ["002"]
    assert registry.listed_or_fallback("999") == "970"
    with pytest.raises(ConfigError, match="fallback"):
        CarrierRegistry((Carrier(1, ("001",)),))


def test_rejects_view_with_unknown_tag(table, layout):
    with pytest.raises(ConfigError, match="no segment ZZ"):
        business_view(table("segments", []), layout, ["11", "ZZ"])


def test_rejects_oversized_config_table_instead_of_truncating(spark):
    with pytest.raises(ConfigError, match="too many"):
        rows.collect_config_rows(spark.range(rows.MAX_CONFIG_ROWS + 1), "the table")
