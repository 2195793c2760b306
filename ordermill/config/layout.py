"""Fixed-width record layouts: segment types, tag syntax and field positions."""

from collections import Counter, defaultdict
from collections.abc import Iterable
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import DataFrame

from ordermill.config.rows import ConfigError, collect_config_rows

OPENING_TAG = "FT"
TAG_FIELD = "satzart"


class Span(NamedTuple):
    """A range of `width` characters beginning at the zero-based offset `start`."""

    start: int
    width: int


@dataclass(frozen=True)
class Field:
    """A fixed-width field within a segment. `start` is a zero-based character offset."""

    tag: str
    name: str
    start: int
    width: int
    type: str = "text"

    @property
    def address(self) -> str:
        return f"{self.tag}.{self.name}"

    @property
    def column(self) -> str:
        """The field's column name in wide tables, such as `s11__zuname`."""
        return qualified_name(self.tag, self.name)


@dataclass(frozen=True)
class Segment:
    """A segment type with its minimum and maximum occurrences per record (None means unbounded)."""

    tag: str
    name: str
    fields: tuple[Field, ...]
    min_count: int | None = None
    max_count: int | None = None

    @property
    def width(self) -> int:
        """The segment width, given by the end offset of its last declared field."""
        return self.fields[-1].start + self.fields[-1].width


@dataclass(frozen=True)
class AmountSource:
    """A candidate field for a record's amount, optionally narrowed to `width` characters from `offset`."""

    field: str
    offset: int = 0
    width: int | None = None


@dataclass(frozen=True)
class RecordFormat:
    """Format conventions that the field list does not capture.

    Tags are two characters long, with two exceptions: tags starting with one of `long_prefixes` have four, and
    `block_prefixes` get a suffix looked up in `block_suffixes` by the third character. A record's amount comes from
    the first field in `amounts` that is present.
    """

    amounts: tuple[AmountSource, ...]
    long_prefixes: tuple[str, ...] = ()
    block_prefixes: tuple[str, ...] = ()
    block_suffixes: tuple[tuple[str, str], ...] = ()


# Tag syntax and amount fields of source records.
SOURCE_FORMAT = RecordFormat(
    amounts=(
        AmountSource("61.zlbt"),
        AmountSource("71.zlbt"),
        AmountSource("72.zlbt"),
        AmountSource("76.temp", offset=2, width=7),
    ),
    long_prefixes=("SO", "ST"),
    block_prefixes=("36", "37", "38", "39"),
    block_suffixes=(("1", "B"), (" ", "B"), ("2", "E")),
)

# Amount fields of delivered order lines, whose tags are always two characters.
TARGET_FORMAT = RecordFormat(
    amounts=(
        AmountSource("61.zahlbetragZLBT"),
        AmountSource("71.zlbt"),
        AmountSource("72.zlbt"),
        AmountSource("76.temp", offset=2, width=7),
    ),
)


@dataclass(frozen=True)
class Layout:
    """The segment types of a record format. Fields are addressed as `tag.field`, such as `11.zuname`."""

    segments: tuple[Segment, ...]
    format: RecordFormat = SOURCE_FORMAT

    def __post_init__(self) -> None:
        if OPENING_TAG not in self.tags:
            raise ConfigError(f"the layout has no segment {OPENING_TAG}")
        _check_no_duplicates("tag", self.tags)
        _check_no_duplicates(
            "field", (f"{field.tag}.{field.name.lower()}" for field in self.fields)
        )
        for field in self.fields:
            if field.start < 0 or field.width < 1:
                raise ConfigError(
                    f"field {field.address} needs a start from 0 and a width from 1"
                )
        for segment in self.segments:
            if segment.tag != OPENING_TAG and segment.width < len(segment.tag):
                raise ConfigError(f"segment {segment.tag} is narrower than its own tag")

    @classmethod
    def from_table(cls, df: DataFrame) -> "Layout":
        """Build the source layout from a table with one row per field. Segments are sorted by tag."""
        rows_by_tag = defaultdict(list)
        for row in sorted(
            collect_config_rows(df, "the layout"),
            key=lambda row: (row.tag, row.field_no),
        ):
            rows_by_tag[row.tag].append(row)
        # Tags are case-sensitive in the data (`b7` vs. `B7`), but the derived table and column names would collide.
        _check_no_duplicates("tag", (tag.lower() for tag in rows_by_tag))
        segments = []
        for tag, rows in rows_by_tag.items():
            fields = tuple(
                Field(tag, row.field, row.start_pos, row.width, row.field_type)
                for row in rows
            )
            # Occurrence bounds are denormalized across a tag's rows, so a non-null value on any row applies.
            min_count = max(
                (row.min_count for row in rows if row.min_count is not None),
                default=None,
            )
            max_count = max(
                (row.max_count for row in rows if row.max_count is not None),
                default=None,
            )
            segments.append(
                Segment(tag, rows[0].segment_name, fields, min_count, max_count)
            )
        return cls(tuple(segments))

    def table_rows(self) -> list[tuple]:
        """Serialize the layout to rows in the format that `from_table` reads."""
        return [
            (
                s.tag,
                s.name,
                field_no,
                field.name,
                field.start,
                field.width,
                field.type,
                s.min_count,
                s.max_count,
            )
            for s in self.segments
            for field_no, field in enumerate(s.fields, start=1)
        ]

    @cached_property
    def tags(self) -> tuple[str, ...]:
        return tuple(segment.tag for segment in self.segments)

    @cached_property
    def fields(self) -> tuple[Field, ...]:
        return tuple(field for segment in self.segments for field in segment.fields)

    @cached_property
    def business_fields(self) -> tuple[Field, ...]:
        """All fields except those that only hold the segment tag."""
        return tuple(field for field in self.fields if field.name != TAG_FIELD)

    @cached_property
    def amount_fields(self) -> tuple[Field, ...]:
        """The field slices that may hold a record's amount, in order of precedence."""
        slices = []
        for source in self.format.amounts:
            if field := self.find(source.field):
                width = min(source.width or field.width, field.width - source.offset)
                slices.append(
                    Field(field.tag, field.name, field.start + source.offset, width)
                )
        return tuple(slices)

    def segment(self, tag: str) -> Segment:
        if tag not in self.tags:
            raise ConfigError(f"the layout has no segment {tag}")
        return self.segments[self.tags.index(tag)]

    def find(self, address: str) -> Field | None:
        """Look up a field by `tag.field`, returning None if it does not exist."""
        return next((field for field in self.fields if field.address == address), None)

    def field(self, address: str) -> Field:
        """Look up a field by `tag.field`, raising `ConfigError` if it does not exist."""
        field = self.find(address)
        if field is None:
            raise ConfigError(f"the layout has no field {address}")
        return field


def qualified_name(tag: str, name: str) -> str:
    """Return a column name prefixed with its segment tag."""
    return f"s{tag}__{name}".lower()


def _check_no_duplicates(kind: str, names: Iterable[str]) -> None:
    duplicates = sorted(name for name, count in Counter(names).items() if count > 1)
    if duplicates:
        raise ConfigError(f"{kind} declared twice: {', '.join(duplicates)}")
