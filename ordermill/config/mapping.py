"""Source-to-target mapping rules: the target fields and how each is populated."""

from collections import defaultdict
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate, takewhile

from pyspark.sql import DataFrame, Row

from ordermill.config.layout import (
    TAG_FIELD,
    TARGET_FORMAT,
    Field,
    Layout,
    Segment,
    qualified_name,
)
from ordermill.config.rows import ConfigError, collect_config_rows

# The order of segments in a delivered order line.
TARGET_ORDER = tuple(
    "FT 11 13 14 05 12 15 16 17 19 90 95 B3 B4 B5 M1 M3 M4 PZ "
    "60 61 62 63 64 65 66 67 68 69 70 71 72 73 74 75 76 77 78 79 91".split()
)

# The order line terminator, and the target field that holds a segment's tag.
TERMINATOR = "Ÿ"
TARGET_TAG_FIELD = "satzartbezeichnungSZAT"

# Keywords that a rule can use instead of a source field.
UNUSED_LENGTH = "#laenge"
FILE_DATE = "#auftragsdatum"
SEQUENCE_NUMBER = "#laufendeNr"
RUNNING_TOTAL = "#beitragssumme"
RECORD_LENGTH = "#gesamtlaenge"
RESERVE = "#reserve"
NOT_APPLICABLE = "n.a."
KEYWORDS = (
    UNUSED_LENGTH,
    FILE_DATE,
    SEQUENCE_NUMBER,
    RUNNING_TOTAL,
    RECORD_LENGTH,
    RESERVE,
    NOT_APPLICABLE,
)


@dataclass(frozen=True)
class Candidate:
    """A source field, or a keyword if `tag` is None."""

    tag: str | None
    name: str

    @property
    def address(self) -> str:
        return f"{self.tag}.{self.name}"


@dataclass(frozen=True)
class FieldRule:
    """The rule for one target field. Numeric fields are left-padded with zeros, others right-padded with spaces."""

    tag: str
    name: str
    width: int
    numeric: bool = False
    candidates: tuple[Candidate, ...] = ()

    @property
    def address(self) -> str:
        return f"{self.tag}.{self.name}"

    @property
    def column(self) -> str:
        return qualified_name(self.tag, self.name)

    @property
    def keyword(self) -> str | None:
        """The keyword that generates the value, if any. It only applies when it is the first candidate."""
        return (
            self.candidates[0].name
            if self.candidates and self.candidates[0].tag is None
            else None
        )

    @property
    def sources(self) -> tuple[Candidate, ...]:
        """The source fields in fallback order, up to the first keyword."""
        return tuple(
            takewhile(lambda candidate: candidate.tag is not None, self.candidates)
        )


@dataclass(frozen=True)
class FieldMapping:
    """All field rules in mapping sheet order. They also define the target layout."""

    rules: tuple[FieldRule, ...]

    def __post_init__(self) -> None:
        for rule in self.rules:
            if rule.tag not in TARGET_ORDER:
                raise ConfigError(f"unknown target tag {rule.tag}")
            for candidate in rule.candidates:
                if candidate.tag is None and candidate.name not in KEYWORDS:
                    raise ConfigError(
                        f"unknown keyword {candidate.name} in {rule.address}"
                    )
        if len({rule.column for rule in self.rules}) < len(self.rules):
            raise ConfigError("a target field is declared twice")

    @classmethod
    def from_table(cls, df: DataFrame) -> "FieldMapping":
        """Build the mapping from a table with one row per target field."""
        rows = sorted(
            collect_config_rows(df, "the field mapping"), key=lambda row: row.row_no
        )
        return cls(tuple(_parse_rule(row) for row in rows))

    @cached_property
    def layout(self) -> Layout:
        """The layout of order lines, with its segments in target order."""
        segments = []
        for tag in TARGET_ORDER:
            rules = [rule for rule in self.rules if rule.tag == tag]
            starts = accumulate((rule.width for rule in rules), initial=0)
            fields = tuple(
                Field(tag, rule.name, start, rule.width)
                for rule, start in zip(rules, starts)
            )
            if fields:
                segments.append(Segment(tag, tag, fields))
        return Layout(tuple(segments), TARGET_FORMAT)

    @cached_property
    def named_fields(self) -> frozenset[Candidate]:
        """The source fields referenced by any rule, at any candidate position."""
        return frozenset(
            c for rule in self.rules for c in rule.candidates if c.tag is not None
        )

    def named_tags(self, source_layout: Layout) -> list[str]:
        """Return the sorted tags of `source_layout` that any rule references."""
        return sorted(
            {candidate.tag for candidate in self.named_fields} & set(source_layout.tags)
        )

    def triggers(self, source_layout: Layout) -> dict[str, list[str]]:
        """Map each target tag that can be emitted, in target order, to the source tags that trigger it.

        A source field is owned by the rule that lists it at the earliest candidate position, with ties broken by
        rule order. A target tag that owns no source field is never emitted.
        """
        references = [
            (position, c, rule.tag)
            for rule in self.rules
            for position, c in enumerate(rule.candidates)
        ]
        target_tag_by_field: dict[Candidate, str] = {}
        for _, candidate, target_tag in sorted(
            references, key=lambda reference: reference[0]
        ):
            if candidate.name != TAG_FIELD and source_layout.find(candidate.address):
                target_tag_by_field.setdefault(candidate, target_tag)
        source_tags = defaultdict(set)
        for candidate, target_tag in target_tag_by_field.items():
            source_tags[target_tag].add(candidate.tag)
        return {
            tag: sorted(source_tags[tag]) for tag in TARGET_ORDER if tag in source_tags
        }


def _parse_rule(row: Row) -> FieldRule:
    candidates = tuple(
        (
            Candidate(source.tag, source.field)
            if source and source.field
            else Candidate(None, NOT_APPLICABLE)
        )
        for source in row.sources or ()
    )
    return FieldRule(row.tag, row.field, row.width, row.kind == "zero", candidates)
