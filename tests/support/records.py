"""Builders for source records, and a simple reference parser in plain Python."""

from collections import defaultdict
from collections.abc import Iterable
from functools import cache

from tests.support.tables import sample_rows


@cache
def fields_by_tag() -> dict[str, dict[str, tuple[int, int]]]:
    """Return the (start, width) of every field in the sample layout, keyed by tag and field name."""
    fields = defaultdict(dict)
    for tag, _, _, name, start, width, *_ in sorted(sample_rows("source_layout")):
        fields[tag][name] = (start, width)
    return dict(fields)


def get_segment_width(tag: str) -> int:
    return sum(list(fields_by_tag()[tag].values())[-1])


def segment(tag: str, **values: str) -> str:
    """Build a full-width segment with the given field values, leaving the other fields blank."""
    prefix = {
        "FT": "",
        **{t: t[:2] + "12"[t[2] == "E"] for t in fields_by_tag() if len(t) == 3},
    }.get(tag, tag)
    text = prefix.ljust(get_segment_width(tag))
    for name, value in values.items():
        start, width = fields_by_tag()[tag][name]
        text = text[:start] + value.ljust(width)[:width] + text[start + width :]
    return text


def line(
    *segments: str,
    prnr: str | int = 1,
    panr: str = "970",
    voat: str = "21",
    datum: str = "20230115"
) -> str:
    """Build a source line from an FT segment followed by the given segments."""
    return segment(
        "FT", ind="A", voat=voat, panr=panr, prnr=str(prnr).zfill(14), datum=datum
    ) + "".join(segments)


def payment_segment(cents: int | str, **values: str) -> str:
    monthly_defaults = {"leat": "14", "zlbe": "202001", "zlzr": "1", "zlte": "0"}
    return segment("61", **(monthly_defaults | values), zlbt=str(cents).zfill(7))


def cessation_note_segment(prnr: str | int, panr: str = "970") -> str:
    return segment("91", panr=panr, prnr=str(prnr).zfill(14), grund="1")


def person_segments(
    surname: str, first_name: str = "Erika", born: str = "19500101"
) -> str:
    return segment("11", anrede="2", zuname=surname, vorname=first_name) + segment(
        "12", gebdat=born
    )


def parse_line(text: str) -> tuple[list[tuple[str, str]], str | None]:
    """Return a line's segments as (tag, raw) pairs, along with the parse error, if any."""
    segments, tag = [], "FT"
    while tag in fields_by_tag():
        raw = text[: get_segment_width(tag)]
        text = text[get_segment_width(tag) :]
        segments.append((tag, raw))
        if len(raw) < get_segment_width(tag):
            return segments, "truncated"
        if text[:2] in ("", "  "):
            return segments, None
        tag = text[: 4 if text[:2] in ("SO", "ST") else 2]
        if tag in ("36", "37", "38", "39"):
            tag += {"1": "B", " ": "B", "2": "E"}.get(text[2:3], "")
    return segments, "unknown_tag"


def stored(lines: Iterable[str], run_id: int = 1) -> list[tuple]:
    """Return the `segments` table rows for a run containing these lines."""
    return [
        (run_id, ds_id, seg_no, tag, raw)
        for ds_id, text in enumerate(lines, start=1)
        for seg_no, (tag, raw) in enumerate(parse_line(text)[0], start=1)
    ]


def encode_windows_1252(text: str) -> bytes:
    return b"".join(
        char.encode("cp1252", "ignore") or char.encode("latin-1") for char in text
    )
