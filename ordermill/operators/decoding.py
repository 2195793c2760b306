"""Split lines into chains of tagged segments.

A segment's offset depends on all preceding tags. The layout is compiled to one regular expression whose matches
must be contiguous, so each line is split in a single pass inside the JVM and without a shuffle.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame

from ordermill.config.layout import OPENING_TAG, Layout, RecordFormat
from ordermill.functions.sql import array_of, literal, is_in, quoted, case_when

RECORD_KEY = ("run_id", "ds_id")
END_MARKER = "  "

UNKNOWN_TAG = "unknown_tag"
TRUNCATED = "truncated"


def deduplicate_lines(lines: DataFrame) -> DataFrame:
    """Deduplicate lines by record key. Also supports streaming DataFrames."""
    return lines.dropDuplicates(list(RECORD_KEY))


def resolve_tag(text_expr: str, record_format: RecordFormat) -> str:
    """Build SQL that extracts the leading tag from the text, whether or not a layout defines that tag."""
    prefix = f"substr({text_expr}, 1, 2)"
    suffix = case_when(
        f"substr({text_expr}, 3, 1)",
        {char: literal(end) for char, end in record_format.block_suffixes},
        "''",
    )
    return f"""CASE
        WHEN {is_in(prefix, record_format.long_prefixes)} THEN substr({text_expr}, 1, 4)
        WHEN {is_in(prefix, record_format.block_prefixes)} THEN concat({prefix}, {suffix})
        ELSE {prefix} END"""


def segment_pattern(layout: Layout, whole: bool = False) -> str:
    """Build a regex for one tagged segment. Unless `whole` is set, it also matches one truncated by the line end."""
    alternatives = [
        f"(?={tag_pattern}).{{{segment.width if whole else 1},{segment.width}}}"
        for segment in layout.segments
        if (tag_pattern := _tag_prefix_pattern(segment.tag, layout.format))
    ]
    return f"(?s:{'|'.join(alternatives)})"


def split_lines(lines: DataFrame, layout: Layout) -> DataFrame:
    """Split `line` into the arrays `raws` and `tags`, stopping at the line end, two spaces or an unknown tag."""
    chain_pattern = literal(
        rf"\A(?s:.{{0,{layout.segment(OPENING_TAG).width}}})|\G{segment_pattern(layout)}"
    )
    tag_expr = _tag_at("place", "piece", layout)
    return lines.selectExpr(
        "*", f"regexp_extract_all(line, {chain_pattern}, 0) AS raws"
    ).selectExpr("*", f"transform(raws, (piece, place) -> {tag_expr}) AS tags")


def with_decode_errors(
    split_df: DataFrame, layout: Layout, strict: bool = False
) -> DataFrame:
    """Add `rest`, the unparsed text after the last segment, and `fault`, the error code (null for valid lines).

    With `strict`, an unknown tag fails the job.
    """
    raise_expr = (
        f"raise_error(concat('unknown tag ', {resolve_tag('rest', layout.format)}))"
    )
    error_code = f"""CASE
        WHEN length(element_at(raws, -1)) < {_segment_width("element_at(tags, -1)", layout)} THEN '{TRUNCATED}'
        WHEN rest != '' AND NOT startswith(rest, '{END_MARKER}') THEN {raise_expr if strict else literal(UNKNOWN_TAG)}
        END"""
    return split_df.selectExpr(
        "*", "substr(line, length(concat_ws('', raws)) + 1) AS rest"
    ).selectExpr("*", f"{error_code} AS fault")


def decode_segments(lines: DataFrame, layout: Layout) -> DataFrame:
    """Return one row per segment: `run_id`, `ds_id`, `seg_no`, `tag`, `raw`. Malformed lines decode up to the error."""
    return explode_segments(split_lines(lines, layout), layout)


def explode_segments(
    split_df: DataFrame, layout: Layout, keep: Sequence[str] = ()
) -> DataFrame:
    """Like `decode_segments`, but takes already split lines and passes through the `keep` columns."""
    exploded_df = split_df.selectExpr(
        *RECORD_KEY, *keep, "posexplode(raws) AS (place, raw)"
    )
    tag_expr = _tag_at("place", "raw", layout)
    return exploded_df.selectExpr(
        *RECORD_KEY, "place + 1 AS seg_no", f"{tag_expr} AS tag", "raw", *keep
    )


def decode_segments_with_offsets(lines: DataFrame, layout: Layout) -> DataFrame:
    """Like `decode_segments`, but adds each segment's `start_offset` in the line and the truncation flag `is_cut`."""
    # Prefix sum (Hillis-Steele scan): the stride doubles at each step, so n segments take log n passes over the array.
    scan_step = "transform(sums, (own, place) -> own + coalesce(get(sums, place - shiftleft(1, step)), 0))"
    steps = "sequence(0, int(log2(size(raws))))"
    lengths = "transform(raws, raw -> length(raw))"
    ends = f"aggregate({steps}, {lengths}, (sums, step) -> {scan_step})"
    structs = f"zip_with(raws, {ends}, (raw, stop) -> named_struct('raw', raw, 'start_offset', stop - length(raw)))"
    exploded_df = split_lines(lines, layout).selectExpr(
        *RECORD_KEY, f"posexplode({structs}) AS (place, piece)"
    )
    return exploded_df.selectExpr(
        "*", f"{_tag_at('place', 'piece.raw', layout)} AS tag"
    ).selectExpr(
        *RECORD_KEY,
        "place + 1 AS seg_no",
        "tag",
        "piece.start_offset",
        "piece.raw",
        f"length(piece.raw) < {_segment_width('tag', layout)} AS is_cut",
    )


def get_rejected_lines(
    lines: DataFrame, layout: Layout, strict: bool = False
) -> DataFrame:
    """Return the lines that cannot be fully decoded, unmodified, with the reason and position of the error."""
    return extract_decode_errors(
        with_decode_errors(split_lines(lines, layout), layout, strict),
        layout,
        map(quoted, lines.columns),
    )


def extract_decode_errors(
    validated_df: DataFrame, layout: Layout, keep: Iterable[str]
) -> DataFrame:
    """Like `get_rejected_lines`, but takes the output of `with_decode_errors` and passes through the `keep` columns."""
    is_truncated = f"fault = '{TRUNCATED}'"
    remainder = f"if({is_truncated}, element_at(raws, -1), rest)"
    details = f"""struct(
        fault AS reason,
        if({is_truncated}, element_at(tags, -1), {resolve_tag("rest", layout.format)}) AS tag,
        length(line) - length({remainder}) AS start_offset,
        size(raws) - int({is_truncated}) AS whole_segments,
        {remainder} AS remainder)"""
    # Drop valid lines with a generator. A filter would be pushed below the split and re-evaluate it per reference.
    return validated_df.selectExpr(
        *keep, f"inline(if(fault IS NULL, NULL, array({details})))"
    )


def _tag_at(position_expr: str, segment_expr: str, layout: Layout) -> str:
    return f"if({position_expr} = 0, '{OPENING_TAG}', {resolve_tag(segment_expr, layout.format)})"


def _segment_width(tag_expr: str, layout: Layout) -> str:
    widths = array_of(segment.width for segment in layout.segments)
    return (
        f"get({widths}, int(array_position({array_of(layout.tags)}, {tag_expr})) - 1)"
    )


def _tag_prefix_pattern(tag: str, record_format: RecordFormat) -> str | None:
    """Build a regex matching exactly the texts that `resolve_tag` maps to this tag, or None if there are none."""
    prefix, suffix = tag[:2], tag[2:]
    if prefix in record_format.block_prefixes:
        char_class = _escape_regex(
            "".join(
                char
                for char, end in record_format.block_suffixes
                if end == suffix or not suffix
            )
        )
        if not suffix:
            return f"{_escape_regex(prefix)}(?![{char_class}])"
        return f"{_escape_regex(prefix)}[{char_class}]" if char_class else None
    tag_length = 4 if prefix in record_format.long_prefixes else 2
    if len(tag) > tag_length or tag == END_MARKER:
        return None
    return _escape_regex(tag) + (r"\z" if len(tag) < tag_length else "")


def _escape_regex(text: str) -> str:
    return "".join(char if char.isalnum() else rf"\x{{{ord(char):x}}}" for char in text)
