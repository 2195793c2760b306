"""Prefilter segments at scan time, before they are shuffled and grouped into records.

The fields used to filter a record, such as its transaction type, are only in its FT segment, and its other segments
are separate rows. Joining on the matching keys would shuffle all of them, so the keys are hashed into a fixed-size
Bloom filter that is broadcast instead. It has no false negatives but some false positives, so callers must still
filter the assembled records.
"""

import re
from collections.abc import Iterator

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

# With 64-bit words, the false positive rate is 1.5% for one million keys and 14% for ten million.
FILTER_WORDS = 1 << 20

_QUOTED_PATTERN = r"""'(?:\\.|[^'\\])*'|"(?:\\.|[^"\\])*"|`[^`]*`"""
_AND_PATTERN = re.compile(
    rf"{_QUOTED_PATTERN}|\bBETWEEN\b.*?\bAND\b|(?P<joint>\bAND\b|\Z)",
    re.IGNORECASE | re.DOTALL,
)


def prefilter_by_keys(segments: DataFrame, keys: DataFrame) -> DataFrame:
    """Keep the segments of all records in `keys`, plus some false positives.

    `keys` needs `run_id` and `ds_id` and can be any size. A record's segments are either all kept or all dropped.
    Adjacent lines share a filter word, so partial aggregation shrinks the keys up to 64-fold before their shuffle.
    The broadcast is at most `FILTER_WORDS` rows of two numbers.
    """
    word_index = (
        f"pmod(xxhash64(bigint(run_id), shiftright(bigint(ds_id), 6)), {FILTER_WORDS})"
    )
    bit_mask = "shiftleft(1L, int((bigint(ds_id) ^ xxhash64(bigint(run_id))) & 63))"
    bloom_filter_df = keys.groupBy(expr(f"{word_index} AS _word")).agg(
        expr(f"bit_or({bit_mask}) AS _bits")
    )
    return segments.join(
        broadcast(bloom_filter_df),
        expr(f"{word_index} = _word AND ({bit_mask} & _bits) != 0"),
        "left_semi",
    )


def extract_pushdown_predicates(
    condition: str, rows: DataFrame, columns: set[str]
) -> list[str]:
    """Return the conjuncts of a condition on `rows` that hold for every match and reference only `columns`.

    Splitting the text on AND is a heuristic, so Spark validates each candidate: moving it to the end must preserve
    the condition's semantics, and it must be deterministic, which Spark enforces inside an aggregate.
    """

    def can_push_down(start: int, stop: int) -> bool:
        predicate = condition[start:stop]
        if not find_referenced_columns(predicate, rows) <= columns:
            return False
        reordered = (
            f"({condition[:start]} true {condition[stop:]}\n) AND ({predicate}\n)"
        )
        try:
            rows.selectExpr(f"bool_or({predicate}\n)")
            return rows.filter(reordered).sameSemantics(
                rows.filter(f"({condition}\n) AND true")
            )
        except AnalysisException:
            return False

    if can_push_down(0, len(condition)):
        return [condition]
    return [
        condition[start:stop].strip()
        for start, stop in _iter_conjunct_spans(condition)
        if can_push_down(start, stop)
    ]


def find_referenced_columns(condition: str, rows: DataFrame) -> set[str]:
    """Return the columns of `rows` whose names appear in the text of a condition."""
    tokens = set(re.findall(r"\w+", condition.lower()))
    return {
        name
        for name in rows.columns
        if tokens.issuperset(re.findall(r"\w+", name.lower()))
    }


def _iter_conjunct_spans(condition: str) -> Iterator[tuple[int, int]]:
    """Yield the `(start, stop)` offsets of each AND-separated term, excluding unbalanced outer parentheses."""
    start = 0
    for separator in (
        match
        for match in _AND_PATTERN.finditer(condition)
        if match["joint"] is not None
    ):
        term = condition[start : separator.start()]
        unquoted = re.sub(_QUOTED_PATTERN, "", term)
        paren_balance = unquoted.count("(") - unquoted.count(")")
        inner_match = re.fullmatch(
            rf"(?s)(?:\s*\(){{{max(paren_balance, 0)}}}(.+)(?:\)\s*){{{max(-paren_balance, 0)}}}",
            term,
        )
        if inner_match:
            yield start + inner_match.start(1), start + inner_match.end(1)
        start = separator.end()
