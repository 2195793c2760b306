"""Detect and remove benchmark passages in training documents, using only built-in DataFrame functions.

Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. The hashes of the benchmark's
word n-grams are broadcast, so documents are scanned without being shuffled. Only n-grams with a matching hash are
shuffled, and these are then verified by exact comparison.
"""

import string
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    expr,
    flatten,
    lit,
    regexp_extract,
    regexp_extract_all,
    size,
    sort_array,
    split,
    transform,
    translate,
    when,
    zip_with,
)

from ordermill.llm.columns import (
    DOCUMENT_KEY,
    attach_results,
    select_keyed_text,
    unique_column_name,
    exclude_documents,
)
from ordermill.operators.skew import is_broadcastable, salted_join
from ordermill.sources.scratch import checkpointed

SEPARATORS = "".join(chr(code) for code in range(128) if not chr(code).isalnum())
SEPARATOR_CLASS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"


@dataclass(frozen=True)
class OverlapConfig:
    """Settings for n-gram overlap detection.

    An n-gram is `window_words` consecutive words of a benchmark item, or the whole item if it is shorter. A document
    word is a hit if it falls within a matching n-gram. A document is contaminated if it has hits and they make up at
    least `percent` percent of its words. At most about `broadcast_windows` hashes are broadcast at a time; larger
    benchmarks require multiple scans.
    """

    window_words: int = 13
    percent: int = 5
    broadcast_windows: int = 4_000_000


def detect_contamination(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Report each document's n-gram overlap with the benchmark items, which have `item_id` and `text` columns.

    Returns one row per document with `doc_id`, `n_words`, `n_hit`, `spans` (the 1-based `first` and `last` word of each
    run of hits), the sorted `item_ids` of the matching items, and `contaminated`.

    Texts are never truncated. Null or empty texts have no words, so such items have no n-grams. Items with a null ID
    produce hits but are not listed, and duplicate items count once. Duplicate document rows yield a single row.
    Different texts with the same ID, or a null ID, are treated as separate documents.
    """
    return _build_report(docs, benchmark, config).drop("row_hash")


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Drop the documents that `detect_contamination` flags as contaminated, leaving the rest unchanged."""
    return exclude_documents(
        docs,
        checkpointed(
            _build_report(docs, benchmark, config)
            .filter("contaminated")
            .select(*DOCUMENT_KEY)
        ),
    )


def remove_contaminated_spans(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Remove each word matched by `detect_contamination`, and its trailing separators, from `text`. Keeps all rows."""
    spans_col = unique_column_name(docs, "spans")
    spans_df = (
        _build_report(docs, benchmark, config)
        .filter("n_hit > 0")
        .select(*DOCUMENT_KEY, col("spans").alias(spans_col))
    )
    docs_with_spans = attach_results(docs, checkpointed(spans_df))
    spans = col(spans_col)
    leading_separators = regexp_extract("text", f"^[{SEPARATOR_CLASS}]*", 0)
    words = regexp_extract_all(
        "text", lit(f"[^{SEPARATOR_CLASS}]+[{SEPARATOR_CLASS}]*"), 0
    )

    def concat_clean_words(all_words: Column) -> Column:
        lower_bounds = concat(array(lit(0)), spans["last"])
        upper_bounds = concat(spans["first"], array(size(all_words) + 1))
        segments = zip_with(
            lower_bounds,
            upper_bounds,
            lambda low, high: F.slice(all_words, low + 1, high - low - 1),
        )
        return array_join(flatten(segments), "")

    # Wrap the words in a single-element array so that the text is split once rather than once per segment.
    clean_text = concat(
        leading_separators, transform(array(words), concat_clean_words)[0]
    )
    return docs_with_spans.withColumn(
        "text", when(spans.isNull(), col("text")).otherwise(clean_text)
    ).drop(spans_col)


def normalised_words(text_col: str) -> Column:
    normalised_text = translate(
        coalesce(text_col, lit("")),
        string.ascii_uppercase + SEPARATORS,
        string.ascii_lowercase + " " * len(SEPARATORS),
    )
    return array_remove(split(normalised_text, " "), "")


def _build_report(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig
) -> DataFrame:
    ngrams = checkpointed(_build_benchmark_ngrams(benchmark, config.window_words))
    doc_words = select_keyed_text(docs).select(
        *DOCUMENT_KEY, normalised_words("text").alias("words")
    )
    n_scans = max(1, -(-ngrams.count() // config.broadcast_windows))
    candidate_dfs = [
        _find_candidate_ngrams(
            doc_words, ngrams.filter(f"pmod(hash, {n_scans}) = {scan}")
        )
        for scan in range(n_scans)
    ]
    phrase_lookup = ngrams.select("phrase", "item_ids")
    if n_scans == 1 and is_broadcastable(phrase_lookup):
        verified = candidate_dfs[0].join(broadcast(phrase_lookup), "phrase", "left")
    else:
        candidates = reduce(DataFrame.union, map(checkpointed, candidate_dfs))
        verified = salted_join(
            candidates, phrase_lookup, ["phrase"], ["row_hash", "first"], "left"
        )

    word_positions = "sequence(first, first + width - 1)"
    hits = verified.groupBy(*DOCUMENT_KEY).agg(
        F.max("n_words").alias("n_words"),
        expr(
            f"sort_array(array_distinct(flatten(collect_list(if(isnull(item_ids), NULL, {word_positions}))))) AS hit"
        ),
        expr("sort_array(array_distinct(flatten(collect_set(item_ids)))) AS item_ids"),
    )
    span_starts = "filter(hit, (word, i) -> NOT get(hit, i - 1) <=> word - 1)"
    span_ends = "filter(hit, (word, i) -> NOT get(hit, i + 1) <=> word + 1)"
    return hits.selectExpr(
        *DOCUMENT_KEY,
        "bigint(n_words) AS n_words",
        "bigint(size(hit)) AS n_hit",
        f"zip_with({span_starts}, {span_ends}, (a, b) -> named_struct('first', a, 'last', b)) AS spans",
        "item_ids",
        f"size(hit) > 0 AND 100L * size(hit) >= {config.percent}L * n_words AS contaminated",
    )


def _build_benchmark_ngrams(benchmark: DataFrame, ngram_size: int) -> DataFrame:
    """Return each distinct n-gram as a `phrase`, with its `hash`, `width`, first-word hash `opener` and `item_ids`."""
    return (
        benchmark.select("item_id", normalised_words("text").alias("words"))
        .filter("size(words) > 0")
        .selectExpr(
            "*",
            f"explode(sequence(1, greatest(size(words) - {ngram_size - 1}, 1))) AS first",
        )
        .groupBy(expr(f"slice(words, first, {ngram_size}) AS words"))
        .agg(sort_array(collect_set("item_id")).alias("item_ids"))
        .selectExpr(
            "array_join(words, ' ') AS phrase",
            "xxhash64(words) AS hash",
            "size(words) AS width",
            "xxhash64(words[0]) AS opener",
            "item_ids",
        )
    )


def _find_candidate_ngrams(doc_words: DataFrame, ngrams: DataFrame) -> DataFrame:
    """Return document n-grams with a matching hash, plus a row at each document's start to carry its `n_words`.

    At each word, only the widths of benchmark n-grams starting with that word are tried, so short items add little cost.
    """
    widths_by_first_word = ngrams.groupBy("opener").agg(
        collect_set("width").alias("widths")
    )
    ngram_expr = "slice(words, first, width)"
    return (
        doc_words.selectExpr(
            "*", "explode(sequence(1, greatest(size(words), 1))) AS first"
        )
        .join(
            broadcast(widths_by_first_word),
            expr("opener = xxhash64(get(words, first - 1))"),
            "left",
        )
        .selectExpr(*DOCUMENT_KEY, "words", "first", "explode_outer(widths) AS width")
        .join(
            broadcast(ngrams.select("hash").distinct()),
            expr(f"hash = xxhash64({ngram_expr})"),
            "left",
        )
        .filter("hash IS NOT NULL OR first = 1")
        .selectExpr(
            *DOCUMENT_KEY,
            "size(words) AS n_words",
            "first",
            "width",
            f"if(hash IS NOT NULL AND first + width - 1 <= size(words), array_join({ngram_expr}, ' '), NULL) AS phrase",
        )
    )
