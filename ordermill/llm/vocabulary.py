"""Build per-language vocabularies as transducers, and use them to count the terms in texts.

A term is a run of ASCII letters and non-ASCII characters, with ASCII letters lowercased. A vocabulary grows with its
corpus, so its sorted terms are split into shards of bounded size, and each shard's transducer is built in a task.
"""

from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, partial
from itertools import accumulate, batched
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, explode, expr, isnull, sequence

from ordermill.llm.arrays import (
    binary_array,
    sorted_distinct,
    text_bytes,
    make_text_udf,
    text_slices,
)
from ordermill.llm.transducer import UNKNOWN, Transducer
from ordermill.operators.ordering import running_sums
from ordermill.operators.skew import is_broadcastable
from ordermill.session import get_shuffle_partitions
from ordermill.sources.scratch import stored
from ordermill.sources.tables import create_local_df

SHARD_BYTES = 1 << 20
# Larger slices contain more repeated terms, each of which needs only one lookup.
SLICE_BYTES = 8 << 20
# A section is a term range whose transducers fit in one task. The next two constants cap the broadcast range bounds.
SECTION_BYTES = 32 << 20
MAX_SECTIONS = 1 << 15
BOUND_CHARS = 64
# Term counts are serialised into payloads (the `parcel` column), so that Spark shuffles one row per this many counts.
PARCEL_ROWS = 2048
PAYLOADS_PER_LOOKUP = 256
TASK_BYTES = 128 << 20
# Translation table that lowercases ASCII letters and maps all other ASCII bytes to a space.
TERM_BYTES = bytes(
    code if code > 127 or chr(code).isalpha() else ord(" ") for code in range(256)
).lower()
SHARD_SCHEMA = "lang string, first_ordinal long, first_term string, last_term string, n_terms long, transducer binary"
COUNT_SCHEMA = "lang string, source string, ordinal long, count long"


@dataclass(frozen=True)
class Vocabulary:
    """`terms` has a row per `lang` and `term`, with its `ordinal` in byte order. `shards` follows `SHARD_SCHEMA`."""

    terms: DataFrame
    shards: DataFrame


def build_vocabulary(
    texts: DataFrame, least_documents: int, shard_bytes: int = SHARD_BYTES
) -> Vocabulary:
    """Build a vocabulary per `lang` of the terms in the `text` of at least `least_documents` rows.

    `lang` must not be null.
    """
    frequent_terms = stored(
        texts.select("lang", "text")
        .mapInArrow(
            _count_document_frequencies, "lang string, term string, documents long"
        )
        .groupBy("lang", "term")
        .agg(F.sum("documents").alias("documents"))
        .filter(f"documents >= {least_documents}")
        .drop("documents"),
        "kept-terms",
    )
    ranked = running_sums(
        frequent_terms,
        ["lang"],
        ["term"],
        keys=frequent_terms,
        place="1",
        bytes="octet_length(term)",
    )
    terms = stored(
        ranked.selectExpr("lang", "place - 1 AS ordinal", "term", "bytes"), "vocabulary"
    )
    shards = terms.groupBy("lang", expr(f"bytes div {shard_bytes}")).applyInArrow(
        _build_shard, SHARD_SCHEMA
    )
    return Vocabulary(terms.drop("bytes"), stored(shards, "transducers"))


def count_vocabulary_terms(texts: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return the `count` of each occurring vocabulary term, grouped by `lang`, `source` and `ordinal`.

    `lang` and `source` must not be null.

    The transducers are broadcast if they are small enough. Otherwise the terms are shuffled to the tasks that hold
    their section of the vocabulary. Both strategies read the texts once and produce the same counts.
    """
    texts = texts.select("lang", "source", "text")
    if is_broadcastable(vocabulary.shards):
        shards = texts.sparkSession.sparkContext.broadcast(
            [row.asDict() for row in vocabulary.shards.collect()]
        )
        counts = texts.mapInArrow(partial(_lookup_text_terms, shards), COUNT_SCHEMA)
    else:
        counts = _copartition_terms_with_shards(texts, vocabulary.shards).mapInArrow(
            _lookup_packed_terms, COUNT_SCHEMA
        )
    return counts.groupBy("lang", "source", "ordinal").agg(
        F.sum("count").alias("count")
    )


@dataclass(frozen=True)
class _Terms:
    """The dictionary-encoded terms of a slice of `rows` in one language.

    `different` holds the distinct terms. `row_of` and `term_of` hold the row index and term index of each occurrence.
    """

    lang: pa.Scalar
    rows: pa.RecordBatch
    different: pa.Array
    row_of: np.ndarray
    term_of: np.ndarray

    @classmethod
    def of_slices(cls, batches: Iterator[pa.RecordBatch]) -> Iterator["_Terms"]:
        for batch in batches:
            for lang in batch["lang"].unique():
                lang_rows = batch.filter(pc.equal(batch["lang"], lang))
                for row_slice in text_slices(lang_rows["text"], SLICE_BYTES):
                    data, offsets = text_bytes(lang_rows["text"][row_slice])
                    normalized = binary_array(
                        np.frombuffer(data.tobytes().translate(TERM_BYTES), np.uint8),
                        offsets,
                    )
                    tokens = pc.ascii_split_whitespace(
                        normalized.view(pa.large_string())
                    )
                    is_term = pc.not_equal(tokens.values, "")
                    terms = tokens.values.filter(is_term).dictionary_encode()
                    row_idx = tokens.value_parent_indices()
                    distinct = terms.dictionary.cast(pa.string())
                    yield cls(
                        lang,
                        lang_rows[row_slice],
                        distinct,
                        row_idx.filter(is_term).to_numpy(),
                        terms.indices.to_numpy(),
                    )

    def counted_by_source(self, term_keys: pa.Array, column: str) -> pa.RecordBatch:
        """Count occurrences per source and term, with each term's key in `column`. Terms with a null key are dropped."""
        sources = self.rows["source"].dictionary_encode()
        source_idx = sources.indices.to_numpy().astype(np.int64)[self.row_of]
        pairs, counts = np.unique(source_idx << 32 | self.term_of, return_counts=True)
        keys = [
            pa.repeat(self.lang, len(pairs)),
            sources.dictionary.take(pairs >> 32),
            term_keys.take(pairs & 0xFFFFFFFF),
        ]
        return pa.record_batch(
            [*keys, counts], ["lang", "source", column, "count"]
        ).drop_null()


def _count_document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for terms in _Terms.of_slices(batches):
        doc_counts = np.bincount(
            sorted_distinct(terms.row_of << 32 | terms.term_of) & 0xFFFFFFFF
        )
        columns = [pa.repeat(terms.lang, len(doc_counts)), terms.different, doc_counts]
        yield pa.record_batch(columns, ["lang", "term", "documents"])


def _build_shard(rows: pa.Table) -> pa.Table:
    rows = rows.sort_by("ordinal")
    transducer = Transducer.build(rows["term"].cast(pa.binary()).to_pylist())
    start_cols = {
        "lang": rows["lang"][:1],
        "first_ordinal": rows["ordinal"][:1],
        "first_term": rows["term"][:1],
    }
    shard_cols = {
        "last_term": rows["term"][-1:],
        "n_terms": [len(rows)],
        "transducer": [transducer.to_bytes()],
    }
    return pa.table(start_cols | shard_cols)


class _TermLookup:
    """Looks up terms in the transducers of a list of shards, given as rows of `SHARD_SCHEMA`."""

    def __init__(self, shards: list[dict]):
        self._load = cache(Transducer.from_bytes)
        self._shards_of = defaultdict(list)
        for shard in sorted(shards, key=itemgetter("first_ordinal")):
            self._shards_of[shard["lang"]].append(shard)

    def ordinals(self, lang: pa.Scalar, terms: pa.Array) -> pa.Array:
        """Return the ordinal of each term within `lang`, or null if no shard contains it."""
        shards = self._shards_of.get(lang.as_py(), [])
        ordinals = np.full(len(terms), UNKNOWN)
        for shard, indices in zip(
            shards, _runs([shard["first_term"] for shard in shards], terms)[1:]
        ):
            local_ordinals = self._load(shard["transducer"]).ordinals(
                terms.take(indices)
            )
            ordinals[indices] = np.where(
                local_ordinals == UNKNOWN,
                UNKNOWN,
                shard["first_ordinal"] + local_ordinals,
            )
        return pa.array(ordinals, mask=ordinals == UNKNOWN)


def _runs(lower_bounds: list[str], terms: pa.Array) -> list[np.ndarray]:
    """Range-partition the indices of `terms` by ascending `lower_bounds`. The first group is below the first bound."""
    combined = pa.concat_arrays([pa.array(lower_bounds, pa.string()), terms])
    order = pc.sort_indices(combined).to_numpy().view(np.int64) - len(lower_bounds)
    return [
        indices[indices >= 0] for indices in np.split(order, np.flatnonzero(order < 0))
    ]


def _lookup_text_terms(
    shards: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Count the terms of texts using their language's transducers. Each distinct term is looked up once per slice."""
    lookup = _TermLookup(shards.value)
    for terms in _Terms.of_slices(batches):
        yield terms.counted_by_source(
            lookup.ordinals(terms.lang, terms.different), "ordinal"
        )


def _copartition_terms_with_shards(texts: DataFrame, shards: DataFrame) -> DataFrame:
    """Return partitions that each hold one section's shards, followed by a subset of its term payloads (`parcel`).

    Sections can be skewed, because one may receive any number of sources and out-of-vocabulary terms. Each section is
    therefore assigned a number of tasks based on its total payload size, and its shards are replicated to all of them.
    """
    spark = texts.sparkSession
    bounds = spark.sparkContext.broadcast(_compute_range_bounds(shards))
    packed = texts.mapInArrow(
        partial(_pack_terms, bounds), "section long, parcel binary"
    )
    payloads = stored(
        packed.selectExpr("*", "octet_length(parcel) AS bytes"), "term-parcels"
    )
    section_sizes = dict(payloads.groupBy("section").sum("bytes").collect())
    task_bytes = min(
        sum(section_sizes.values()) // get_shuffle_partitions(spark) + 1, TASK_BYTES
    )
    task_counts = [-(-size // task_bytes) for size in section_sizes.values()]
    assignments = zip(section_sizes, accumulate(task_counts, initial=0), task_counts)
    assignments = broadcast(
        create_local_df(spark, assignments, "section long, first_task int, tasks int")
    )

    section_udf = make_text_udf(partial(_assign_ranges, bounds), "long")
    overlapping_sections = sequence(
        section_udf("first_term", "lang"), section_udf("last_term", "lang")
    )
    replicated_shards = (
        shards.withColumn("section", explode(overlapping_sections))
        .join(assignments, "section")
        .selectExpr(
            *shards.columns,
            "explode(sequence(first_task, first_task + tasks - 1)) AS task",
        )
    )
    return (
        payloads.join(assignments, "section")
        .selectExpr("parcel", "first_task + int(pmod(xxhash64(parcel), tasks)) AS task")
        .unionByName(replicated_shards, True)
        .repartitionById(max(sum(task_counts), 2), "task")
        .sortWithinPartitions(isnull("transducer"))
    )


def _compute_range_bounds(shards: DataFrame) -> list[tuple[str, str]]:
    """Return the (language, term) lower bound of every section except the first.

    Bounds are truncated to `BOUND_CHARS` characters, so a bound may fall inside a shard.
    """
    start_exprs = (f"left({name}, {BOUND_CHARS})" for name in ("lang", "first_term"))
    shard_sizes = shards.selectExpr(
        "lang",
        "first_ordinal",
        f"struct({', '.join(start_exprs)}) AS start",
        "octet_length(transducer) AS bytes",
    )
    section_bytes = max(
        (shard_sizes.groupBy().sum("bytes").first()[0] or 0) // MAX_SECTIONS + 1,
        SECTION_BYTES,
    )
    cumulative = running_sums(
        shard_sizes, [], ["lang", "first_ordinal"], keys=shard_sizes, through="bytes"
    )
    sections = cumulative.groupBy(expr(f"(through - bytes) div {section_bytes}")).agg(
        F.min("start").alias("start")
    )
    return sorted({tuple(section.start) for section in sections.collect()})[1:]


def _assign_ranges(bounds: Broadcast, terms: pa.Array, langs: pa.Array) -> pa.Array:
    return pa.array(
        [
            bisect_right(bounds.value, key)
            for key in zip(langs.to_pylist(), terms.to_pylist())
        ],
        pa.int64(),
    )


def _pack_terms(
    bounds: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Count the terms of each slice of texts by source, and serialise each section's counts into payloads."""
    for terms in _Terms.of_slices(batches):
        lang, counts = terms.lang.as_py(), terms.counted_by_source(
            terms.different, "term"
        )
        first, last = bisect_right(bounds.value, (lang, "")), bisect_right(
            bounds.value, lang, key=itemgetter(0)
        )
        section_indices = _runs(
            [term for _, term in bounds.value[first:last]], counts["term"]
        )
        payloads = [
            (
                section,
                _serialize_payload(counts.take(indices[start : start + PARCEL_ROWS])),
            )
            for section, indices in enumerate(section_indices, first)
            for start in range(0, len(indices), PARCEL_ROWS)
        ]
        if payloads:
            yield pa.record_batch(list(zip(*payloads)), ["section", "parcel"])


def _serialize_payload(rows: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, rows.schema, options=options) as writer:
        writer.write_batch(rows)
    return sink.getvalue().to_pybytes()


def _lookup_packed_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Map the terms in each payload to ordinals. All shard rows must precede the first payload in the partition."""
    shards = []
    lookup = None
    options = pa.ipc.IpcReadOptions(use_threads=False)
    for batch in batches:
        shards += batch.filter(batch["transducer"].is_valid()).to_pylist()
        for payloads in batched(batch["parcel"].drop_null(), PAYLOADS_PER_LOOKUP):
            lookup = lookup or _TermLookup(shards)
            readers = (
                pa.ipc.open_stream(payload.as_py(), options=options)
                for payload in payloads
            )
            counts = pa.concat_batches([reader.read_next_batch() for reader in readers])
            for lang in counts["lang"].unique():
                rows = counts.filter(pc.equal(counts["lang"], lang))
                terms = rows["term"].dictionary_encode()
                ordinals = lookup.ordinals(lang, terms.dictionary).take(terms.indices)
                yield rows.set_column(
                    rows.schema.get_field_index("term"), "ordinal", ordinals
                ).drop_null()
