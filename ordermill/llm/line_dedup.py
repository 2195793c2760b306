"""Passage-level deduplication using content-defined chunks of lines.

Duplicates are detected by chunk, verified byte for byte and extended line by line; see `line_chunks`. Only probe
fingerprints are counted across the whole corpus. If a fingerprint occurs more than once, the probe's bytes are fetched
for an exact comparison. Documents are read three times and never shuffled.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, struct

from ordermill.llm.arrays import (
    list_array,
    mask_nulls,
    offsets_to_parent_indices,
    concat_ranges,
    sorted_distinct,
    make_text_udf,
    text_slices,
)
from ordermill.llm.columns import unique_column_name
from ordermill.llm.findings import ROW_LOCATOR, Corpus, Findings
from ordermill.llm.line_chunks import ChunkingConfig, Chunks, ProbeKind, Probes
from ordermill.operators.skew import shuffle_join, with_group_aggregates
from ordermill.sources.scratch import stored

POSITION_KEY = ("doc_id", "row_hash", "first")
CONTENT_SCHEMA = "doc_id long, home long, row_hash long, first long, stop long, is_chunk boolean, fingerprint long, content binary"


def remove_repeated_chunks(
    docs: DataFrame,
    chunking: ChunkingConfig = ChunkingConfig(),
    count_column: str = "n_removed_lines",
) -> DataFrame:
    """Remove passages from `text` that occur earlier in the corpus, and add the number of removed lines.

    The first occurrence in the document with the lowest id is kept. A single short line is never removed, nor are a
    few lines with very few words, such as closing brackets. A passage is removed with its trailing line endings, or its
    leading ones if it ends the text; all other bytes are preserved. Every row is returned, even if its text ends up empty.

    Texts are never truncated. Null texts, empty texts and rows without an id are unchanged. Duplicate rows count as one
    document and get the same result. Different texts that share an id are ordered by hash. Empty input produces empty
    output.
    """
    corpus = Corpus(docs)
    texts = corpus.texts.filter("doc_id IS NOT NULL")
    fetch_contents = partial(
        _fetch_candidate_contents, chunking, _find_candidates(texts, chunking)
    )
    contents = stored(
        texts.mapInArrow(fetch_contents, CONTENT_SCHEMA), "probe-contents"
    )
    dedup_key = ["fingerprint", "content"]
    repeats = (
        with_group_aggregates(
            contents,
            dedup_key,
            POSITION_KEY,
            origin=f"min(struct({', '.join(POSITION_KEY)}))",
        )
        .filter(struct(*POSITION_KEY) != col("origin"))
        .groupBy(*ROW_LOCATOR)
        .agg(expr("collect_set(struct(first, stop, is_chunk)) AS repeats"))
    )

    dedup_udf = make_text_udf(
        partial(
            _remove_duplicate_passages, chunking, Findings.file(repeats, "repeats")
        ),
        "struct<text: binary, lines: long>",
    )
    temp_column = unique_column_name(docs, "rest")
    output_columns = {
        "text": coalesce(col(temp_column)["text"].cast("string"), "text"),
        count_column: col(temp_column)["lines"],
    }
    # Mark the UDF nondeterministic so that a downstream filter on its result does not make Spark evaluate it twice.
    deduplicated = dedup_udf.asNondeterministic()("text", *corpus.address)
    return (
        corpus.docs.withColumn(temp_column, deduplicated)
        .withColumns(output_columns)
        .drop(temp_column)
    )


def _find_candidates(texts: DataFrame, chunking: ChunkingConfig) -> Findings:
    """Find each document's fingerprints that occur more than once in the corpus, with the `lowest_id` that has each."""

    def compute_fingerprints(text_batch: pa.Array) -> pa.Array:
        probes = Probes(text_batch, chunking)
        return list_array(probes.fingerprints, probes.offsets)

    fingerprints = make_text_udf(compute_fingerprints, "array<long>")("text").alias(
        "fingerprints"
    )
    fingerprinted = stored(
        texts.select("doc_id", *ROW_LOCATOR, fingerprints), "fingerprints"
    )
    # Texts with the same id share their candidates, which keeps the large exploded table narrow.
    probes = fingerprinted.selectExpr("doc_id", "explode(fingerprints) AS fingerprint")
    suspects = (
        with_group_aggregates(
            probes,
            ["fingerprint"],
            ["doc_id"],
            lowest_id="min(doc_id)",
            count="count(*)",
        )
        .filter("count > 1")
        .groupBy("doc_id")
        .agg(expr("collect_set(struct(fingerprint, lowest_id)) AS suspects"))
    )
    return Findings.file(
        shuffle_join(
            fingerprinted.drop("fingerprints").distinct(), suspects, ["doc_id"]
        ),
        "suspects",
    )


def _fetch_candidate_contents(
    chunking: ChunkingConfig, suspects: Findings, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the bytes of each candidate probe that is its fingerprint's first occurrence or needed to cover a duplicate."""
    for batch in batches:
        candidates = suspects.at(*batch.select(ROW_LOCATOR).columns)
        batch = batch.filter(candidates.is_valid())
        candidates = candidates.drop_null()
        for row_slice in text_slices(batch["text"]):
            rows, (candidate_fingerprints, lowest_ids) = (
                batch[row_slice],
                candidates[row_slice].flatten().flatten(),
            )
            probes = Probes(rows["text"], chunking)
            match_indices = (
                pc.index_in(probes.fingerprints, candidate_fingerprints)
                .fill_null(-1)
                .to_numpy()
            )
            selected, row_indices = np.flatnonzero(
                match_indices >= 0
            ), offsets_to_parent_indices(probes.offsets)
            _, first_indices = np.unique(
                row_indices[selected] << 32 | match_indices[selected], return_index=True
            )
            originals = selected[first_indices]
            originals = originals[
                lowest_ids.to_numpy()[match_indices[originals]]
                == rows["doc_id"].to_numpy()[row_indices[originals]]
            ]
            selected = np.append(
                originals, probes.fewest_of(np.setdiff1d(selected, originals))
            )

            line_offsets = probes.lines.offsets[row_indices[selected]]
            columns = {
                name: rows[name].take(row_indices[selected])
                for name in ("doc_id", *ROW_LOCATOR)
            }
            columns |= {
                "first": probes.firsts[selected] - line_offsets,
                "stop": probes.stops[selected] - line_offsets,
            }
            columns |= {
                "is_chunk": probes.kinds[selected] == ProbeKind.CHUNK,
                "fingerprint": probes.fingerprints[selected],
            }
            yield pa.record_batch(columns | {"content": probes.contents(selected)})


def _remove_duplicate_passages(
    chunking: ChunkingConfig, repeats: Findings, texts: pa.Array, *address: pa.Array
) -> pa.Array:
    """Return each text with duplicate passages removed (null if it has no duplicate probes) and its removed line count."""
    duplicates = repeats.at(*address)
    cleaned_texts = [None] * len(texts)
    removed_counts = np.zeros(len(texts), np.int64)
    chunks = Chunks(mask_nulls(texts, np.asarray(duplicates.is_null())), chunking)
    lines = chunks.lines
    for row in np.flatnonzero(duplicates.is_valid()).tolist():
        starts, stops, is_chunk = (
            field.to_numpy(zero_copy_only=False)
            for field in duplicates[row].values.flatten()
        )
        duplicate_lines = lines.offsets[row] + sorted_distinct(
            concat_ranges(starts, stops - starts)
        )
        chunk_starts = set((lines.offsets[row] + starts[is_chunk]).tolist())
        kept_segments = []
        position = lines.text_offsets[row]
        for run in np.split(
            duplicate_lines, np.flatnonzero(np.diff(duplicate_lines) > 1) + 1
        ):
            num_words = chunks.line_words[run].sum()
            has_chunk = not chunk_starts.isdisjoint(run.tolist())
            if num_words <= chunking.passage_words and not (
                has_chunk and num_words >= chunking.least_words
            ):
                continue
            if run[-1] + 1 < lines.offsets[row + 1]:
                start = lines.starts[run[0]]
                end = lines.starts[run[-1] + 1]
            elif run[0] > lines.offsets[row]:
                start = lines.ends[run[0] - 1]
                end = lines.ends[run[-1]]
            else:
                start, end = lines.text_offsets[row : row + 2]
            kept_segments.append(lines.data[position:start])
            position = end
            removed_counts[row] += len(run)
        cleaned_texts[row] = b"".join(
            [*kept_segments, lines.data[position : lines.text_offsets[row + 1]]]
        )
    return pa.StructArray.from_arrays(
        [pa.array(cleaned_texts, pa.binary()), removed_counts], ["text", "lines"]
    )
