"""Read and write shards of token sequences, stored in training order.

Documents are tokenized, concatenated in id order into one stream, and split into fixed-length sequences. A keyed
permutation assigns each sequence a slot. Each shard file stores a range of slots at a fixed stride with no header, so
a trainer can read sequentially and resume from any slot with a single seek.

The output directory contains `shard-<number>.bin` files, the Parquet table `documents` (`doc_id`, the stream offset
`first_token`, `n_tokens`), and `manifest.json`, which is written last.
"""

import json
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow.fs import FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import make_valid_utf8, spark_partition_id

from ordermill.llm.arrays import (
    binary_array,
    sorted_distinct,
    make_text_udf,
    text_slices,
)
from ordermill.llm.byte_pairs import BytePairEncoder
from ordermill.llm.columns import DOCUMENT_KEY, attach_results, select_keyed_text
from ordermill.llm.permutation import FeistelPermutation
from ordermill.operators.ordering import running_sums
from ordermill.sources.filesystem import HadoopFolder
from ordermill.sources.scratch import generate_scratch_path, stored
from ordermill.sources.task_files import resolve, write_atomic

MANIFEST = "manifest.json"
# Larger slices contain more repeated words, which only need to be encoded once.
SLICE_BYTES = 16 << 20
SEQUENCES_PER_READ = 1024
FRAGMENT_SCHEMA = "shard int, place long, tokens binary"


@dataclass(frozen=True)
class ShardLayout:
    """Shard metadata stored in the manifest. `token_type` is a NumPy dtype string; `pad_id` pads the last sequence."""

    n_tokens: int
    sequence_length: int
    shard_sequences: int
    token_type: str
    pad_id: int
    key: str

    @property
    def n_sequences(self) -> int:
        return -(-self.n_tokens // self.sequence_length)

    @property
    def n_shards(self) -> int:
        return -(-self.n_sequences // self.shard_sequences)

    @property
    def stride(self) -> int:
        """Size of one sequence in bytes."""
        return self.sequence_length * np.dtype(self.token_type).itemsize

    @property
    def order(self) -> FeistelPermutation:
        """Permutation that maps a sequence's index in the stream to its slot."""
        return FeistelPermutation(self.n_sequences, self.key)

    def slots(self, shard: int) -> range:
        return range(
            shard * self.shard_sequences,
            min((shard + 1) * self.shard_sequences, self.n_sequences),
        )

    def tokens_in(self, shard: int) -> int:
        """Return the number of tokens in a shard, excluding padding."""
        slots = self.slots(shard)
        padded_slot = int(self.order.forward(np.array([self.n_sequences - 1]))[0])
        return len(slots) * self.sequence_length - (
            -self.n_tokens % self.sequence_length if padded_slot in slots else 0
        )


def shard_path(folder: str, shard: int) -> str:
    return f"{folder}/shard-{shard:08d}.bin"


def write_training_shards(
    docs: DataFrame,
    encoder: BytePairEncoder,
    folder: str,
    key: str,
    sequence_length: int = 2048,
    shard_sequences: int = 8192,
) -> ShardLayout:
    """Tokenize each `text` in full, append the end-of-text token, and write the sequences to a new directory.

    The output depends only on the documents and arguments, so a shard can safely be rewritten after executor loss.
    Texts are encoded twice, first only to count tokens, which avoids storing an intermediate copy of all tokens.
    Between the passes, each document's stream offset is saved by source partition, so the texts need no shuffle. Tokens
    are shuffled once, and each task holds one shard in memory. If `docs` is partitioned differently on the second read,
    which does not happen for a materialized table, the write is retried using a join.

    A null or empty text produces only the end-of-text token. Duplicate rows are written once, and distinct texts with
    the same id are ordered by hash. Texts with a null id come first, also ordered by hash. Empty input produces a
    manifest and no shards.
    """
    spark = docs.sparkSession
    output_dir = HadoopFolder(docs.sparkSession, folder)
    if output_dir.names():
        raise FileExistsError(f"{folder} is not empty")
    docs = docs.select("doc_id", make_valid_utf8("text").alias("text"))
    texts = select_keyed_text(docs).withColumn("home", spark_partition_id())
    token_offsets = _places_in_stream(texts, encoder)
    token_offsets.select("doc_id", "first_token", "n_tokens").write.parquet(
        f"{folder}/documents"
    )
    offsets_dir = generate_scratch_path(spark, "places-by-home")
    token_offsets.select("home", "row_hash", "first_token").repartition(
        "home"
    ).write.partitionBy("home").parquet(offsets_dir)

    n_tokens = token_offsets.agg(F.sum("n_tokens")).first()[0] or 0
    token_type = "<u2" if encoder.end_of_text < 1 << 16 else "<u4"
    layout = ShardLayout(
        n_tokens, sequence_length, shard_sequences, token_type, encoder.end_of_text, key
    )
    encode_batches = partial(_encode_fragments, encoder, layout)
    fragments = texts.mapInArrow(
        lambda batches: encode_batches(_attach_token_offsets(offsets_dir, batches)),
        FRAGMENT_SCHEMA,
    )
    if not _write_shards(fragments, folder, layout):
        joined = attach_results(
            docs, token_offsets.select(*DOCUMENT_KEY, "first_token")
        ).filter("first_token IS NOT NULL")
        if not _write_shards(
            joined.mapInArrow(encode_batches, FRAGMENT_SCHEMA), folder, layout
        ):
            raise RuntimeError("the documents changed between counting and writing")
    output_dir.publish_text(MANIFEST, json.dumps(asdict(layout), indent=2))
    return layout


def read_training_shards(
    spark: SparkSession, folder: str, first_slot: int = 0
) -> DataFrame:
    """Read the sequences starting at `first_slot`, using one task per shard. Earlier slots are never read.

    Returns `slot`, `sequence_no` in the stream, `shard`, `byte_offset`, `n_tokens` excluding padding, and raw `tokens`.
    """
    layout = ShardLayout(**json.loads(HadoopFolder(spark, folder).read_text(MANIFEST)))

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in (shard for batch in batches for shard in batch["id"].to_pylist()):
            for slots, content in _read_shard(folder, layout, shard, first_slot):
                tokens = binary_array(
                    np.frombuffer(content, np.uint8),
                    layout.stride * np.arange(len(slots) + 1),
                )
                columns = [slots, layout.order.inverse(slots), tokens.cast(pa.binary())]
                yield pa.record_batch(columns, ["slot", "sequence_no", "tokens"])

    shards = range(first_slot // layout.shard_sequences, layout.n_shards)
    shard_ids_df = spark.range(
        shards.start, shards.stop, numPartitions=max(len(shards), 1)
    )
    return shard_ids_df.mapInArrow(
        read_partition, "slot long, sequence_no long, tokens binary"
    ).selectExpr(
        "slot",
        "sequence_no",
        f"slot div {layout.shard_sequences} AS shard",
        f"slot % {layout.shard_sequences} * {layout.stride} AS byte_offset",
        f"least({layout.sequence_length}, {layout.n_tokens} - sequence_no * {layout.sequence_length}) AS n_tokens",
        "tokens",
    )


def _places_in_stream(texts: DataFrame, encoder: BytePairEncoder) -> DataFrame:
    """Compute each distinct row's stream offset (`first_token`), `n_tokens` and lowest source partition id (`home`)."""
    count_tokens_udf = make_text_udf(
        lambda text_slice: pa.array(np.diff(encoder.encode(text_slice)[1]) + 1),
        "long",
        SLICE_BYTES,
    )
    grouped = texts.withColumn("n_tokens", count_tokens_udf("text")).groupBy(
        *DOCUMENT_KEY, "n_tokens"
    )
    token_counts = stored(grouped.agg(F.min("home").alias("home")), "token-counts")
    end_offsets = running_sums(
        token_counts, [], DOCUMENT_KEY, keys=token_counts, end_token="n_tokens"
    )
    return stored(
        end_offsets.selectExpr(
            "* EXCEPT (end_token)", "end_token - n_tokens AS first_token"
        ),
        "places",
    )


def _attach_token_offsets(
    offsets_dir: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield `text` and `first_token` for the rows that have an offset saved for this partition."""
    token_offsets = None
    for batch in batches:
        if token_offsets is None:
            filesystem, path = resolve(f"{offsets_dir}/home={batch['home'][0].as_py()}")
            if filesystem.get_file_info(path).type == FileType.NotFound:
                return
            token_offsets = pq.read_table(
                path, filesystem=filesystem, partitioning=None, use_threads=False
            )
        first_tokens = (
            token_offsets["first_token"]
            .take(pc.index_in(batch["row_hash"], token_offsets["row_hash"]))
            .combine_chunks()
        )
        joined = pa.record_batch([batch["text"], first_tokens], ["text", "first_token"])
        yield (
            joined.filter(first_tokens.is_valid())
            if first_tokens.null_count
            else joined
        )


def _encode_fragments(
    encoder: BytePairEncoder, layout: ShardLayout, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Tokenize documents and split them at sequence boundaries, yielding each fragment with its shard and offset."""
    for batch in batches:
        for rows in text_slices(batch["text"], SLICE_BYTES):
            ids, offsets = encoder.encode(batch["text"][rows])
            ids = np.insert(
                ids.astype(layout.token_type), offsets[1:], encoder.end_of_text
            )
            offsets = offsets + np.arange(len(offsets))
            first_tokens = batch["first_token"][rows].to_numpy()
            first_splits = offsets[:-1] + -first_tokens % layout.sequence_length
            split_points = (
                np.arange(start, end, layout.sequence_length)
                for start, end in zip(first_splits, offsets[1:])
            )
            boundaries = sorted_distinct(np.concatenate([offsets, *split_points]))

            doc_indices = np.searchsorted(offsets, boundaries[:-1], side="right") - 1
            stream_offsets = (
                first_tokens[doc_indices] + boundaries[:-1] - offsets[doc_indices]
            )
            sequences, offset_in_sequence = np.divmod(
                stream_offsets, layout.sequence_length
            )
            shards, slot_in_shard = np.divmod(
                layout.order.forward(sequences), layout.shard_sequences
            )
            tokens = binary_array(ids.view(np.uint8), ids.itemsize * boundaries).cast(
                pa.binary()
            )
            columns = [
                shards.astype(np.int32),
                slot_in_shard * layout.sequence_length + offset_in_sequence,
                tokens,
            ]
            yield pa.record_batch(columns, ["shard", "place", "tokens"])


def _write_shards(fragments: DataFrame, folder: str, layout: ShardLayout) -> bool:
    """Write the fragments using one task per shard. Return whether every shard was complete."""
    by_shard = fragments.repartitionById(max(layout.n_shards, 1), "shard")
    return (
        by_shard.mapInArrow(partial(_write_shard, folder, layout), "shard int").count()
        == layout.n_shards
    )


def _write_shard(
    folder: str, layout: ShardLayout, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Copy each fragment to its offset in the shard buffer, avoiding a sort. Write the shard only if it is complete."""
    shard, buffer, fragment_lengths = None, None, {}
    for batch in batches:
        if buffer is None:
            shard = batch["shard"][0].as_py()
            buffer = np.full(
                len(layout.slots(shard)) * layout.sequence_length,
                layout.pad_id,
                layout.token_type,
            )
        for offset, tokens in zip(batch["place"].to_pylist(), batch["tokens"]):
            ids = np.frombuffer(tokens.as_buffer(), layout.token_type)
            buffer[offset : offset + len(ids)] = ids
            fragment_lengths[offset] = len(ids)
    if buffer is not None and sum(fragment_lengths.values()) == layout.tokens_in(shard):
        write_atomic(shard_path(folder, shard), buffer.view(np.uint8).data)
        yield pa.record_batch([pa.array([shard], pa.int32())], ["shard"])


def _read_shard(
    folder: str, layout: ShardLayout, shard: int, first_slot: int
) -> Iterator[tuple[np.ndarray, bytes]]:
    slots, (filesystem, path) = layout.slots(shard), resolve(shard_path(folder, shard))
    with filesystem.open_input_file(path) as file:
        if file.size() != len(slots) * layout.stride:
            raise OSError(f"{path} does not have the size that the manifest gives it")
        for start in range(
            max(slots.start, first_slot), slots.stop, SEQUENCES_PER_READ
        ):
            batch_slots = np.arange(start, min(start + SEQUENCES_PER_READ, slots.stop))
            yield batch_slots, file.read_at(
                len(batch_slots) * layout.stride, (start - slots.start) * layout.stride
            )
