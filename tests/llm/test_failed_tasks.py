"""Tests that task retries do not change operator results. Each input task fails once, after emitting all its rows."""

from pathlib import Path
from random import Random

import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame

from ordermill.llm.byte_pairs import BytePairEncoder
from ordermill.llm.line_dedup import remove_repeated_chunks
from ordermill.llm.minhash_dedup import near_duplicates
from ordermill.llm.mixing import mix_sources
from ordermill.llm.page_archive import archive_pages, read_archived_pages
from ordermill.llm.queries import BYTE_PAIR_RANKS, as_pieces, resolve_tokenizer_path
from ordermill.llm.token_shards import write_training_shards
from tests.llm.corpus import documents, random_text
from tests.support.comparing import collect_sorted

ROWS = [
    (doc_id, random_text(Random(doc_id % 20), 300) + f"\nNumber {doc_id % 40}")
    for doc_id in range(60)
]


@pytest.fixture
def steady(spark) -> DataFrame:
    return documents(spark, ROWS).coalesce(2)


@pytest.fixture
def failing(steady, tmp_path_factory):
    marker_dir = tmp_path_factory.mktemp("failures")

    def fail_first_attempt(batches):
        yield from batches
        if (task_context := TaskContext.get()).attemptNumber() == 0:
            (marker_dir / str(task_context.taskAttemptId())).touch()
            raise OSError("this failure is made up for the test")

    yield steady.mapInArrow(fail_first_attempt, steady.schema)
    assert any(marker_dir.iterdir())


def mixed(docs: DataFrame) -> DataFrame:
    sized_docs = docs.selectExpr(
        "*", "string(doc_id % 3) AS source", "length(text) AS size"
    )
    return mix_sources(
        sized_docs, sized_docs.selectExpr("source", "int(source) + 1 AS weight")
    )


@pytest.mark.parametrize(
    "operator", [as_pieces, remove_repeated_chunks, near_duplicates, mixed]
)
def test_output_is_unchanged_after_task_retries(steady, failing, operator):
    assert collect_sorted(operator(failing)) == collect_sorted(operator(steady))


def test_pages_are_archived_exactly_once_after_task_retries(spark, failing, tmp_path):
    archive_pages(
        failing.selectExpr("doc_id AS page_id", "string(NULL) AS url", "text AS html"),
        str(tmp_path),
    )
    records = read_archived_pages(spark, str(tmp_path)).select(
        "page_id", "refers_to", "payload_bytes"
    )
    assert collect_sorted(records) == [
        (page_id, page_id + 40 if page_id < 20 else None, len(text.encode()))
        for page_id, text in ROWS
    ]


def test_shards_are_byte_identical_after_task_retries(steady, failing, tmp_path):
    def write_and_read_shards(docs: DataFrame, output_dir: Path) -> list[bytes]:
        encoder = BytePairEncoder(resolve_tokenizer_path(BYTE_PAIR_RANKS))
        write_training_shards(
            docs,
            encoder,
            str(output_dir),
            "key",
            sequence_length=64,
            shard_sequences=300,
        )
        return [file.read_bytes() for file in sorted(output_dir.glob("shard-*"))]

    expected = write_and_read_shards(steady, tmp_path / "steady")
    assert (
        len(expected) > 1
        and write_and_read_shards(failing, tmp_path / "failing") == expected
    )
