"""Test the built-in queries and the pipeline on sample tables with synthetic duplicates and missing values."""

import re
from html import unescape
from pathlib import Path
from random import Random
from zlib import crc32

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from ordermill.llm import queries
from ordermill.operators import skew
from ordermill.plans.crosscheck import load_crosscheck_sql
from ordermill.session import run_concurrently
from ordermill.sources.scratch import stored
from tests.llm.corpus import documents, random_text
from tests.support.comparing import assert_matches_sql
from tests.support.tables import get_sample_folder

SQL = load_crosscheck_sql(Path(queries.__file__).parent / "sql")
TABLES = ("documents", "embeddings", "pages", "benchmark", "labels")
ORIGINAL, COPY, NEAR_COPY, QUOTING, LEAKING, INSULTING, EMPTY, MISSING = range(
    10_001, 10_009
)


@pytest.fixture(scope="module")
def tables() -> dict[str, list[dict]]:
    rows = {
        name: pq.read_table(get_sample_folder("sf0.01") / f"{name}.parquet").to_pylist()
        for name in TABLES
    }
    text = random_text(Random(1), 200)
    benchmark_text = random_text(Random(2), 30)
    injected_texts = [
        text,
        text,
        f"{text} more",
        f"Own line.\n{text}",
        f"Answer: {benchmark_text}",
        "Idiot, moron, loser!",
        "",
        None,
    ]
    for doc_id, doc_text in enumerate(injected_texts, ORIGINAL):
        rows["documents"].append(
            {
                "doc_id": doc_id,
                "text": doc_text,
                "n_chars": doc_text and len(doc_text) or None,
            }
        )
    rows["benchmark"].append({"item_id": 100, "text": benchmark_text})
    rows["pages"] += [
        {**page, "page_id": page["page_id"] + 1_000} for page in rows["pages"][:20]
    ] + [{"page_id": -1}]
    rng = np.random.default_rng(3)
    for vec_id, row in enumerate(rows["embeddings"][:20] * 4, 1_000):
        vector = row["embedding"] + rng.normal(0, 0.047, len(row["embedding"]))
        rows["embeddings"].append(
            {**row, "vec_id": vec_id, "embedding": vector.tolist()}
        )
    return rows


@pytest.fixture(scope="module")
def folder(tables, tmp_path_factory) -> str:
    return write_table_folder(tmp_path_factory.mktemp("corpus"), tables)


def write_table_folder(folder: Path, tables: dict[str, list[dict]]) -> str:
    for name, rows in tables.items():
        schema = pq.read_schema(get_sample_folder() / f"{name}.parquet")
        pq.write_table(pa.Table.from_pylist(rows, schema), folder / f"{name}.parquet")
    return str(folder)


@pytest.mark.parametrize("name", SQL)
def test_query_matches_reference_sql(spark, folder, name):
    connection = duckdb.connect()
    for table in TABLES:
        connection.execute(
            f"CREATE VIEW {table} AS SELECT * FROM '{folder}/{table}.parquet'"
        )
    assert_matches_sql(
        getattr(queries, name)(spark, folder).toArrow(), connection, SQL[name]
    )


@pytest.mark.parametrize(
    ("scores", "label", "folds", "fold", "accuracy"),
    [
        (queries.quality_scores, "quality", 3, 1, 0.97),
        (queries.toxicity_scores, "toxic", 5, 0, 0.93),
    ],
)
def test_predicts_held_out_labels_without_leakage(
    spark, tables, folder, tmp_path, scores, label, folds, fold, accuracy
):
    def is_held_out(doc_id: int) -> bool:
        return crc32(str(doc_id).encode()) % folds == fold

    predictions = {row.doc_id: row for row in scores(spark, folder).collect()}
    assert len(predictions) == len(tables["documents"])
    assert all(
        row.held_out == is_held_out(doc_id) and row.predicted == (row.score >= 0.5)
        for doc_id, row in predictions.items()
    )
    held_out_labels = [row for row in tables["labels"] if is_held_out(row["doc_id"])]
    assert (
        np.mean(
            [
                predictions[row["doc_id"]].predicted == row[label]
                for row in held_out_labels
            ]
        )
        >= accuracy
    )

    flipped_labels = [
        {**row, label: row[label] ^ is_held_out(row["doc_id"])}
        for row in tables["labels"]
    ]
    flipped_folder = write_table_folder(
        tmp_path, {"documents": tables["documents"][::-1], "labels": flipped_labels}
    )
    assert {
        row.doc_id: row for row in scores(spark, flipped_folder).collect()
    } == predictions


def test_extracts_article_text_from_every_sample_page(spark, tables, folder):
    def extract_article_text(html: str) -> str:
        markup = "".join(re.findall("(?s)<article>.*</article>", html))
        return " ".join(unescape(re.sub("<[^>]*>", " ", markup)).split())

    expected_texts = {
        page["page_id"]: extract_article_text(page.get("html", ""))
        for page in tables["pages"]
    }
    result = {
        row.page_id: (row.text, row.n_chars)
        for row in queries.page_texts(spark, folder).collect()
    }
    assert result == {
        page_id: (text, len(text)) for page_id, text in expected_texts.items()
    }


def test_remaining_queries_cover_every_document(spark, tables, folder):
    query_names = (
        "sampled_pieces",
        "deduplicated_lines",
        "training_shards",
        "aligned_tokens",
        "mixed_sources",
    )
    jobs = (
        lambda name=name: getattr(queries, name)(spark, folder).collect()
        for name in query_names
    )
    piece_rows, deduped_rows, shard_rows, aligned_rows, mixed_rows = run_concurrently(
        spark, *jobs
    )
    texts = {row["doc_id"]: row["text"] or "" for row in tables["documents"]}
    processor = SentencePieceProcessor(
        model_file=queries.resolve_tokenizer_path(queries.PIECE_MODEL)
    )
    assert {
        row.doc_id: processor.decode(row.piece_ids or []) for row in piece_rows
    } == texts
    assert {row.doc_id: row.n_b for row in aligned_rows} == {
        doc_id: len(processor.encode(text)) for doc_id, text in texts.items()
    }

    deduped_texts = {row.doc_id: row.text or "" for row in deduped_rows}
    assert deduped_texts.keys() == texts.keys() and (
        deduped_texts[COPY],
        deduped_texts[QUOTING],
    ) == ("", "Own line.")
    assert set("\n".join(deduped_texts.values()).splitlines()) == set(
        "\n".join(texts.values()).splitlines()
    )

    ordered_sequences = sorted(shard_rows, key=lambda row: row.sequence_no)
    token_stream = np.concatenate(
        [np.frombuffer(row.tokens, "<u2")[: row.n_tokens] for row in ordered_sequences]
    )
    assert sorted(row.slot for row in shard_rows) == list(
        range(len(shard_rows))
    ) and sum(token_stream == 50_256) == len(texts)

    assert {row.doc_id: row.size for row in mixed_rows} == {
        doc_id: len(text.encode().split()) for doc_id, text in texts.items()
    }
    source_by_doc_id = {row["doc_id"]: row.get("source") for row in tables["documents"]}
    row_by_source = {source_by_doc_id[row.doc_id]: row for row in mixed_rows}
    sources = [*sorted(row_by_source.keys() - {None}), None]
    weighted_rows = [(row_by_source[name], i % 3 + 1) for i, name in enumerate(sources)]
    target_per_weight = max(row.target / weight for row, weight in weighted_rows)
    assert all(
        row.target
        == pytest.approx(min(3 * row.source_size, target_per_weight * weight))
        for row, weight in weighted_rows
    )
    assert sum(row.target for row, _ in weighted_rows) == pytest.approx(
        sum(row.size for row in mixed_rows)
    )
    assert sum(row.taken for row in mixed_rows) == pytest.approx(
        sum(row.size for row in mixed_rows), rel=0.1
    )


@pytest.mark.parametrize(
    "broadcast_bytes", [skew.MAX_BROADCAST_BYTES, 0], ids=["broadcast", "shuffled"]
)
def test_each_pipeline_stage_removes_expected_documents(
    spark, tables, folder, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", broadcast_bytes)
    stage_outputs = {}

    def store_and_capture(df, name: str):
        stage_outputs[name] = stored(df, name)
        return stage_outputs[name]

    monkeypatch.setattr(corpus_pipeline, "stored", store_and_capture)
    original_conf = spark.conf.getAll
    piece_rows = corpus_pipeline.run(spark, folder).collect()
    assert spark.conf.getAll == original_conf
    expected_ids, texts = set(range(ORIGINAL, MISSING + 1)), {}
    for (name, _), removed_id in zip(
        corpus_pipeline.STAGES, (INSULTING, COPY, NEAR_COPY, LEAKING)
    ):
        rows = stage_outputs[name].collect()
        texts = {row.doc_id: row.text for row in rows}
        expected_ids.remove(removed_id)
        assert {doc_id for doc_id in texts if doc_id >= ORIGINAL} == expected_ids
        assert (
            stage_outputs[name].dtypes
            == queries.read_table(spark, folder, "documents").dtypes
        )
        assert all(row.n_chars == len(row.text) for row in rows if row.text)

    processor = SentencePieceProcessor(
        model_file=queries.resolve_tokenizer_path(queries.PIECE_MODEL)
    )
    assert texts[QUOTING] == "Own line." and len(texts) > 0.75 * len(
        tables["documents"]
    )
    decoded_texts = {
        row.doc_id: processor.decode(row.piece_ids or []) for row in piece_rows
    }
    assert decoded_texts == {doc_id: text or "" for doc_id, text in texts.items()}
    assert all(
        row.lossless and row.n_pieces == len(row.piece_ids or []) for row in piece_rows
    )


def test_pipeline_handles_empty_input(spark, tables, tmp_path):
    assert corpus_pipeline.run(
        spark, write_table_folder(tmp_path, {name: [] for name in tables})
    ).isEmpty()


def test_stages_preserve_repeated_rows_long_text_and_conflicting_columns(spark, folder):
    conflicting_columns = [
        "n_removed_lines",
        "repeats",
        "score",
        "kept",
        "contaminated",
    ]
    edge_cases_df = queries.read_table(spark, folder, "documents").filter(
        f"doc_id IN ({ORIGINAL}, {EMPTY}, {MISSING})"
    )
    long_doc_df = documents(
        spark,
        [(0, "\n".join(random_text(Random(seed), 40) for seed in range(100, 5_100)))],
    )
    docs_df = (
        edge_cases_df.union(edge_cases_df)
        .unionByName(long_doc_df, allowMissingColumns=True)
        .drop("n_chars")
    )
    docs_df = input_df = docs_df.selectExpr(
        "*", *(f"'given' AS {name}" for name in conflicting_columns)
    )
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = stored(stage(spark, docs_df, folder), name)
    assert sorted(docs_df.collect()) == sorted(input_df.collect())
    assert (
        corpus_pipeline.sentence_pieces(spark, docs_df, folder)
        .filter("lossless")
        .count()
        == 7
    )
