"""Predefined queries that run each operator on a full table in a data directory."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, expr

from ordermill.llm.alignment import compute_alignment_digests
from ordermill.llm.byte_pairs import BytePairEncoder
from ordermill.llm.decontamination import detect_contamination
from ordermill.llm.divergence import source_divergence
from ordermill.llm.embedding_dedup import find_embedding_duplicates
from ordermill.llm.html_text import extract_main_text
from ordermill.llm.line_dedup import remove_repeated_chunks
from ordermill.llm.minhash_dedup import near_duplicates
from ordermill.llm.mixing import plan_mix, word_count
from ordermill.llm.page_archive import archive_pages, read_archived_pages
from ordermill.llm.quality import fit_quality_model, score_quality
from ordermill.llm.sentence_pieces import encode_pieces, load_piece_model
from ordermill.llm.signatures import MinHash
from ordermill.llm.spelling import ByteLevelTokenizer, PieceTokenizer
from ordermill.llm.token_shards import read_training_shards, write_training_shards
from ordermill.llm.toxicity import ToxicityModel, fit_toxicity_model, score_toxicity
from ordermill.operators.ordering import running_sums
from ordermill.sources.scratch import generate_scratch_path, stored
from ordermill.sources.tables import repartition_if_few_splits

PIECE_MODEL = "piece_bpe_32k.model"
BYTE_PAIR_RANKS = "byte_bpe_multi_50k.tiktoken"
BYTE_LEVEL_MODEL = "byte_bpe_50k.json"
# (number of folds, index of the held-out fold)
QUALITY_FOLD = (3, 1)
TOXICITY_FOLD = (5, 0)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a tokenizer file in `tokenizer_dir`, which defaults to `$TOKENIZER_DIR`."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the labelled documents in `data_dir`, excluding the held-out fold."""
    labels = _read_training_labels(spark, data_dir, "toxic", TOXICITY_FOLD)
    return fit_toxicity_model(_read_documents(spark, data_dir), labels)


def as_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize documents, returning `doc_id`, sampled `piece_ids`, `n_pieces` and the round-trip flag `lossless`."""
    encoded = encode_pieces(
        docs.select("doc_id", "text"),
        load_piece_model(resolve_tokenizer_path(PIECE_MODEL, tokenizer_dir)),
    )
    return encoded.selectExpr(
        "doc_id",
        "piece_ids",
        "coalesce(array_size(piece_ids), 0L) AS n_pieces",
        "lossless",
    )


def sampled_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Sample a segmentation for each document, seeded by its id, and verify that it decodes to the original text."""
    return as_pieces(_read_documents(spark, data_dir), tokenizer_dir)


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster embeddings within each label, linking pairs with a cosine similarity of at least 0.93."""
    return find_embedding_duplicates(
        read_table(spark, data_dir, "embeddings"), threshold=0.93
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents, linking pairs with a Jaccard similarity of at least 0.85 on 3-word shingles."""
    return near_duplicates(
        _read_documents(spark, data_dir), MinHash(shingle_words=3, similarity=0.85)
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for quality, with a third of the labels held out."""
    docs = _read_documents(spark, data_dir)
    model = fit_quality_model(
        docs, _read_training_labels(spark, data_dir, "quality", QUALITY_FOLD)
    )
    return _select_predictions(score_quality(docs, model), QUALITY_FOLD)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, with a fifth of the labels held out."""
    return _select_predictions(
        score_toxicity(
            _read_documents(spark, data_dir), train_toxicity_model(spark, data_dir)
        ),
        TOXICITY_FOLD,
    )


def archive_round_trip(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives in `output` or a scratch directory, then read back the record metadata."""
    output_dir = output or generate_scratch_path(spark, "archives")
    archive_pages(_read_pages(spark, data_dir), output_dir)
    records = read_archived_pages(spark, output_dir)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate passages across the corpus, keeping the first occurrence of each."""
    deduplicated = remove_repeated_chunks(
        _read_documents(spark, data_dir).select("doc_id", "text")
    )
    return deduplicated.selectExpr(
        "doc_id", "text", "bigint(length(text)) AS n_chars", "n_removed_lines"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    extracted = extract_main_text(_read_pages(spark, data_dir))
    return extracted.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars"
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that are covered by a 13-gram from the benchmark."""
    report = detect_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return report.selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(sort_array(CAST(item_ids AS array<string>)), ','), 256) AS items_sha256",
        "contaminated",
    )


def training_shards(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents as shuffled token sequences to `output` or a scratch directory, then read them back."""
    output_dir = output or generate_scratch_path(spark, "shards")
    encoder = BytePairEncoder(resolve_tokenizer_path(BYTE_PAIR_RANKS, tokenizer_dir))
    write_training_shards(
        _read_documents(spark, data_dir), encoder, output_dir, key="epoch 1"
    )
    return read_training_shards(spark, output_dir)


def diverging_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each source within a language, rank its overrepresented terms and rank the other sources by distance."""
    return source_divergence(
        _read_documents(spark, data_dir), least_documents=3, top_terms=200
    )


def aligned_tokens(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Align each document's byte-level and SentencePiece tokens, and summarize the alignment groups and links."""
    byte_tokenizer = ByteLevelTokenizer(
        resolve_tokenizer_path(BYTE_LEVEL_MODEL, tokenizer_dir)
    )
    piece_tokenizer = PieceTokenizer(resolve_tokenizer_path(PIECE_MODEL, tokenizer_dir))
    return compute_alignment_digests(
        _read_documents(spark, data_dir), byte_tokenizer, piece_tokenizer
    )


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the words each document contributes to a corpus-sized mix, with source weights cycling 1, 2, 3."""
    doc_sizes = stored(
        _read_documents(spark, data_dir).select(
            "doc_id", "source", word_count().alias("size")
        ),
        "sizes",
    )
    sources = doc_sizes.selectExpr("source IS NULL AS is_last", "source").distinct()
    ranked_sources = running_sums(sources, [], ["is_last", "source"], place="1")
    plan = plan_mix(
        doc_sizes,
        ranked_sources.selectExpr("source", "(place - 1) % 3 + 1 AS weight"),
        share=1.0,
        max_repeats=3,
    )
    return plan.selectExpr(
        "doc_id", "size", "source_size", "target", "size * copies AS taken", "copies"
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_few_splits(read_table(spark, data_dir, "documents"), "doc_id")


def _read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_few_splits(read_table(spark, data_dir, "pages"), "page_id")


def _is_held_out(n_folds: int, held_out_fold: int) -> Column:
    return crc32(col("doc_id").cast("string")) % n_folds == held_out_fold


def _read_training_labels(
    spark: SparkSession, data_dir: str, label: str, fold: tuple[int, int]
) -> DataFrame:
    return (
        read_table(spark, data_dir, "labels")
        .filter(~_is_held_out(*fold))
        .selectExpr("doc_id", f"{label} AS label")
    )


def _select_predictions(scored_df: DataFrame, fold: tuple[int, int]) -> DataFrame:
    predicted = expr("int(score >= 0.5) AS predicted")
    return scored_df.select(
        "doc_id", _is_held_out(*fold).alias("held_out"), "score", predicted
    )
