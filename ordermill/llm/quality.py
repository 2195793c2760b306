"""A document quality classifier using gradient-boosted trees on full-text statistics."""

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ordermill.llm.arrays import (
    list_array,
    offsets_to_parent_indices,
    range_sums,
    make_text_udf,
)
from ordermill.llm.boosting import BoostingParams, Forest, fit_forest
from ordermill.llm.labelled import sample_labelled_docs
from ordermill.llm.words import (
    LINE_ENDS,
    WHITE_SPACE,
    Shingles,
    Tokens,
    count_distinct_hashes,
)

# A byte belongs to the first class that lists it.
BYTE_CLASSES = {
    "lower_case": string.ascii_lowercase.encode(),
    "upper_case": string.ascii_uppercase.encode(),
    "non_ascii": bytes(range(128, 256)),
    "digit": string.digits.encode(),
    "white_space": WHITE_SPACE,
    "sentence_end": b".!?",
    "punctuation": b",;:'\"()-",
    "symbol": bytes(range(128)),
}
CLASS_OF_BYTE = bytes(
    [code in members for members in BYTE_CLASSES.values()].index(True)
    for code in range(256)
)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 50_000,
    boosting: BoostingParams = BoostingParams(),
) -> Forest:
    """Fit a forest to `label` (1 for good) on at most `max_rows` documents drawn by `sample_labelled_docs`.

    Features are computed on the executors, and the texts are not collected to the driver. Duplicate rows count once.
    With no labels every score is 0.5, and with a single class every document is assigned that class.
    """
    sample = sample_labelled_docs(docs, labels, max_rows)
    featurized = sample.withColumn(
        "text", make_text_udf(_statistics_lists, "array<double>")("text")
    )
    rows = (
        featurized.withColumnRenamed("text", "statistics")
        .dropDuplicates(["doc_id"])
        .toArrow()
        .sort_by("doc_id")
    )
    num_features = len(document_statistics(pa.array([""])))
    features = (
        rows["statistics"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, num_features)
    )
    return fit_forest(features, rows["label"].to_numpy(), boosting)


def score_quality(docs: DataFrame, model: Forest) -> DataFrame:
    """Add `score`, the predicted probability that `text` is good quality. Requires no shuffle.

    The score depends only on the full, untruncated text, so identical texts get identical scores. Null counts as empty.
    """

    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.probabilities(_statistics_matrix(texts)))

    return docs.withColumn("score", make_text_udf(score, "double")("text"))


def document_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute size features, byte, word and line ratios, and repetition metrics. All are 0 for an empty text."""
    words = Tokens.split(texts, WHITE_SPACE, fold_case=True)
    lines = Tokens.split(texts, LINE_ENDS)
    sizes = np.diff(lines.text_offsets)
    class_names = list(BYTE_CLASSES)
    classes = np.frombuffer(lines.data.tobytes().translate(CLASS_OF_BYTE), np.uint8)
    class_counts = np.bincount(
        offsets_to_parent_indices(lines.text_offsets) * len(class_names) + classes,
        minlength=len(texts) * len(class_names),
    )
    hashes, lengths = words.hashes(), words.lengths
    repeats_previous = hashes == np.roll(hashes, 1)
    repeats_previous[words.offsets[:-1][words.counts > 0]] = False

    def mean(values: np.ndarray, tokens: Tokens = words) -> np.ndarray:
        return range_sums(values.astype(np.int64), tokens.offsets) / np.maximum(
            tokens.counts, 1
        )

    def duplicate_ratio(item_hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        counts = np.diff(offsets)
        return (counts - count_distinct_hashes(item_hashes, offsets)) / np.maximum(
            counts, 1
        )

    trigrams = Shingles(words, 3)
    return {
        "bytes": sizes,
        "words": words.counts,
        "lines": lines.counts,
        **{
            f"{name}_bytes": class_counts[class_id :: len(class_names)]
            / np.maximum(sizes, 1)
            for class_id, name in enumerate(class_names)
        },
        "word_length": mean(lengths),
        "word_length_variance": mean(lengths**2) - mean(lengths) ** 2,
        "short_words": mean(lengths <= 3),
        "long_words": mean(lengths > 20),
        "capitalised_words": mean(
            classes[words.starts] == class_names.index("upper_case")
        ),
        "words_ending_in_symbol": mean(
            classes[words.ends - 1] == class_names.index("symbol")
        ),
        "echoed_words": mean(repeats_previous),
        "repeated_words": duplicate_ratio(hashes, words.offsets),
        "repeated_triples": duplicate_ratio(trigrams.hashes(hashes), trigrams.offsets),
        "line_length": mean(lines.lengths, lines),
        "finished_lines": mean(
            classes[lines.ends - 1] == class_names.index("sentence_end"), lines
        ),
        "repeated_lines": duplicate_ratio(lines.hashes(), lines.offsets),
    }


def _statistics_matrix(texts: pa.Array) -> np.ndarray:
    return np.column_stack(list(document_statistics(texts).values()))


def _statistics_lists(texts: pa.Array) -> pa.Array:
    matrix = _statistics_matrix(texts)
    return list_array(matrix.ravel(), matrix.shape[1] * np.arange(len(matrix) + 1))
