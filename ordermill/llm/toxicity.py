"""Toxicity classifier based on a factorization machine over the hashed terms of the full text.

The model learns pairwise interactions as well as per-term weights. It can therefore flag an insult that co-occurs with
the name of a group while accepting either term alone, even when no linear model could.

A long text has millions of term pairs, whose noisy weights would overwhelm the few useful ones. Feature selection keeps
a term only if it is associated with the label, or belongs to a pair that explains the residuals of the linear model.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, expr

from ordermill.llm.arrays import (
    binary_array,
    list_array,
    lengths_to_offsets,
    offsets_to_parent_indices,
    range_hashes,
    sorted_distinct,
    text_bytes,
    make_text_udf,
)
from ordermill.llm.factorization import (
    FactorizationMachine,
    TermSets,
    TrainingParams,
    fit_factorization_machine,
    find_interacting_columns,
)
from ordermill.llm.labelled import sample_labelled_docs
from ordermill.llm.words import NOT_ALPHANUMERIC, Tokens
from ordermill.sources.scratch import stored

HASH_BITS = 31
# Word prefixes of these lengths are also features, so that learned weights generalise to other forms of a word.
STEM_PREFIX_BYTES = (5, 7)
# Chi-squared critical values, for false positive rates of one in a thousand terms and one in five million pairs.
SIGNIFICANT, SIGNIFICANT_PAIR = 10.83, 27.0
# A term that is this many times more likely in toxic texts gets the base regularisation penalty. Weaker terms get more.
INFORMATIVE_TERM_RATIO = 20
# Number of buckets in the interaction search. Terms are assigned round-robin by rank, to spread out the top candidates.
PAIR_BUCKETS = 4096
NUM_FOLDS = 4
SPARSITIES = (0.01, 0.05, 0.25)
FACTOR_SPARSITIES = (0.1, 1.0)


@dataclass(frozen=True)
class ToxicityModel:
    """The hashes of the selected terms, and a factorization machine with one row per term."""

    terms: pa.Array
    machine: FactorizationMachine


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 40_000,
    training: TrainingParams | None = None,
) -> ToxicityModel:
    """Fit a model to `label` (1 for toxic) on at most `max_rows` documents drawn by `sample_labelled_docs`.

    Unless `training` is given, the regularisation penalties are chosen by cross-validation on that sample. Term counts
    are computed in Spark. Only the selected terms and `PAIR_BUCKETS` bits per document are collected to the driver,
    regardless of document length.

    Duplicate rows count once. With no labels every score is 0.5, and with a single class every document is assigned
    that class.
    """
    sample = _TrainingSample(sample_labelled_docs(docs, labels, max_rows))
    significant_terms = sample.telling_terms()
    linear_design = _DesignMatrix(sample, significant_terms, significant_terms[:0])
    param_grid = (
        [training]
        if training
        else [TrainingParams(sparsity=sparsity) for sparsity in SPARSITIES]
    )
    linear_params, probabilities = linear_design.best_of(
        [replace(params, rank=0) for params in param_grid]
    )

    interaction_terms = sample.paired_terms(probabilities)
    design = (
        _DesignMatrix(sample, significant_terms, interaction_terms)
        if len(interaction_terms)
        else linear_design
    )
    if training is None:
        param_grid = [
            TrainingParams(sparsity=linear_params.sparsity, factor_sparsity=penalty)
            for penalty in FACTOR_SPARSITIES
        ]
        training, _ = design.best_of(param_grid)
    return design.model(training)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add `score`, the probability that `text` is toxic, without a shuffle.

    The score depends only on the full text, which is never truncated, so identical texts get identical scores. Null is
    treated as empty.
    """
    return docs.withColumn(
        "score", make_text_udf(partial(_score_texts, model), "double")("text")
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the documents whose `score_toxicity` score is below `threshold`, with their columns unchanged."""
    return docs.filter(
        make_text_udf(partial(_score_texts, model), "double")("text") < threshold
    )


def hashed_terms(texts: pa.Array) -> pa.Array:
    """Return the distinct hashes of each text's words and word stems, after lowercasing ASCII letters."""
    words = Tokens.split(texts, NOT_ALPHANUMERIC, fold_case=True)
    row_bits = offsets_to_parent_indices(words.offsets) << HASH_BITS
    key_chunks = []
    for prefix_len in (None, *STEM_PREFIX_BYTES):
        indices = np.flatnonzero(words.lengths > (prefix_len or 0))
        hashes = range_hashes(
            words.data,
            words.starts[indices],
            words.lengths[indices].clip(1, prefix_len),
        )
        key_chunks.append(
            row_bits[indices] | (hashes >> (64 - HASH_BITS)).view(np.int64)
        )
    keys = sorted_distinct(np.concatenate(key_chunks))
    offsets = np.searchsorted(keys, np.arange(len(texts) + 1) << HASH_BITS)
    return list_array((keys & ((1 << HASH_BITS) - 1)).astype(np.int32), offsets)


class _TrainingSample:
    """Labelled documents whose hashed terms stay in Spark. `labels` and `folds` are collected in `doc_id` order."""

    def __init__(self, labelled_docs: DataFrame):
        terms_col = make_text_udf(hashed_terms, "array<int>")("text").alias("terms")
        fold_col = expr(f"pmod(hash(bigint(doc_id)), {NUM_FOLDS}) AS fold")
        self._rows = stored(
            labelled_docs.select("doc_id", "label", fold_col, terms_col).dropDuplicates(
                ["doc_id"]
            ),
            "terms",
        )
        metadata = self._rows.drop("terms").toArrow().sort_by("doc_id")
        self._ids, self.labels, self.folds = (
            column.to_numpy() for column in metadata.columns
        )

    def telling_terms(self) -> pa.Array:
        """Return the terms significantly more frequent in toxic texts, in the full sample or with one fold held out.

        Uses a likelihood-ratio test (G-test), which unlike Pearson's does not overrate a term that occurs only twice.
        """
        count_exprs, conditions = [], []
        for held_out_fold in range(-1, NUM_FOLDS):
            docs_col, toxic_col = (
                f"documents_{held_out_fold + 1}",
                f"toxic_{held_out_fold + 1}",
            )
            count_exprs.append(f"count_if(fold != {held_out_fold}) AS {docs_col}")
            count_exprs.append(
                f"count_if(fold != {held_out_fold} AND label = 1) AS {toxic_col}"
            )
            base_rate = _smoothed_toxic_rate(self.labels[self.folds != held_out_fold])
            classes = (toxic_col, base_rate), (
                f"({docs_col} - {toxic_col})",
                1 - base_rate,
            )
            llr = " + ".join(
                f"{n} * ln(greatest({n}, 1) / (greatest({docs_col}, 1) * {p}D))"
                for n, p in classes
            )
            conditions.append(
                f"{toxic_col} > {docs_col} * {base_rate}D AND 2 * ({llr}) >= {SIGNIFICANT}"
            )
        term_counts = self._occurrences().groupBy("term").agg(*map(expr, count_exprs))
        return (
            term_counts.filter(" OR ".join(conditions))
            .select("term")
            .toArrow()["term"]
            .combine_chunks()
            .sort()
        )

    def paired_terms(self, probabilities: np.ndarray) -> pa.Array:
        """Return the terms whose pairwise interactions explain the residuals of the predicted `probabilities`."""
        residuals = self.labels - probabilities
        variances = np.maximum(
            residuals**2, probabilities * (1 - probabilities)
        ).clip(min=1e-12)
        # A pair's score is bounded by the total evidence in either term's documents. Integer thousandths sum exactly.
        evidence = pa.table(
            {
                "doc_id": self._ids,
                "evidence": np.round(1_000 * residuals**2 / variances).astype(np.int64),
            }
        )
        candidates = (
            self._occurrences()
            .join(
                broadcast(
                    self._rows.sparkSession.createDataFrame(evidence).filter(
                        "evidence > 0"
                    )
                ),
                "doc_id",
            )
            .groupBy("term")
            .agg(F.sum("evidence").alias("evidence"))
            .filter(f"evidence >= {1_000 * SIGNIFICANT_PAIR}")
            .toArrow()
        )
        ranked = candidates.sort_by(
            [("evidence", "descending"), ("term", "ascending")]
        )["term"].combine_chunks()
        if not len(ranked):
            return ranked
        bitmaps, _ = text_bytes(
            self._collected(partial(_build_bucket_bitmaps, ranked), "binary")
        )
        bucket_mask = find_interacting_columns(
            bitmaps.reshape(len(residuals), -1), residuals, variances, SIGNIFICANT_PAIR
        )
        return ranked.filter(bucket_mask[np.arange(len(ranked)) % PAIR_BUCKETS])

    def sets_of(self, terms: pa.Array) -> TermSets:
        """Return, for each document, the indices of the given `terms` that it contains."""
        indices = self._collected(
            lambda term_lists: list_array(*_lookup_term_indices(terms, term_lists)),
            "array<int>",
        )
        return TermSets(
            indices.flatten().to_numpy().astype(np.intp),
            lengths_to_offsets(indices.value_lengths().to_numpy()),
        )

    def _occurrences(self) -> DataFrame:
        return self._rows.selectExpr("* EXCEPT (terms)", "explode(terms) AS term")

    def _collected(
        self, transform: Callable[[pa.Array], pa.Array], result_type: str
    ) -> pa.Array:
        def apply_transform(term_lists: pa.Array) -> pa.Array:
            return transform(term_lists)

        result_df = self._rows.select(
            "doc_id", arrow_udf(apply_transform, result_type)("terms").alias("value")
        )
        return result_df.toArrow().sort_by("doc_id")["value"].combine_chunks()


class _DesignMatrix:
    """A training sample restricted to its significant terms and interaction terms, used to fit models."""

    def __init__(
        self,
        sample: _TrainingSample,
        significant_terms: pa.Array,
        interaction_terms: pa.Array,
    ):
        self._terms = pa.concat_arrays([interaction_terms, significant_terms]).unique()
        self._sets = sample.sets_of(self._terms)
        self._labels = sample.labels
        self._folds = sample.folds
        self._is_paired = np.arange(len(self._terms)) < len(interaction_terms)

    def best_of(
        self, param_grid: Sequence[TrainingParams]
    ) -> tuple[TrainingParams, np.ndarray]:
        """Return the parameters with the lowest cross-validated squared error, and their out-of-fold predictions."""
        predictions = np.zeros((len(param_grid), len(self._labels)))
        for fold in np.unique(self._folds):
            train_idx = np.flatnonzero(self._folds != fold)
            test_idx = np.flatnonzero(self._folds == fold)
            for i, training in enumerate(param_grid):
                test_sets = self._sets[test_idx]
                predictions[i, test_idx] = self._fit(train_idx, training).probabilities(
                    test_sets.terms, test_sets.offsets
                )
        best_idx = ((predictions - self._labels) ** 2).sum(1).argmin()
        return param_grid[best_idx], predictions[best_idx]

    def model(self, training: TrainingParams) -> ToxicityModel:
        """Fit a model on all rows and prune the terms whose weights and factors were regularised to zero."""
        machine = self._fit(np.arange(len(self._labels)), training)
        nonzero_idx = np.flatnonzero(machine.weights.any(1) | machine.factors.any(1))
        pruned = FactorizationMachine(
            machine.bias, machine.weights[nonzero_idx], machine.factors[nonzero_idx]
        )
        return ToxicityModel(self._terms.take(nonzero_idx), pruned)

    def _fit(
        self, train_idx: np.ndarray, training: TrainingParams
    ) -> FactorizationMachine:
        """Fit on the given rows, retesting term significance on those rows alone to avoid leaking held-out labels."""
        term_sets = self._sets[train_idx]
        labels = self._labels[train_idx]
        base_rate = _smoothed_toxic_rate(labels)
        doc_counts = np.bincount(term_sets.terms, minlength=len(self._terms))
        toxic_counts = np.bincount(
            term_sets.terms,
            labels[offsets_to_parent_indices(term_sets.offsets)],
            len(self._terms),
        )
        classes = (toxic_counts, base_rate), (doc_counts - toxic_counts, 1 - base_rate)
        llr = sum(
            n * np.log(n.clip(min=1) / (doc_counts.clip(min=1) * p)) for n, p in classes
        )
        is_significant = (toxic_counts > doc_counts * base_rate) & (
            2 * llr >= SIGNIFICANT
        )
        toxic_rate = (toxic_counts + base_rate / 2) / (doc_counts + 1 / 2)
        strength = np.log(
            toxic_rate / (1 - toxic_rate) * (1 - base_rate) / base_rate
        ) / np.log(INFORMATIVE_TERM_RATIO)
        penalties = np.where(is_significant, strength.clip(min=0.1) ** -4, np.inf)
        return fit_factorization_machine(
            term_sets,
            labels,
            np.where(self._is_paired, penalties.clip(max=1), penalties),
            training,
        )


def _smoothed_toxic_rate(labels: np.ndarray) -> float:
    return (labels.sum() + 1) / (len(labels) + 2)


def _lookup_term_indices(
    terms: pa.Array, term_lists: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened indices into `terms` of each list's elements and the list offsets, skipping unknown terms."""
    indices = pc.index_in(term_lists.flatten(), terms)
    is_known = indices.is_valid().to_numpy(zero_copy_only=False)
    return (
        indices.drop_null().to_numpy(),
        lengths_to_offsets(is_known)[
            lengths_to_offsets(term_lists.value_lengths().to_numpy())
        ],
    )


def _build_bucket_bitmaps(terms: pa.Array, term_lists: pa.Array) -> pa.Array:
    """Build a bitmap for each list, with a bucket's bit set if the list contains any of that bucket's `terms`."""
    indices, offsets = _lookup_term_indices(terms, term_lists)
    buckets = indices % PAIR_BUCKETS
    width = -(-min(len(terms), PAIR_BUCKETS) // 8)
    bitmaps = np.zeros((len(term_lists), width), np.uint8)
    np.bitwise_or.at(
        bitmaps,
        (offsets_to_parent_indices(offsets), buckets >> 3),
        (128 >> (buckets & 7)).astype(np.uint8),
    )
    return binary_array(bitmaps.ravel(), width * np.arange(len(term_lists) + 1)).cast(
        pa.binary()
    )


def _score_texts(model: ToxicityModel, texts: pa.Array) -> pa.Array:
    return pa.array(
        model.machine.probabilities(
            *_lookup_term_indices(model.terms, hashed_terms(texts))
        )
    )
