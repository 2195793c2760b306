"""Tests for the quality and toxicity classifiers on held-out rows. All texts, insults and group names are synthetic."""

from dataclasses import replace
from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from ordermill.llm.arrays import lengths_to_offsets
from ordermill.llm.boosting import fit_forest
from ordermill.llm.factorization import FactorizationMachine, TrainingParams
from ordermill.llm.labelled import sample_labelled_docs
from ordermill.llm.quality import document_statistics, fit_quality_model, score_quality
from ordermill.llm.toxicity import drop_toxic, fit_toxicity_model, score_toxicity
from ordermill.sources.tables import create_local_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    get_physical_plan,
    random_text,
    with_conflicting_columns,
    random_words,
)
from tests.support.comparing import collect_sorted
from tests.support.tables import get_sample_folder

MODELS = {
    "quality": (fit_quality_model, score_quality),
    "toxicity": (fit_toxicity_model, score_toxicity),
}


def make_labels_df(spark, rows):
    return create_local_df(spark, rows, "doc_id bigint, label int")


def compute_holdout_accuracy(
    spark, model_name: str, examples: list[tuple[str, int]], **fit_kwargs
) -> float:
    """Train on the first two thirds of the examples and return the accuracy on the rest."""
    (fit, score), train_size = MODELS[model_name], 2 * len(examples) // 3
    docs = documents(spark, enumerate(text for text, _ in examples))
    model = fit(
        docs,
        make_labels_df(spark, enumerate(label for _, label in examples[:train_size])),
        **fit_kwargs,
    )
    scores = collect_sorted(score(docs, model).select("doc_id", "score"))[train_size:]
    return np.mean([(value >= 0.5) == examples[doc_id][1] for doc_id, value in scores])


def test_forest_matches_tree_traversal_and_learns_ring_boundary():
    values = np.random.default_rng(1).normal(size=(3_000, 3))
    labels = (np.abs(np.hypot(values[:, 0], values[:, 1]) - 1.2) < 0.45).astype(int)
    forest = fit_forest(values[:2_000], labels[:2_000])

    def predict_by_traversal(row: np.ndarray) -> float:
        log_odds = forest.prior
        for features, thresholds, leaves in zip(
            forest.features, forest.thresholds, forest.leaves
        ):
            node = 0
            while node < len(features):
                node = 2 * node + (2 if row[features[node]] > thresholds[node] else 1)
            log_odds += leaves[node - len(features)]
        return 1 / (1 + np.exp(-log_odds))

    assert np.allclose(
        forest.probabilities(values[:40]),
        [predict_by_traversal(row) for row in values[:40]],
    )
    assert (
        np.mean((forest.probabilities(values[2_000:]) >= 0.5) == labels[2_000:]) > 0.94
    )


def test_document_statistics_match_hand_computed_values():
    statistics = document_statistics(pa.array(["Go go 42.\nx##\nx##", None]))
    expected = {
        "bytes": 17,
        "words": 5,
        "lines": 3,
        "digit_bytes": 2 / 17,
        "symbol_bytes": 4 / 17,
        "word_length": 2.6,
    }
    expected |= {
        "echoed_words": 0.4,
        "repeated_words": 0.4,
        "finished_lines": 1 / 3,
        "repeated_lines": 1 / 3,
    }
    assert {name: statistics[name][0] for name in expected} == pytest.approx(expected)
    assert not any(values[1] for values in statistics.values())


def test_quality_model_detects_low_quality_suffix(spark):
    rng = Random(2)
    corruptions = [
        lambda words: " | ".join(words),
        lambda words: " ".join(words[:3] * 30),
        lambda words: "### ".join(words),
    ]
    examples = []
    for _ in range(450):
        is_good = rng.random() < 0.7
        suffix = (
            random_text(rng, 90)
            if is_good
            else rng.choice(corruptions)(random_words(rng, 90))
        )
        examples.append((f"{random_text(rng, 90)} {suffix}", int(is_good)))
    assert compute_holdout_accuracy(spark, "quality", examples) >= 0.98


def test_factorization_machine_matches_pairwise_sum_and_numerical_gradients():
    rng = np.random.default_rng(3)
    model = FactorizationMachine(
        *(rng.normal(size=shape) for shape in ((1, 1), (6, 1), (6, 3)))
    )
    term_sets = [[0, 2, 5], [], [1], [0, 1, 2, 3]]
    labels = np.array([1, 0, 1, 0])
    terms = np.concatenate(term_sets).astype(int)
    offsets = lengths_to_offsets([len(term_ids) for term_ids in term_sets])

    def predict_pairwise(term_ids: list[int]) -> float:
        interactions = sum(
            model.factors[a] @ model.factors[b]
            for a in term_ids
            for b in term_ids
            if a < b
        )
        return 1 / (
            1
            + np.exp(-model.bias.item() - model.weights[term_ids].sum() - interactions)
        )

    def log_loss() -> float:
        return -np.log(
            np.abs(
                1
                - labels
                - np.array([predict_pairwise(term_ids) for term_ids in term_sets])
            )
        ).mean()

    assert np.allclose(
        model.probabilities(terms, offsets),
        [predict_pairwise(term_ids) for term_ids in term_sets],
    )
    gradients = model.gradients(terms, offsets, labels)
    for params, gradient in zip((model.bias, model.weights, model.factors), gradients):
        for index in np.ndindex(params.shape):
            base_loss = log_loss()
            params[index] += 1e-7
            assert (log_loss() - base_loss) / 1e-7 == pytest.approx(
                gradient[index], abs=1e-4
            )


def test_learns_term_interactions_that_linear_weights_miss(spark):
    rng, examples = Random(4), []
    for _ in range(900):
        # Each word is an insult to one group and harmless to the other, so no single term predicts the label.
        group, word = rng.randrange(2), rng.randrange(2)
        tokens = [
            *random_words(rng, 20),
            ["Zorbs", "Quilps"][group],
            ["wexy", "jyxt"][word],
        ]
        examples.append((" ".join(rng.sample(tokens, len(tokens))), int(group == word)))
    assert compute_holdout_accuracy(spark, "toxicity", examples) >= 0.97
    assert (
        compute_holdout_accuracy(
            spark,
            "toxicity",
            examples,
            training=replace(TrainingParams(), factor_sparsity=1e9),
        )
        < 0.8
    )


def test_learns_interactions_between_rare_terms(spark):
    rng, examples = Random(6), []
    for _ in range(6_000):
        # Each synthetic group name and insult occurs in 1 in 40 texts, equally often in both classes.
        topic = rng.randrange(20)
        group = rng.randrange(2)
        word = rng.randrange(2)
        tokens = [
            *random_words(rng, 20),
            f"{['Zor', 'Qui'][group]}{topic}",
            f"{['wex', 'jyx'][word]}{topic}",
        ]
        examples.append((" ".join(rng.sample(tokens, len(tokens))), int(group == word)))
    assert compute_holdout_accuracy(spark, "toxicity", examples) >= 0.9


@pytest.mark.parametrize(
    ("topics", "count"), [(1, 1_500), (20, 6_000)], ids=["common words", "rare words"]
)
def test_interactions_learned_on_realistic_texts_generalize_to_long_texts(
    spark, topics, count
):
    rng = Random(7)

    def inject_term_pair(base_text: str) -> tuple[str, int]:
        topic = rng.randrange(topics)
        group = rng.randrange(2)
        word = rng.randrange(2)
        tokens = base_text.split()
        for term in (["Zor", "Qui"][group], ["wex", "jyx"][word]):
            tokens.insert(rng.randint(0, len(tokens)), f"{term}{topic}")
        return " ".join(tokens), int(group == word)

    base_texts = pq.read_table(get_sample_folder("sf0.1") / "documents.parquet")[
        "text"
    ][:count].to_pylist()
    holdout_tokens = " ".join(base_texts[-count // 3 :]).split()
    long_texts = (
        " ".join(holdout_tokens[start : start + 3_000])
        for start in range(0, 100_000, 1_000)
    )
    (texts, labels), train_size = (
        zip(*map(inject_term_pair, [*base_texts, *long_texts])),
        2 * count // 3,
    )
    docs = documents(spark, enumerate(texts))
    model = fit_toxicity_model(
        docs, make_labels_df(spark, enumerate(labels[:train_size]))
    )
    is_correct = [
        (score >= 0.5) == labels[doc_id]
        for doc_id, score in collect_sorted(score_toxicity(docs, model).drop("text"))
    ]
    assert (
        np.mean(is_correct[train_size:count]) >= 0.95
        and np.mean(is_correct[count:]) >= 0.95
    )


def test_drop_toxic_drops_long_text_ending_in_insult_and_keeps_clean_long_text(spark):
    rng = Random(5)
    train_texts = [
        random_text(rng, 40) + " WEXY!" * (doc_id % 5 == 0) for doc_id in range(400)
    ]
    labels = make_labels_df(
        spark, [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(400)]
    )
    model = fit_toxicity_model(documents(spark, enumerate(train_texts)), labels)
    long_text = random_text(rng, 200_000)
    docs = with_conflicting_columns(
        documents(spark, [(1, long_text), (2, f"{long_text} wexy"), (3, None)]), "score"
    )
    assert collect_sorted(drop_toxic(docs, model).select("doc_id", "score")) == [
        (1, "given"),
        (3, "given"),
    ]


def test_sample_is_bounded_and_ignores_invalid_labels(spark):
    docs = documents(spark, [(doc_id, "x") for doc_id in range(300)])
    dirty_labels = make_labels_df(
        spark, [(1, 0), (1, 1), (2, 0), (2, 0), (3, None), (4, 7), (None, 1), (999, 1)]
    )
    assert collect_sorted(sample_labelled_docs(docs, dirty_labels, 10)) == [
        (1, "x", 1),
        (2, "x", 0),
    ]
    labels = docs.selectExpr("doc_id", "1 AS label")
    sample = collect_sorted(sample_labelled_docs(docs, labels, 20))
    assert (
        len(sample) == 20
        and collect_sorted(sample_labelled_docs(docs, labels.repartition(3), 20))
        == sample
    )


@pytest.mark.parametrize("name", MODELS)
@pytest.mark.parametrize(
    "classes", [[], [0], [1]], ids=["no labels", "only 0", "only 1"]
)
def test_scores_edge_case_texts_with_empty_or_single_class_training_data(
    spark, name, classes
):
    fit, score = MODELS[name]
    rows = [*enumerate(EDGE_CASE_TEXTS), *enumerate(EDGE_CASE_TEXTS), (None, "x")]
    docs = with_conflicting_columns(
        documents(spark, rows), "score label terms statistics"
    )
    model = fit(
        docs,
        make_labels_df(
            spark, [(doc_id, label) for doc_id, _ in rows for label in classes]
        ),
    )
    scored_df = score(docs, model)
    scores = dict(collect_sorted(scored_df.select("text", "score")))

    assert (
        scored_df.columns == docs.columns
        and scored_df.count() == len(rows)
        and "Exchange" not in get_physical_plan(scored_df)
    )
    assert scores[None] == scores[""]
    assert {np.sign(value - 0.5) for value in scores.values()} == {
        2 * classes[0] - 1 if classes else 0
    }
    assert score(docs.limit(0), model).isEmpty()
