"""Tests for the transducer (against a sorted list) and source divergence (against a pure-Python reference)."""

import re
from collections import Counter, defaultdict
from random import Random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ordermill.llm import divergence, vocabulary
from ordermill.llm.divergence import share, source_divergence
from ordermill.llm.transducer import UNKNOWN, Transducer
from ordermill.operators import skew
from ordermill.sources.tables import create_local_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    get_physical_plan,
    random_text,
    with_conflicting_columns,
)
from tests.support.comparing import collect_sorted

SCHEMA = "lang string, source string, text string"
TERMS = st.lists(
    st.lists(st.sampled_from(b"\x00ab\xff"), max_size=5).map(bytes), max_size=60
)


def reference_divergence(rows: list[tuple], top_terms: int) -> list[tuple]:
    docs_by_lang = defaultdict(lambda: defaultdict(list))
    result = []
    for lang, source, text in rows:
        lowercased = (text or "").encode().lower().decode()
        docs_by_lang[lang or ""][source or ""].append(
            re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lowercased)
        )
    for lang, sources in docs_by_lang.items():
        doc_freqs = Counter(
            term for docs in sources.values() for terms in docs for term in set(terms)
        )
        vocab = {term for term, count in doc_freqs.items() if count >= 3}
        counts = {
            name: Counter(t for terms in docs for t in terms if t in vocab)
            for name, docs in sources.items()
        }
        counts[None] = sum(counts.values(), Counter())
        smoothed_totals = {
            name: term_counts.total() + len(vocab)
            for name, term_counts in counts.items()
        }
        p = {
            name: {
                t: 1 + 10**9 * (term_counts[t] + 1) // smoothed_totals[name]
                for t in vocab
            }
            for name, term_counts in counts.items()
        }
        for source in sources:
            chi_square = {
                other: {t: (p[source][t] - q[t]) ** 2 // q[t] for t in vocab}
                for other, q in p.items()
            }
            pairs = [
                (-sum(chi_square[other].values()), other)
                for other in sources
                if other != source
            ]
            terms = [
                (-chi_square[None][t], t)
                for t in counts[source]
                if p[source][t] > p[None][t]
            ]
            for part, items in (
                ("pair", sorted(pairs)),
                ("term", sorted(terms)[:top_terms]),
            ):
                result += [
                    (lang, source, part, item, -value, rank)
                    for rank, (value, item) in enumerate(items, 1)
                ]
    return sorted(result)


@settings(deadline=None)
@given(TERMS, TERMS)
def test_transducer_maps_only_known_terms_to_ordinals_and_is_minimal(
    terms, other_terms
):
    vocab = sorted(set(terms))
    transducer = Transducer.from_bytes(Transducer.build(vocab).to_bytes())
    for queries in (other_terms[:3], (terms + other_terms) * 20):
        expected = [vocab.index(term) if term in vocab else UNKNOWN for term in queries]
        assert transducer.ordinals(pa.array(queries, pa.binary())).tolist() == expected

    prefixes = {b""} | {term[:end] for term in vocab for end in range(len(term) + 1)}
    suffix_sets = {
        frozenset(term[len(prefix) :] for term in vocab if term.startswith(prefix))
        for prefix in prefixes
    }
    assert len(transducer.is_final) == len(suffix_sets)


@pytest.mark.parametrize("terms", [[b"b", b"a"], [b"a", b"a"]])
def test_transducer_rejects_unsorted_or_duplicate_terms(terms):
    with pytest.raises(ValueError, match="ascending"):
        Transducer.build(terms)


@pytest.mark.parametrize(
    "broadcast_bytes", [skew.MAX_BROADCAST_BYTES, 0], ids=["broadcast", "shuffled"]
)
def test_divergence_matches_reference_across_shards_bands_and_blocks(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", broadcast_bytes)
    monkeypatch.setattr(divergence, "BAND_SOURCES", 2)
    monkeypatch.setattr(vocabulary, "SECTION_BYTES", 20_000)
    rng = Random(1)
    sources = ["hot"] * 5 + ["b", "Z", "\uffff", "😀", None, ""]
    rows = [("xx", rng.choice(sources), random_text(rng, 600)) for _ in range(200)]
    rows += [
        (lang, "odd", text) for lang in ("xx", None, "", "") for text in EDGE_CASE_TEXTS
    ]
    rows += [
        ("", "long", "Ab1" * 100_000 + "z" * 200_000),
        ("", "ties", "\uffff 😀 É é a b"),
    ] * 3
    rows += [
        ("xx", "silent", None),
        ("no terms", "a", "once"),
        ("no terms", "b", "1 2 3"),
        ("alone", "a", "x"),
    ]
    docs = with_conflicting_columns(
        create_local_df(spark, rows, SCHEMA), "term count ordinal rank"
    ).repartition(3)
    assert collect_sorted(
        source_divergence(docs, top_terms=7, shard_bytes=5_000)
    ) == reference_divergence(rows, 7)


def test_skewed_shard_is_spread_across_partitions_without_losing_counts(
    spark, monkeypatch
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(vocabulary, "PARCEL_ROWS", 4)
    # Every source has both vocabulary terms, each with more rows than fit in one task,
    # plus a unique term that sorts between them.
    unique_term_expr = "concat('m', translate(string(id), '0123456789', 'abcdefghij'))"
    docs = spark.range(2_000).selectExpr(
        "'xx' AS lang",
        "string(id) AS source",
        f"concat('a z z ', {unique_term_expr}) text",
    )
    docs = docs.union(
        create_local_df(
            spark, [("ww", "before", "a z"), ("yy", "behind", "a z")], SCHEMA
        )
    )
    vocab = vocabulary.build_vocabulary(docs, least_documents=3)

    expected = sorted(
        ("xx", str(source), ordinal, ordinal + 1)
        for source in range(2_000)
        for ordinal in (0, 1)
    )
    assert (
        vocab.shards.count() == 1
        and collect_sorted(vocabulary.count_vocabulary_terms(docs, vocab)) == expected
    )
    partition_sizes = Counter(
        collect_sorted(
            vocabulary._copartition_terms_with_shards(docs, vocab.shards).selectExpr(
                "spark_partition_id()"
            )
        )
    )
    assert (
        len(partition_sizes) == 4
        and max(partition_sizes.values()) < partition_sizes.total() / 3
    )


def test_range_bounds_inside_shards_do_not_drop_or_double_count_terms(
    spark, monkeypatch
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", 0)
    for name, value in {
        "SECTION_BYTES": 1,
        "MAX_SECTIONS": 6,
        "BOUND_CHARS": 2,
    }.items():
        monkeypatch.setattr(vocabulary, name, value)
    rng = Random(2)
    terms = ["".join(rng.choices("abé😀", k=rng.randint(1, 4))) for _ in range(1_500)]
    rows = [
        (rng.choice(["", "xx", "xx-long"]), rng.choice("st"), term) for term in terms
    ]
    docs = create_local_df(spark, rows, SCHEMA)
    vocab = vocabulary.build_vocabulary(docs, least_documents=2, shard_bytes=60)

    bounds = vocabulary._compute_range_bounds(vocab.shards)
    assert (
        2 < len(bounds) < 6 < vocab.shards.count()
        and max(len(part) for bound in bounds for part in bound) == 2
    )
    ordinals = {
        (lang, term): ordinal for lang, ordinal, term in collect_sorted(vocab.terms)
    }
    counts = Counter(
        (lang, source, ordinals[lang, term])
        for lang, source, term in rows
        if (lang, term) in ordinals
    )
    assert collect_sorted(vocabulary.count_vocabulary_terms(docs, vocab)) == sorted(
        (*key, count) for key, count in counts.items()
    )


def test_divergence_matches_hand_computed_values(spark):
    # Term x accounts for 3 of 4 in-vocabulary tokens in source a and 1 of 3 in source b.
    # With add-one smoothing, its share is 4/6 in a, 2/5 in b and 5/9 overall.
    rows = [
        ("en", "a", "x X y"),
        ("en", "a", "x rare"),
        ("en", "b", "x y"),
        ("en", "b", "y"),
    ]
    result = source_divergence(create_local_df(spark, rows, SCHEMA))
    assert collect_sorted(result) == [
        ("en", "a", "pair", "b", 177_777_776 + 118_518_518, 1),
        ("en", "a", "term", "x", 22_222_222, 1),
        ("en", "b", "pair", "a", 106_666_666 + 213_333_333, 1),
        ("en", "b", "term", "y", 54_444_444, 1),
    ]
    assert "WindowGroupLimit" in get_physical_plan(result)


def test_share_is_exact_for_counts_in_the_trillions(spark):
    count, total = 7 * 10**12 + 3, 9 * 10**13 + 1
    assert (
        spark.sql(f"SELECT {share(f'{count}L', f'{total}L')}").first()[0]
        == 1 + 10**9 * (count + 1) // total
    )


def test_empty_input_returns_no_rows(spark):
    assert source_divergence(create_local_df(spark, [], SCHEMA)).isEmpty()
