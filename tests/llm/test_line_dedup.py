"""Tests for content-defined chunking and chunk-level deduplication."""

from collections import Counter
from itertools import combinations, groupby, pairwise
from random import Random

import numpy as np
import pyarrow as pa

from ordermill.llm import findings, line_chunks
from ordermill.llm.line_chunks import ChunkingConfig, Chunks, Probes
from ordermill.llm.line_dedup import remove_repeated_chunks
from ordermill.operators import skew
from ordermill.sources.scratch import stored
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    get_physical_plan,
    random_text,
    with_conflicting_columns,
)
from tests.support.comparing import collect_sorted
from tests.support.plans import noted_steps


def lines(rng: Random, count: int, words: int = 6) -> list[str]:
    return [random_text(rng, words) for _ in range(count)]


def split_into_chunks(text: str) -> list[str]:
    doc_lines = text.split("\n")
    boundaries = Chunks(pa.array([text]), ChunkingConfig()).borders
    return ["\n".join(doc_lines[start:stop]) for start, stop in pairwise(boundaries)]


def count_words(run: list[str]) -> int:
    return len(" ".join(run).split())


def reference_line_dedup(texts: list[str]) -> list[tuple]:
    """Deduplicate sequentially, removing repeats of multi-line chunks, their extensions and minimal runs of over 50 words."""
    seen, results = set(), []
    for doc_id, text in enumerate(texts):
        doc_lines, repeated, repeated_in_chunks = text.split("\n"), set(), set()
        multiline_chunks = [
            (a, b)
            for a, b in pairwise(
                Chunks(pa.array([text]), ChunkingConfig()).borders.tolist()
            )
            if b - a > 1
        ]
        probes = [
            (start, stop, "chunk", start, stop) for start, stop in multiline_chunks
        ]
        for (prev_start, _), (start, stop), (_, next_stop) in zip(
            [(0, 0), *multiline_chunks],
            multiline_chunks,
            [*multiline_chunks[1:], (0, len(doc_lines))],
        ):
            probes += [
                (n, n + 1, "before", n, stop)
                for n in range(max(prev_start - 1, 0), start)
            ]
            probes += [
                (n, n + 1, "after", start, n + 1) for n in range(stop, next_stop)
            ]
        runs = set()
        for n in range(len(doc_lines)):
            for spans in (
                ((n, stop) for stop in range(n, len(doc_lines) + 1)),
                ((a, n + 1) for a in range(n, -1, -1)),
            ):
                runs.add(
                    next(
                        (
                            span
                            for span in spans
                            if count_words(doc_lines[slice(*span)]) > 50
                        ),
                        None,
                    )
                )
        for start, stop, kind, *key_span in sorted(
            [*probes, *((*run, "run", *run) for run in runs - {None})]
        ):
            if (key := (kind, *doc_lines[slice(*key_span)])) in seen:
                repeated.update(range(start, stop))
                repeated_in_chunks.update(range(start, stop) if kind == "chunk" else ())
            seen.add(key)
        kept_lines = []
        for is_repeated, line_numbers in groupby(
            range(len(doc_lines)), key=repeated.__contains__
        ):
            run = {n: doc_lines[n] for n in line_numbers}
            min_words = 10 if repeated_in_chunks & run.keys() else 51
            kept_lines += (
                []
                if is_repeated and count_words(list(run.values())) >= min_words
                else run.values()
            )
        results.append(
            (doc_id, "\n".join(kept_lines), len(doc_lines) - len(kept_lines))
        )
    return results


def find_lines_in_repeated_runs(texts: list[str], min_words: int) -> list[Counter]:
    """Count each text's lines that fall in a previously seen run of at least `min_words` words, without chunking."""
    seen, counts = set(), []
    for doc_lines in (text.split("\n") for text in texts):
        repeated = set()
        for start, stop in combinations(range(len(doc_lines) + 1), 2):
            if (
                tuple(doc_lines[start:stop]) in seen
                and count_words(doc_lines[start:stop]) >= min_words
            ):
                repeated.update(range(start, stop))
            seen.add(tuple(doc_lines[start:stop]))
        counts.append(Counter(doc_lines[n] for n in repeated))
    return counts


def test_chunk_boundaries_are_stable_when_lines_shift():
    rng = Random(1)
    passage = lines(rng, 300)
    original = split_into_chunks("\n".join(passage))
    shifted = split_into_chunks("\n".join([*lines(rng, 7), *passage, "The end."]))
    assert "\n".join(original) == "\n".join(passage)
    assert 60 < len(original) < 140 and len(set(original) - set(shifted)) <= 3


def test_consecutive_identical_lines_form_separate_chunks():
    for line in lines(Random(7), 9):
        assert split_into_chunks(f"{line}\n" * 5) == [line] * 5


def test_dedup_matches_sequential_reference(spark):
    rng = Random(2)
    passages = [
        lines(rng, 20),
        lines(rng, 12),
        [random_text(rng, 51)],
        [random_text(rng, 50)],
        ["Read more"],
    ]
    passages.append([random_text(rng, 26), random_text(rng, 26)])
    texts = [
        "\n".join(
            line
            for _ in range(3)
            for line in [*lines(rng, rng.randrange(4)), *rng.choice(passages)]
        )
        for _ in range(80)
    ]
    texts += [texts[3]] * 60 + ["\n".join(lines(rng, 10_000) * 2)]
    expected = reference_line_dedup(texts)
    assert (
        collect_sorted(
            remove_repeated_chunks(documents(spark, enumerate(texts)).repartition(3))
        )
        == expected
    )

    corpus = "\n".join(text for _, text, _ in expected)
    assert [
        corpus.count(line) for line in (passages[0][10], *passages[2], *passages[5])
    ] == [1] * 4
    assert corpus.count("Read more") > 10


def test_fully_removes_duplicates_over_fifty_words_regardless_of_chunk_boundaries(
    spark,
):
    rng, texts = Random(11), []
    for n_lines in [*range(2, 9)] * 12:
        passage = [
            random_text(rng, rng.choice([4, 9, 17, 25, 25, 26, 55]))
            for _ in range(n_lines)
        ]
        for variant in (passage, passage, passage[1:], passage[:-1]):
            texts.append(
                "\n".join(
                    [
                        *lines(rng, rng.randrange(4)),
                        *variant,
                        *lines(rng, rng.randrange(4)),
                    ]
                )
            )
    rng.shuffle(texts)
    repeated_passage = lines(rng, 9)
    texts.append(
        "\n".join(
            [*repeated_passage, *lines(rng, 2), *repeated_passage, *lines(rng, 1)]
        )
    )
    cleaned = collect_sorted(remove_repeated_chunks(documents(spark, enumerate(texts))))
    removed_per_doc = [
        Counter(text.split("\n")) - Counter(cleaned_text.split("\n"))
        for text, (_, cleaned_text, _) in zip(texts, cleaned)
    ]
    for removed, long_duplicates, all_duplicates in zip(
        removed_per_doc,
        find_lines_in_repeated_runs(texts, 51),
        find_lines_in_repeated_runs(texts, 1),
    ):
        assert long_duplicates <= removed <= all_duplicates


def test_short_duplicates_require_rolling_hash_and_are_removed_in_full(spark):
    rng = Random(12)
    menus = [lines(rng, 24, words=2) for _ in range(20)] * 2
    bodies = [lines(rng, 6) for _ in range(40)]
    texts = [
        "\n".join([*body[:3], *menu, *body[3:]]) for body, menu in zip(bodies, menus)
    ]
    docs = documents(spark, enumerate(texts))
    expected = texts[:20] + ["\n".join(body) for body in bodies[20:]]
    assert [
        text for _, text, _ in collect_sorted(remove_repeated_chunks(docs))
    ] == expected
    assert [
        text
        for _, text, _ in collect_sorted(
            remove_repeated_chunks(docs, ChunkingConfig(mean_lines=2**62))
        )
    ] == texts


def test_keeps_closing_braces_and_does_not_shuffle_or_copy_materialized_documents(
    spark, monkeypatch
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(findings, "HOME_BITS", 1)
    monkeypatch.setattr(findings, "FINDINGS_PER_FOLDER", 3)
    code = "".join(
        f"int f{n}() {{\n  if (g({n})) {{\n    return {n};\n  }}\n}}\n"
        for n in range(200)
    )
    boilerplate = random_text(Random(13), 60)
    rows = [
        (0, f"{boilerplate}\n{code}"),
        *((n // 2, f"Own {n // 2}\n{boilerplate}") for n in range(2, 30)),
    ]
    docs = stored(
        with_conflicting_columns(documents(spark, rows), "_metadata home").repartition(
            3
        ),
        "given",
    )
    cleaned = remove_repeated_chunks(docs)
    assert [row[:2] for row in collect_sorted(cleaned)] == [
        rows[0],
        *((n, f"Own {n}") for n, _ in rows[1:]),
    ]
    assert (
        "Exchange" not in get_physical_plan(cleaned)
        and cleaned.inputFiles() == docs.inputFiles()
    )


def test_removes_only_duplicate_passage_and_line_breaks_on_one_side(spark):
    passage = random_text(Random(3), 60)
    texts = [
        passage,
        f"a\r\n\r\n{passage}\r\nb\n",
        f"\n{passage}\n\nc",
        f"d\n{passage}\n",
        f"\n{passage}\n",
        f"{passage} ",
    ]
    cleaned = remove_repeated_chunks(documents(spark, enumerate(texts)))
    assert [text for _, text, _ in collect_sorted(cleaned)] == [
        passage,
        "a\r\n\r\nb\n",
        "\nc",
        "d\n",
        "",
        f"{passage} ",
    ]


def test_fingerprint_collisions_are_resolved_by_comparing_bytes(spark, monkeypatch):
    monkeypatch.setattr(line_chunks, "mix", np.zeros_like)
    text_a = random_text(Random(4), 60)
    text_b = random_text(Random(5), 60)
    assert set(Probes(pa.array([text_a, text_b]), ChunkingConfig()).fingerprints) == {0}
    cleaned = remove_repeated_chunks(
        documents(spark, enumerate([text_a, text_b, text_b]))
    )
    assert collect_sorted(cleaned) == [(0, text_a, 0), (1, text_b, 0), (2, "", 1)]


def test_texts_sharing_an_id_lose_only_their_own_duplicates(spark):
    shared_text, unique_text, repeated_text = (
        random_text(Random(seed), 60) for seed in (8, 9, 10)
    )
    rows = [
        (1, shared_text),
        (2, f"{unique_text}\nx\n{shared_text}"),
        (2, f"{shared_text}\ny"),
        (2, "z"),
        (3, repeated_text),
        (3, f"{repeated_text}\n"),
    ]
    cleaned = sorted(
        (row.doc_id, row.text.strip())
        for row in remove_repeated_chunks(documents(spark, rows)).collect()
    )
    assert cleaned == sorted(
        [
            (1, shared_text),
            (2, f"{unique_text}\nx"),
            (2, "y"),
            (2, "z"),
            (3, repeated_text),
            (3, ""),
        ]
    )


def test_preserves_edge_case_rows_and_extra_columns(spark):
    text = "\n".join(lines(Random(6), 9))
    rows = [(None, text), *enumerate(EDGE_CASE_TEXTS * 2), (50, text), (50, text)]
    docs = with_conflicting_columns(
        documents(spark, rows),
        "repeats suspects content id_key row_hash n_removed_lines",
    )
    cleaned = remove_repeated_chunks(docs)
    assert cleaned.columns == docs.columns
    assert collect_sorted(cleaned) == [
        (*row, *["given"] * 5, 0, "given") for row in rows
    ]
    assert remove_repeated_chunks(docs.limit(0)).isEmpty()


def test_fingerprints_and_candidate_bytes_are_each_shuffled_once(spark):
    text = random_text(Random(11), 60)
    with noted_steps() as steps:
        cleaned = remove_repeated_chunks(documents(spark, [(1, text), (2, text)]))
    plans = "".join(
        get_physical_plan(step).rpartition("== Initial Plan ==")[2] for step in steps
    )
    assert (
        plans.count("Exchange hashpartitioning(fingerprint") == 2
        and "Join [fingerprint" not in plans
    )
    assert collect_sorted(cleaned) == [(1, text, 0), (2, "", 1)]
