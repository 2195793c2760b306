"""Tests for the ML models: held-out accuracy, invariants, and inputs too small to train on."""

from collections import Counter, defaultdict
from random import Random
from statistics import median

import numpy as np
import pandas as pd
import pytest

from ordermill.learning import amounts, classifiers, shapes, unknown_segments
from ordermill.operators.decoding import decode_segments
from ordermill.plans import analysing
from ordermill.reports.store_quality import find_field_violations
from ordermill.sources.tables import create_local_df
from tests.support.comparing import collect_sorted
from tests.support.records import (
    fields_by_tag,
    line,
    payment_segment,
    parse_line,
    segment,
    stored,
)
from tests.support.tables import get_sample_folder


@pytest.fixture(scope="module")
def samples() -> str:
    """Return the path to sample tables large enough to measure accuracy on."""
    return str(get_sample_folder("sf0.01"))


@pytest.fixture(scope="module")
def sample_records(samples) -> dict[tuple, dict[str, str]]:
    """Map each (run_id, ds_id) to the record's last raw segment per tag."""
    records = defaultdict(dict)
    for row in (
        pd.read_parquet(f"{samples}/segments.parquet")
        .sort_values("seg_no")
        .itertuples()
    ):
        records[row.run_id, row.ds_id][row.tag] = row.raw
    return {key: record for key, record in records.items() if "FT" in record}


def get_field_value(record: dict[str, str], field_path: str) -> str:
    tag, name = field_path.split(".")
    start, width = fields_by_tag()[tag][name]
    return record.get(tag, "")[start : start + width]


def test_salutation_accuracy_on_held_out_pensions(spark, samples):
    result = analysing.predict_salutation(spark, samples).toPandas()
    held_out = result[result.row_role == "test"]
    assert (
        len(held_out) >= 200 and (held_out.predicted == held_out.anrede).mean() >= 0.9
    )
    assert set(result.predicted) == {"1", "2"}
    assert (
        result.groupby(result.vorname.str.strip().str.lower()).predicted.nunique().max()
        == 1
    )


def test_project_accuracy_on_held_out_cases(spark, samples):
    result = analysing.suggest_case_project(spark, samples).toPandas()
    held_out = result[result.row_role == "test"]
    assert (
        len(held_out) >= 100 and (held_out.predicted == held_out.projekt).mean() >= 0.7
    )
    assert set(result.predicted) <= set(result[result.row_role == "train"].projekt)


def test_classifier_fits_on_training_rows_only(spark):
    def predict(*rows: tuple) -> list[str | None]:
        labelled_df = create_local_df(
            spark, rows, "word string, name string, row_role string"
        )
        return [
            row[-1]
            for row in collect_sorted(
                classifiers.classify(labelled_df, "array(word)", "name")
            )
        ]

    mislabelled_rows = [("a", "B", "test")] * 5
    assert predict(("a", "A", "train"), ("b", "B", "train"), *mislabelled_rows) == [
        "A"
    ] * 6 + ["B"]
    assert predict(("a", "A", "train"), ("unseen", None, "fill")) == ["A", "A"]
    assert predict(*mislabelled_rows) == [None] * 5


def test_classifier_keeps_rare_labels_and_tokens(spark):
    train_df = spark.range(60_000).selectExpr(
        "concat('w', id) AS word", "string(id % 400) AS name", "'train' AS row_role"
    )
    labelled_df = train_df.union(train_df.selectExpr("word", "name", "'test'"))
    assert (
        classifiers.classify(labelled_df, "array(word)", "name")
        .where("predicted = name")
        .count()
        == 120_000
    )


def test_amount_model_fits_factors_for_rare_feature_values(table, layout):
    months = [
        f"{year}{month:02d}15" for year in range(1900, 2020) for month in range(1, 13)
    ]
    cents = [1_000 + 500 * (i % 7) for i in range(len(months))]
    lines = [
        line(payment_segment(amount, egpt="0001000"), prnr=2, datum=month)
        for month, amount in zip(months, cents)
    ]
    predictions = collect_sorted(
        amounts.predict_amounts(table("segments", stored(lines)), layout).select(
            "ds_id", "predicted"
        )
    )
    assert [predicted for _, predicted in predictions] == pytest.approx(cents, rel=0.03)


def test_amount_accuracy_on_held_out_records(spark, samples):
    result = analysing.predict_payment_amount(spark, samples).toPandas()
    held_out = result[result.row_role == "test"]
    assert (
        len(held_out) >= 500
        and ((held_out.predicted - held_out.amount).abs() / held_out.amount).median()
        <= 0.06
    )
    assert np.isfinite(result.predicted).all() and (result.predicted > 0).all()
    assert (
        result.implausible == ~(result.amount / result.predicted).between(1 / 3, 3)
    ).all()


@pytest.mark.parametrize("prnr", [10, 12], ids=["no train rows", "one train row"])
def test_predicts_amounts_with_zero_or_one_training_row(table, layout, prnr):
    segments = table(
        "segments",
        stored(
            [
                line(
                    payment_segment(500, egpt="0001000", leat="??"),
                    prnr=prnr,
                    datum="junk",
                )
            ]
        ),
    )
    assert amounts.predict_amounts(segments, layout).first().predicted == pytest.approx(
        1000 if prnr == 10 else 500
    )


def test_clusters_are_compact_with_exact_centroid_distances(
    spark, samples, sample_records
):
    result = analysing.cluster_record_shapes(spark, samples).toPandas()
    keys = zip(result.run_id, result.ds_id)
    points = pd.DataFrame(
        [dict.fromkeys(sample_records[key], 1.0) for key in keys]
    ).fillna(0)
    distances = (
        (points - points.groupby(result.cluster_no).transform("mean")) ** 2
    ).sum(axis=1)

    assert np.allclose(result.squared_distance, distances)
    assert distances.sum() <= 0.6 * ((points - points.mean()) ** 2).sum().sum()
    assert (
        result.cluster_no.groupby([points[tag] for tag in points]).nunique().max() == 1
    )
    representatives = result[result.is_typical].sort_values("cluster_no")
    assert list(representatives.cluster_no) == list(range(8))
    assert list(representatives.squared_distance) == list(
        result.groupby("cluster_no").squared_distance.min()
    )


def test_one_cluster_per_shape_when_fewer_shapes_than_clusters(table):
    segments = table(
        "segments",
        stored([line(), line(), line(payment_segment(1)), line(segment("11"))]),
    )
    rows = collect_sorted(shapes.cluster_shapes(segments, clusters=8, seed=1))
    assert sorted({row[3] for row in rows}) == [0, 1, 2]
    assert [row[4:] for row in rows] == [(0, True), (0, False), (0, True), (0, True)]


def test_infers_unknown_segments_and_recovers_subsequent_segments(table, layout):
    rng = Random(6)

    def make_unknown_segment(tag: str) -> str:
        words = (rng.choice(["Ab", "Cde", "Fghi"]).ljust(6) for _ in range(2))
        return tag + str(rng.randrange(10**4, 10**5)) + "".join(words)

    # Q9 only occurs after Q1, so it cannot be detected until Q1 has been inferred.
    texts = [
        line(
            make_unknown_segment("Q1"),
            *rng.choice(
                [
                    [],
                    [payment_segment(n)],
                    [payment_segment(n)],
                    [make_unknown_segment("Q9")],
                ]
            ),
        )
        for n in range(60)
    ]
    lines = table(
        "record_lines",
        [
            (1, n, text, None)
            for n, text in enumerate([*texts, line("?"), line("XYonce")])
        ],
    )
    unknown_tag_lines = unknown_segments.find_unknown_tag_lines(lines, layout)
    inferred = unknown_segments.infer_segments(unknown_tag_lines, layout)

    expected_fields = [
        (0, 2, "text"),
        (2, 5, "digits"),
        (7, 6, "text"),
        (13, 6, "text"),
    ]
    assert [
        (p.segment.tag, [(f.start, f.width, f.type) for f in p.segment.fields])
        for p in inferred
    ] == [
        ("Q1", expected_fields),
        ("Q9", expected_fields),
    ]
    recovered = defaultdict(line)
    for _, ds_id, _, _, raw, *_ in collect_sorted(
        unknown_segments.recover_segments(unknown_tag_lines, layout, inferred)
    ):
        recovered[ds_id] += raw
    assert list(recovered.values()) == texts


def test_infers_segment_width_from_very_long_lines(table, layout):
    texts = [
        line(f"Q1{number:05d}", *[payment_segment(number)] * 15_000)
        for number in (1, 2)
    ]
    lines = table(
        "record_lines", [(1, ds_id, text, None) for ds_id, text in enumerate(texts)]
    )
    unknown_tag_lines = unknown_segments.find_unknown_tag_lines(lines, layout)
    assert [
        proposal.segment.width
        for proposal in unknown_segments.infer_segments(unknown_tag_lines, layout)
    ] == [7]


def test_infers_one_width_per_unknown_tag_in_samples(spark, samples):
    proposals = analysing.infer_unknown_segments(spark, samples).where(
        "inferred_width IS NOT NULL"
    )
    widths = dict(collect_sorted(proposals.select("tag", "inferred_width").distinct()))
    assert (widths["ZZ"], widths["SO04"], widths["b7"]) == (12, 30, 48)
    assert not set(widths) & set(fields_by_tag())


class TestSyntheticRecords:
    @pytest.fixture(scope="class")
    @classmethod
    def lines(cls, spark, samples) -> list[str]:
        return [
            row.line
            for row in analysing.synthesize_test_records(spark, samples).collect()
        ]

    @pytest.fixture
    def records(self, lines) -> list[dict[str, str]]:
        return [dict(parse_line(text)[0]) for text in lines]

    def test_records_decode_without_field_type_violations(self, lines, table, layout):
        assert {parse_line(text)[1] for text in lines} == {None}
        segments = decode_segments(
            table("record_lines", [(1, n, text, None) for n, text in enumerate(lines)]),
            layout,
        )
        assert (
            collect_sorted(
                find_field_violations(segments, layout)
                .where("field != 'voat'")
                .limit(3)
            )
            == []
        )

    def test_shape_distribution_matches_stored_records(self, records, sample_records):
        def count_shapes(dataset) -> Counter:
            return Counter(
                (get_field_value(record, "FT.voat").ljust(2), frozenset(record))
                for record in dataset
            )

        assert (
            count_shapes(sample_records.values()) - count_shapes(records)
        ).total() <= 0.01 * len(sample_records)

    def test_preserves_median_amount_per_payment_period(self, records, sample_records):
        def get_median_amount(dataset, period: str) -> float:
            cents = (
                get_field_value(record, "61.zlbt")
                for record in dataset
                if get_field_value(record, "61.zlzr") == period
            )
            return median(int(text) for text in cents if text.isdigit())

        for period in "13":
            stored_amount = get_median_amount(sample_records.values(), period)
            assert get_median_amount(records, period) == pytest.approx(
                stored_amount, rel=0.2
            )

    def test_preserves_name_salutation_and_postcode_town_correlations(
        self, records, sample_records
    ):
        def count_value_pairs(dataset, left_field: str, right_field: str) -> Counter:
            return Counter(
                (
                    get_field_value(record, left_field),
                    get_field_value(record, right_field),
                )
                for record in dataset
                if left_field[:2] in record
            )

        pair_counts = count_value_pairs(records, "11.vorname", "11.anrede")
        top_salutation_counts = {
            first_name: count
            for (first_name, _), count in reversed(pair_counts.most_common())
        }
        assert sum(top_salutation_counts.values()) >= 0.9 * pair_counts.total()
        assert len(count_value_pairs(records, "13.plz", "13.ort")) <= len(
            count_value_pairs(sample_records.values(), "13.plz", "13.ort")
        )

    def test_preserves_order_counts_and_one_person_per_pension(
        self, records, sample_records
    ):
        def build_order_count_histogram(dataset) -> Counter:
            return Counter(Counter(record["FT"][3:20] for record in dataset).values())

        stored_counts = build_order_count_histogram(sample_records.values())
        assert (
            stored_counts - build_order_count_histogram(records)
        ).total() <= 0.01 * stored_counts.total()
        pension_person_pairs = {
            (record["FT"][3:20], record["11"]) for record in records if "11" in record
        }
        assert len(pension_person_pairs) == len(dict(pension_person_pairs))

    def test_records_do_not_leak_stored_identities(
        self, records, sample_records, rules
    ):
        def get_distinct_values(dataset, *field_paths: str) -> set[tuple]:
            distinct_values = {
                tuple(
                    get_field_value(record, field_path).strip()
                    for field_path in field_paths
                )
                for record in dataset
            }
            return {values for values in distinct_values if all(values)}

        for identity_fields in (
            ["FT.prnr"],
            ["11.zuname", "11.vorname", "12.gebdat"],
            ["13.ort", "14.strasse", "11.zuname"],
        ):
            assert not get_distinct_values(
                records, *identity_fields
            ) & get_distinct_values(sample_records.values(), *identity_fields)
        assert {iban for (iban,) in get_distinct_values(records, "15.iban")} <= set(
            rules.codes.iban_pool
        )
        assert {panr for (panr,) in get_distinct_values(records, "FT.panr")} <= set(
            rules.carriers.by_panr
        )

    def test_cessation_notes_reference_other_synthetic_pensions(self, records):
        pension_keys = {record["FT"][3:20] for record in records}
        references = [
            (record["91"][16:33], record["FT"][3:20])
            for record in records
            if "91" in record
        ]
        assert sum(
            target_key in pension_keys and target_key != source_key
            for target_key, source_key in references
        ) >= 0.99 * len(references)
