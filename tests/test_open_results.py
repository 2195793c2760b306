"""Invariants of randomised and approximate results, checked against exact values from DuckDB."""

import math
import re
from collections import Counter

import pytest

from ordermill.operators import masking
from ordermill.plans.crosscheck import prepend_shared_ctes
from ordermill.reports.sampling import stratified_sample
from ordermill.session import scoped_settings
from ordermill.sources.tables import TableCatalog
from tests.support.comparing import collect_sorted

IBAN_POOL_SQL = (
    "SELECT unnest(codes) AS iban FROM code_tables WHERE tag = '15' AND field = 'iban'"
)


@pytest.fixture
def ask(result_of, duck):
    """Return a function that registers a query's output as the table `result` and runs DuckDB SQL against it."""

    def run_sql(query: str, sql: str) -> list[tuple]:
        duck.register("result", result_of(query))
        return duck.sql(prepend_shared_ctes(sql)).fetchall()

    return run_sql


def assert_uniform(draws: list, num_choices: int) -> None:
    counts = Counter(draws)
    expected = len(draws) / num_choices
    assert len(counts) == num_choices
    assert all(
        abs(count - expected) <= 5 * math.sqrt(expected) for count in counts.values()
    )


def test_iban_masking_samples_pool_uniformly_and_preserves_blanks(ask, rules):
    masked_ibans = [
        iban
        for (iban,) in ask("mask_ibans", "SELECT iban_new FROM result WHERE masked")
    ]
    assert set(masked_ibans) == {iban.ljust(34) for iban in rules.codes.iban_pool}
    assert_uniform(masked_ibans, len(rules.codes.iban_pool))
    assert ask(
        "mask_ibans", "SELECT DISTINCT iban_new FROM result WHERE NOT masked"
    ) == [(" " * 34,)]


def test_address_masking_samples_whole_pool_rows_without_replacement_per_record(
    ask, rules
):
    assert not ask(
        "mask_addresses",
        "SELECT 1 FROM result GROUP BY run_id, ds_id, pool_idx HAVING count(*) > 1",
    )
    assert not ask(
        "mask_addresses",
        """SELECT 1 FROM result r LEFT JOIN address_pool p ON idx = pool_idx
           WHERE r.postcode IS DISTINCT FROM if(has_town, rpad(p.postcode, 10, ' '), NULL)
               OR r.town IS DISTINCT FROM if(has_town, rpad(p.town, 34, ' '), NULL)
               OR r.street IS DISTINCT FROM if(has_street, rpad(p.street, 33, ' '), NULL)
               OR has_street <> coalesce(regexp_full_match(house_no, '[1-4] {8}'), false)""",
    )
    assert_uniform(
        ask("mask_addresses", "SELECT pool_idx FROM result"),
        len(rules.addresses.addresses),
    )
    assert_uniform(
        ask("mask_addresses", "SELECT house_no FROM result WHERE has_street"), 4
    )


def test_masks_depend_on_seed_but_not_partitioning(spark, data_dir, rules):
    def collect_masks(num_partitions: int, seed: int) -> list[tuple]:
        with scoped_settings(spark, {"spark.sql.shuffle.partitions": num_partitions}):
            segments = TableCatalog(spark, data_dir).segments.repartition(
                num_partitions
            )
            return collect_sorted(
                masking.build_address_masks(segments, rules.addresses, seed)
            )

    assert (
        collect_masks(1, seed=1) == collect_masks(7, seed=1) != collect_masks(7, seed=2)
    )


def test_masks_are_consistent_across_records_of_a_pension(ask, rules):
    query = "consistent_pension_masks"
    assert not ask(
        query,
        "SELECT 1 FROM result GROUP BY prnr_new HAVING count(DISTINCT pool_idx) > 1",
    )
    assert not ask(
        query,
        "SELECT 1 FROM result GROUP BY prnr_new HAVING count(DISTINCT iban_new) > 1",
    )
    assert not ask(
        query,
        f"""-- uses: stored_records
            SELECT 1 FROM result JOIN stored_records USING (run_id, ds_id)
            WHERE coalesce(rtrim(f['15.iban'], ' ') <> '', false) <> coalesce(iban_new IN ({IBAN_POOL_SQL}), false)""",
    )
    assert_uniform(
        ask(query, "SELECT min(pool_idx) FROM result GROUP BY prnr_new"),
        len(rules.addresses.addresses),
    )


def test_converted_delivery_contains_only_pool_accounts_and_addresses(result_of, rules):
    pools_by_width = {
        44: {f"{a.postcode:10.10}{a.town:34.34}" for a in rules.addresses.addresses},
        42: {
            f"{a.street:33.33}{house_no:9}"
            for a in rules.addresses.addresses
            for house_no in "1234"
        },
        34: {f"{iban:34}" for iban in ("", *rules.codes.iban_pool)},
    }
    seen_widths = set()
    for row in result_of("convert_delivery").to_pylist():
        assert len(row["line"]) == len(row["line_starred"])
        for masked_span in re.finditer(r"\*{34,}", row["line_starred"]):
            assert (
                row["line"][masked_span.start() : masked_span.end()]
                in pools_by_width[len(masked_span[0])]
            )
            seen_widths.add(len(masked_span[0]))
    assert seen_widths == set(pools_by_width)


def test_sampled_records_are_unique_and_match_their_stratum(ask, result_of):
    matched_keys = ask(
        "stratified_test_sample",
        """-- uses: stored_records
           SELECT DISTINCT run_id, ds_id FROM result JOIN stored_records USING (run_id, ds_id, panr, voat)""",
    )
    assert len(matched_keys) == result_of("stratified_test_sample").num_rows


def test_sampling_is_uniform_within_strata(spark):
    records = spark.range(20_000).selectExpr(
        "id div 10 AS stratum", "id div 5 AS run_id", "id % 10 AS ds_id"
    )
    assert_uniform(
        [
            row.ds_id
            for row in stratified_sample(records, ["stratum"], 2, seed=1).collect()
        ],
        10,
    )


def test_covering_set_matches_sequential_greedy_set_cover(ask):
    records = ask(
        "covering_test_set",
        """-- uses: stored_records
           SELECT run_id, ds_id, voat, list(tag) FROM stored_records JOIN last_segments USING (run_id, ds_id)
           GROUP BY ALL ORDER BY run_id, ds_id""",
    )
    features = {
        (run_id, ds_id, voat): {(voat, tag) for tag in tags}
        for run_id, ds_id, voat, tags in records
    }
    covered, picks = set(), []
    while (
        new_features := features[
            best := max(features, key=lambda record: len(features[record] - covered))
        ]
        - covered
    ):
        covered |= new_features
        picks.append((len(picks) + 1, *best, len(new_features), len(covered)))
    assert ask("covering_test_set", "SELECT * FROM result ORDER BY pick_no") == picks


def test_approx_pension_counts_are_within_five_percent(ask):
    counts = ask(
        "approx_distinct_pensions",
        """-- uses: stored_records, load_months
           SELECT approx_pensions, count(DISTINCT prnr) FILTER (WHERE seen.load_month = result.load_month),
                  approx_to_date, count(DISTINCT prnr)
           FROM result JOIN (SELECT panr, prnr, load_month FROM stored_records JOIN load_months USING (run_id)) seen
               ON seen.panr = result.panr AND seen.load_month <= result.load_month
           GROUP BY result.panr, result.load_month, approx_pensions, approx_to_date""",
    )
    assert counts
    for row in counts:
        assert all(
            abs(estimate - exact) <= max(2, 0.05 * exact)
            for estimate, exact in (row[:2], row[2:])
        )


def test_approx_quantiles_are_observed_amounts_within_rank_tolerance(ask):
    groups = ask(
        "approx_amount_quantiles",
        """-- uses: carried_records
           SELECT list(amount ORDER BY amount), p50, p90, p99
           FROM result JOIN carried_records USING (carrier_no, voat)
           WHERE amount > 0 GROUP BY carrier_no, voat, p50, p90, p99""",
    )
    assert groups
    for amounts, *estimates in groups:
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            ranks = [
                rank
                for rank, amount in enumerate(amounts, start=1)
                if amount == estimate
            ]
            assert any(
                abs(rank - quantile * len(amounts)) <= 0.002 * len(amounts) + 1
                for rank in ranks
            )


def test_streamed_files_get_new_unique_run_ids(ask):
    checks_sql = "SELECT count(DISTINCT run_id) = count(*), min(run_id) > (SELECT max(run_id) FROM runs) FROM result"
    assert ask("stream_load_files", checks_sql) == [(True, True)]
