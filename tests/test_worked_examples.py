"""Tests for the built-in queries against hand-calculated results on a small synthetic store."""

from collections.abc import Callable
from datetime import UTC, datetime
from functools import partial

import pytest

from ordermill.plans.catalogue import all_queries
from ordermill.session import run_concurrently
from tests.support.comparing import collect_sorted
from tests.support.records import (
    line,
    payment_segment,
    person_segments,
    segment,
    stored,
)
from tests.support.tables import write_tables

ONE, TWO = (str(number).zfill(14) for number in (1, 2))
ANN_LINE = line(
    person_segments("Ann"),
    segment("15", iban="de01"),
    payment_segment(100, zlzr="3", zlte="1"),
    panr="002",
)
SAME_NAME_LINE = line(
    person_segments("Ann"),
    segment("15", iban="DE01"),
    payment_segment(5),
    payment_segment(20),
    prnr=2,
    panr="999",
)
ONE_OFF_PAYMENT_LINE = line(
    person_segments("Bo"),
    segment("15", iban="DE02"),
    segment("71", zlbt="-000003"),
    prnr=3,
)
HEADER_ONLY_LINE = line(voat="71", prnr=4)

# Run 2 reloads a modified version of run 1's file. Run 3 duplicates run 2 but is missing from the runs table. Run 4
# is missing its second line, the second segment of its first line, and the FT header of its third line.
SEGMENTS = (
    stored([ANN_LINE, SAME_NAME_LINE, ONE_OFF_PAYMENT_LINE], 1)
    + stored([ANN_LINE, ANN_LINE], 2)
    + stored([ANN_LINE, ANN_LINE], 3)
)
SEGMENTS += [
    (4, 1, 1, "FT", HEADER_ONLY_LINE),
    (4, 1, 3, "15", "15"),
    (4, 3, 2, "71", "71 "),
]
RUNS = [
    (run_id, name, datetime(2023, month, 28, tzinfo=UTC))
    for run_id, name, month in [
        (1, "a.dat", 1),
        (2, "a.dat", 2),
        (4, "b.dat", 2),
        (5, None, 3),
    ]
]
CARRIERS = [
    (1, "North", ["002"], "1", "N", "RV", None),
    (2, "Fallback", ["970"], None, None, None, None),
]
CROSSWALK = [
    (entry_id, export_id, seq, "x", old_prnr, new_prnr, "970", "970", "21")
    for entry_id, (export_id, seq, old_prnr, new_prnr) in enumerate(
        [
            (1, 1, "A", ONE),
            (1, 2, "B", ONE),
            (1, 3, "C", TWO),
            (1, 3, "C", TWO),
            (1, 5, None, TWO),
            (2, 1, "D", TWO),
        ],
        1,
    )
]


def make_delivered_order(seq: int, prnr: str, surname: str | None = None) -> str:
    header = f"00020240104{seq:06d}{0:015d}   21970{prnr} "
    identity = f"11200{surname:30}{'Erika':90}12{'19500101':150}" if surname else ""
    return f"{header}{identity}Ÿ"


ORDERS = [
    make_delivered_order(1, ONE, "Ann"),
    make_delivered_order(2, TWO, "Bo"),
    make_delivered_order(3, TWO, "Cy"),
]
ORDERS.append(make_delivered_order(4, TWO))

# Maps each query name to (filter predicate, expected rows after filtering).
EXAMPLES = {
    "carrier_payment_totals": (
        "true",
        [(1, "N", 5, 0, 1, 500), (2, None, 1, 1, 1, 20)],
    ),
    "cardinality_violations": ("true", [(1, 2, "61", 2, "too_many", 1)]),
    "field_profile": (
        "field IN ('iban', 'zlbt') AND tag IN ('15', '71', '72')",
        [
            (
                "15",
                "iban",
                8,
                1,
                1,
                3,
                "DE01".ljust(22),
                "de01".ljust(22),
                "de01".ljust(22),
                5,
                4,
            ),
            ("71", "zlbt", 2, 1, 1, 1, "-000003", "-000003", "-000003", 1, 7),
            ("72", "zlbt", 0, 0, 0, 0, None, None, None, None, None),
        ],
    ),
    "store_integrity": (
        "true",
        [
            (1, True, False, 3, 0, 0, 0),
            (2, True, False, 2, 0, 0, 0),
            (3, False, False, 2, 0, 0, 0),
            (4, True, False, 2, 1, 2, 1),
            (5, True, True, 0, 0, 0, 0),
        ],
    ),
    "duplicate_runs": ("true", [(2, 2, 2, 10), (3, 2, 2, 10)]),
    "reload_differences": ("true", [(2, 1, "a.dat", 1, 1, 2)]),
    "reconcile_crosswalk": (
        "true",
        [
            (1, 1, 1, 1, "agrees"),
            (1, 2, 1, 1, "differs"),
            (1, 3, 2, 1, "repeated"),
            (1, 4, 0, 1, "no_entry"),
            (1, 5, 1, 0, "no_line"),
        ],
    ),
    "rekey_collisions": (
        "true",
        [("970", ONE, 2, 1, 2, 1, True), ("970", TWO, 2, 2, 3, 3, False)],
    ),
    "reidentification_risk": ("true", [(1, 4, 3, 1, 1, 0.25)]),
    "payment_start_calendar": (
        "base_month IN ('202101', '202105', '202112')",
        [
            ("202101", "1", "202101", 1, 20),
            ("202101", "3", "202007", 5, 500),
            ("202105", "1", "202105", 1, 20),
            ("202105", "3", "202104", 5, 500),
            ("202112", "1", "202112", 1, 20),
            ("202112", "3", "202201", 5, 500),
        ],
    ),
    "payment_rollup": (
        "true",
        [
            ("all", 0, None, None, None, 8, 4, 517),
            ("all/RV", 1, "RV", None, None, 5, 1, 500),
            ("all/RV/1", 2, "RV", 1, None, 5, 1, 500),
            ("all/RV/1/202301", 3, "RV", 1, "202301", 1, 1, 100),
            ("all/RV/1/202302", 3, "RV", 1, "202302", 2, 1, 200),
            ("all/RV/1/unknown", 3, "RV", 1, "unknown", 2, 1, 200),
            ("all/unknown", 1, "unknown", None, None, 3, 3, 17),
            ("all/unknown/2", 2, "unknown", 2, None, 3, 3, 17),
            ("all/unknown/2/202301", 3, "unknown", 2, "202301", 2, 2, 17),
            ("all/unknown/2/202302", 3, "unknown", 2, "202302", 1, 1, 0),
        ],
    ),
    "approx_busy_accounts": ("true", [("DE01", 6, 7), ("DE02", 1, 7)]),
    "boundary_test_records": (
        "field = 'zlbt'",
        [
            ("21", "61", "zlbt", "high", 1, 1, 1, 100),
            ("21", "61", "zlbt", "high", 2, 2, 1, 100),
            ("21", "61", "zlbt", "high", 3, 2, 2, 100),
            ("21", "61", "zlbt", "low", 1, 1, 2, 20),
            ("21", "61", "zlbt", "low", 2, 1, 1, 100),
            ("21", "61", "zlbt", "low", 3, 2, 1, 100),
        ],
    ),
    "segment_patterns": (
        "true",
        [
            ("21", "11,12,15,61", 6, 3, 6 / 7, 1, 1),
            ("21", "11,12,15,71", 1, 1, 1 / 7, 1, 3),
            ("71", "15", 1, 1, 1.0, 4, 1),
        ],
    ),
    "frequent_segment_sets": (
        "set_size = 1 OR is_maximal OR tag_set LIKE '%61,71%'",
        [
            ("11", 1, 7, False),
            ("11,12,15,61", 4, 6, True),
            ("11,12,15,71", 4, 1, True),
            ("12", 1, 7, False),
            ("15", 1, 8, False),
            ("61", 1, 6, False),
            ("71", 1, 1, False),
        ],
    ),
}


@pytest.fixture(scope="module")
def rows_of(spark, tmp_path_factory) -> Callable[[str], list[tuple]]:
    folder = write_tables(
        tmp_path_factory.mktemp("examples"),
        segments=SEGMENTS,
        runs=RUNS,
        record_lines=[(5, 1, HEADER_ONLY_LINE, None)] * 2,
        carriers=CARRIERS,
        crosswalk=CROSSWALK,
        delivery_lines=[
            (1, *numbered_order) for numbered_order in enumerate(ORDERS, start=1)
        ],
    )

    def run_query(name: str) -> list[tuple]:
        return collect_sorted(
            all_queries()[name](spark, folder).filter(EXAMPLES[name][0])
        )

    return dict(
        zip(
            EXAMPLES,
            run_concurrently(spark, *(partial(run_query, name) for name in EXAMPLES)),
        )
    ).get


@pytest.mark.parametrize("name", EXAMPLES)
def test_query_returns_expected_rows(rows_of, name):
    assert rows_of(name) == EXAMPLES[name][1]
