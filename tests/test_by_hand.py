"""Test jobs and their side outputs against manually calculated results on a synthetic register."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest

from decantry.catalog import all_jobs
from decantry.plans import schemas
from decantry.sources.tables import read_table
from tests import registers
from tests.support import rows_of, write_register

JOBS = all_jobs()
FORD = "FORZE1JZW00000001"
LADA = "LADZZ1JZW00000005"
OTHER_LADA = "LADZZ1JZW00000006"

VEHICLES = [
    (1, "AB-1", "O1", "FORD", "KA", "RED", 2020, FORD, "SEDAN", "petrol"),
    (2, None, "O1", "FORD", "KA", "red", 2020, f"{FORD}1", "SEDAN", None),
    (3, " CD-3 ", "O1", "FORD", "KA", "RED", 2020, f"{FORD}2", "SEDAN", None),
    (4, "EF-4", "O1", "FORD", "KA", "", 2020, f"{FORD}3", "SEDAN", None),
    (5, "AB-1", "O2", "LADA", "NIVA", "RED", 1990, LADA, "X-OLD", "Plug-in"),
    (6, "GH-6", None, "LADA", "NIVA", None, None, OTHER_LADA, None, " "),
    (7, "IJ-7", None, "LADA", "NIVA", None, None, " SHORT", "X-OLD", None),
]
FINES = [
    (10, "F10", "AB-1", "20240229", "Quay", Decimal(25), "P", None),
    (11, "F11", "CD-3", "29022024", "Quay", Decimal(40), "X", None),
    (12, " F11", "EF-4", "20240301", "Quay", Decimal(10), "I", None),
    (13, " ", "AB-1", "20240301", "Quay", Decimal(5), "I", None),
    (14, "F14", "gh6", "00000000", "Quay", None, None, None),
    (15, "F15", "CD-4", "2024-03-01", "Quay", Decimal(1), "I", None),
]
OFFENCES = [
    (10, 3, "PARK"),
    (10, 1, "SPD1"),
    (11, 1, None),
    (13, 1, "CA"),
    (99, 1, "PARK"),
]
PAYMENTS = [
    (10, 1, "20240301", Decimal(20), "CA"),
    (10, 2, "2024", Decimal(10), "ZZ"),
    (13, 1, "20240301", Decimal(5), "CA"),
    (99, 1, "20240230", Decimal("7.25"), "CA"),
]
NESTED_VEHICLES = [
    (1, " A", b"\0\xff", "O1", ("FORD", "KA", ""), 2020, "P", "L", 20240229)
    + (
        (" EUR", [Decimal(5), None, Decimal(5)]),
        f" {FORD}-suffix-cut",
        "SEDAN",
        "the van",
    ),
    (2, None, None, None, None, 0, None, None, 20230229, None, "FORZ", None, "Süß 95"),
]
FINE_HEADER = ",".join(schemas.FLAT_FINES.columns)
# Several of these records are intentionally malformed.
FILES = {
    (1, "traffic_fines.csv"): [
        FINE_HEADER,
        ' 1 ,F1,,x,"Quay, ""north""\nside",25.5,,',
        "",
        '2,F2,,,5" rim,,,',
        "3,F3",
        '4,F4,,,,"25,50",,',
    ],
    (2, "traffic_fines.csv"): [f"\ufeff{FINE_HEADER}", "never,examined"],
    (1, "vehicles.csv"): [
        ",".join(schemas.FLAT_VEHICLES.columns[:7]),
        "1,A,,NULL,,,99",
        ",,,,,,",
    ],
    (2, "vehicles.csv"): ["plate_no,isn", "A,1"],
}


@pytest.fixture(scope="module")
def register(spark, tmp_path_factory) -> str:
    lines = [
        (*file_key, line_no, content, registers.at(0))
        for file_key, contents in FILES.items()
        for line_no, content in enumerate(contents, 1)
    ]
    corrections = [
        (n, registers.at(n), "DELETE", isn) for n, isn in enumerate([3, 3, 8])
    ]
    tables = {
        schemas.FLAT_VEHICLES: VEHICLES * 2,
        schemas.FLAT_FINES: FINES * 2,
        schemas.FLAT_OFFENCES: OFFENCES * 2,
        schemas.FLAT_PAYMENTS: PAYMENTS * 2,
        schemas.SOURCE_VEHICLES: NESTED_VEHICLES,
        schemas.DELIVERY_LINES: lines * 2,
        schemas.VEHICLE_CORRECTIONS: corrections,
    }
    return write_register(
        tmp_path_factory.mktemp("by_hand"), registers.build_lookup_tables() | tables
    )


@pytest.fixture
def run(spark, register):
    return lambda name, **options: JOBS[name](spark, register, **options)


@pytest.fixture
def written(spark, tmp_path):
    return lambda name, *columns: rows_of(
        read_table(spark, str(tmp_path), name), *columns
    )


def test_value_counts_use_raw_values_and_rank_ties_equally(run):
    colours_df = (
        run("legacy_value_counts").filter("column_name = 'color'").drop("column_name")
    )
    expected = [
        (None, 2, 2 / 7, 2),
        ("", 1, 1 / 7, 3),
        ("RED", 3, 3 / 7, 1),
        ("red", 1, 1 / 7, 3),
    ]
    assert rows_of(colours_df) == expected


def test_renest_fines_nests_children_and_quarantines_orphans(run, written, tmp_path):
    nested_df = run("renest_fines", out_dir=str(tmp_path))
    assert rows_of(nested_df) == written("nested_fines")
    assert rows_of(nested_df) == [
        (10, "F10", 25, ["SPD1", "PARK"], [("20240301", 20, "CA"), ("2024", 10, "ZZ")]),
        (11, "F11", 40, [None], []),
        (12, " F11", 10, [], []),
        (13, " ", 5, ["CA"], [("20240301", 5, "CA")]),
        (14, "F14", None, [], []),
        (15, "F15", 1, [], []),
    ]
    assert written("orphans/flat_offences") == OFFENCES[-1:]
    assert written("orphans/flat_payments") == PAYMENTS[-1:]


def test_row_validation_reports_violations_and_writes_accepted_rows(
    run, written, tmp_path
):
    assert rows_of(run("screen_extract_rows", out_dir=str(tmp_path))) == [
        ("flat_fines", 11, 0, "BAD_DATE", False),
        ("flat_fines", 11, 0, "SHARED_FINE_NO", False),
        ("flat_fines", 12, 0, "SHARED_FINE_NO", False),
        ("flat_fines", 13, 0, "NO_FINE_NO", True),
        ("flat_fines", 14, 0, "BAD_DATE", False),
        ("flat_fines", 15, 0, "BAD_DATE", False),
        ("flat_offences", 11, 1, "NO_CODE", True),
        ("flat_offences", 13, 1, "NO_PARENT", True),
        ("flat_offences", 99, 1, "NO_PARENT", True),
        ("flat_payments", 10, 2, "BAD_DATE", False),
        ("flat_payments", 13, 1, "NO_PARENT", True),
        ("flat_payments", 99, 1, "BAD_DATE", False),
        ("flat_payments", 99, 1, "NO_PARENT", True),
        ("flat_vehicles", 7, 0, "SHORT_VIN", True),
    ]
    assert written("admitted/flat_vehicles") == VEHICLES[:6]
    assert written("admitted/flat_fines") == FINES[:3] + FINES[4:]
    assert written("admitted/flat_offences") == sorted(OFFENCES[:2])
    assert written("admitted/flat_payments") == PAYMENTS[:2]
    invalid_rows = VEHICLES[6:], FINES[1:], OFFENCES[2:], PAYMENTS[1:]
    for spec, rows in zip(schemas.FLAT_TABLES, invalid_rows):
        assert written(f"offending/{spec.name}", *spec.columns) == rows


def test_reject_load_writes_fine_and_vehicle_rejects_idempotently(
    run, written, tmp_path
):
    for _ in range(2):
        run("load_migration_reject", target_dir=str(tmp_path))
    unmatched_reason = "plate matches no registered vehicle"
    assert written("migration_reject") == [
        (1, "traffic_fines.csv", 12, unmatched_reason, "fine F11 on plate EF-4"),
        (2, "traffic_fines.csv", 14, unmatched_reason, "fine F14 on plate gh6"),
        (3, "traffic_fines.csv", 15, unmatched_reason, "fine F15 on plate CD-4"),
        (4, "vehicles.csv", 4, "more than 3 plates registered on one VIN")
        + (f"plate EF-4 (VIN {FORD}3, would have been plate 4)",),
    ]


def test_loads_write_quarantined_rows_and_findings_as_side_outputs(
    run, written, tmp_path
):
    for name in (
        "load_vehicle",
        "load_traffic_fine",
        "load_fine_offence",
        "load_fine_payment",
    ):
        run(name, target_dir=str(tmp_path))
    assert written("held/flat_vehicles", "isn", "vin", "reason") == [
        (7, "SHORT", "SHORT_VIN")
    ]
    assert written("held/flat_fines") == [(13, None, *FINES[3][2:], "NO_FINE_NO")]
    assert written("held/flat_offences") == [
        (11, 1, None, "NO_CODE"),
        *((*row, "NO_PARENT") for row in OFFENCES[3:]),
    ]
    assert written("held/flat_payments") == [
        (*row, "NO_PARENT") for row in PAYMENTS[2:]
    ]
    assert written("findings/invalid_offence_yyyymmdd", "isn") == [(11,), (14,), (15,)]
    assert written("findings/invalid_paid_yyyymmdd") == [
        (10, 2, "2024"),
        (99, 1, "20240230"),
    ]
    assert written("findings/shared_fine_numbers") == [("F11", 11, 12)]
    assert written("traffic_fine_payment") == [
        (1, 10, 1, date(2024, 3, 1), 20, "CA", "Cash"),
        (1, 10, 2, None, 10, "ZZ", "Unknown"),
    ]
