"""Test that external files load exactly or are rejected. All data and corruption are synthetic."""

from __future__ import annotations

import json
from pathlib import Path

import pytest

from decantry.errors import DataQualityError, ReconciliationError
from decantry.plans import schemas
from decantry.plans.migration.accounting import account_delivered_records
from decantry.sources.tables import read_table
from decantry.sources.target import Target
from tests import registers
from tests.support import get_output_dirs, rows_of, write_register

RECORDS = {
    schemas.FLAT_VEHICLES: [
        *(f"{n},P{n},,,,,,FORZE1JZW00000001{n},," for n in range(4)),
        "9,P9,,,,,,SHORT,,",
    ],
    schemas.FLAT_FINES: [
        ' 1 ,F1,P1,,"two\r\nlines", 25.5 ,,',
        "2,,P1,,,7,,",
        *["3,F3,,,,990,,"] * 2,
    ],
    schemas.FLAT_OFFENCES: ["1,1,PARK", "2,1,PARK"],
    schemas.FLAT_PAYMENTS: [],
}


def build_files_with_manifest(records: dict) -> dict[str, list[str]]:
    file_names = schemas.FILE_NAMES
    files = {
        file_names[spec]: [",".join(spec.columns), *lines]
        for spec, lines in records.items()
    }
    counts = {name: len(lines) - 1 for name, lines in files.items()}
    return files | {"manifest.json": [json.dumps({"files": counts})]}


def write_files(directory: Path, files: dict[str, list[str]]) -> None:
    directory.mkdir()
    for name, lines in files.items():
        (directory / name).write_bytes(
            "".join(f"{line}\r\n" for line in lines).encode()
        )


def test_accounts_for_all_delivered_records_and_raises_on_data_loss(spark, tmp_path):
    redelivery = {spec: [] for spec in RECORDS} | {
        schemas.FLAT_VEHICLES: RECORDS[schemas.FLAT_VEHICLES][:1],
        schemas.FLAT_FINES: ["1,F1,P1,,,30,,", "4,F4,,,,1e3,,"],
    }
    deliveries = [
        build_files_with_manifest(RECORDS),
        build_files_with_manifest(redelivery),
        {"vehicles.csv": ["isn", "1"]},
    ]
    lines = [
        (delivery_id, name, line_no, content, registers.at(0))
        for delivery_id, files in enumerate(deliveries, 1)
        for name, contents in files.items()
        for line_no, content in enumerate(contents, 1)
    ]
    data_dir = write_register(
        tmp_path, registers.build_lookup_tables() | {schemas.DELIVERY_LINES: lines}
    )
    assert rows_of(
        account_delivered_records(spark, data_dir, **get_output_dirs(tmp_path))
    ) == [
        (1, "traffic_fine_offences.csv", "HELD", 1, None),
        (1, "traffic_fine_offences.csv", "LOADED", 1, None),
        (1, "traffic_fines.csv", "COPY", 1, 990),
        (1, "traffic_fines.csv", "HELD", 1, 7),
        (1, "traffic_fines.csv", "LOADED", 1, 990),
        (1, "traffic_fines.csv", "SUPERSEDED", 1, 25.5),
        (1, "vehicles.csv", "COPY", 1, None),
        (1, "vehicles.csv", "HELD", 1, None),
        (1, "vehicles.csv", "LOADED", 2, None),
        (1, "vehicles.csv", "SURPLUS", 1, None),
        (2, "traffic_fines.csv", "LOADED", 1, 30),
        (2, "traffic_fines.csv", "MALFORMED", 1, None),
        (2, "vehicles.csv", "LOADED", 1, None),
        (3, "vehicles.csv", "REFUSED", 1, None),
    ]
    superseded_df = read_table(
        spark, f"{tmp_path}/work", "superseded_records/flat_fines"
    )
    assert rows_of(superseded_df, "amount", "winner.delivery_id", "winner.amount") == [
        (25.5, 2, 30)
    ]

    target = Target(spark, f"{tmp_path}/target")
    fines = schemas.TRAFFIC_FINE
    target.replace(
        fines, target.read(fines).filter("source_isn = 1").replace(30, 31, "amount")
    )
    with pytest.raises(ReconciliationError, match="2 records are lost or changed"):
        account_delivered_records(
            spark, data_dir, **get_output_dirs(tmp_path), skip_load=True
        )
    with pytest.raises(DataQualityError, match="that a different one replaced"):
        account_delivered_records(spark, data_dir, strict=True)
