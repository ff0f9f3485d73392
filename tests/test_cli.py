from __future__ import annotations

import json
from pathlib import Path

from decantry.catalog import all_jobs
from decantry.cli import build_parser, main
from decantry.sources.tables import read_table
from tests.support import rows_of

ROOT = Path(__file__).parents[1]


def test_every_job_is_a_documented_command():
    parser = build_parser()
    job_docs = (ROOT / "docs/jobs.md").read_text()
    for name, job in all_jobs().items():
        assert job.__doc__ and parser.parse_args([name, "tables"]).job is job
        assert f"| `{name}` |" in job_docs


def test_migrates_tables_with_custom_mapping(spark, miniature, tmp_path):
    mapping = {
        "parents": "flat_fines",
        "parent_key": "isn",
        "children": "flat_offences",
        "child_parent_key": "parent_key",
        "child_order": ["offence_code"],
        "child_limit": 2,
        "links": [
            {
                "column": "plate_no",
                "table": "flat_vehicles",
                "key": "plate_no",
                "into": "p",
            }
        ],
    }
    options = ["--target-dir", str(tmp_path), "--mapping", json.dumps(mapping)]
    assert main(["migrate_second_domain", miniature, *options]) == 0
    assert rows_of(
        read_table(spark, str(tmp_path), "rejects"), "source_isn", "detail"
    ) == [
        (305, "offence_code SPD1, would have been row 3"),
        (307, "plate_no FGN00001"),
    ]


def test_invalid_input_returns_nonzero_exit_code(spark, odd, capsys):
    assert main(["check_vin_length", odd, "--strict"]) == 1
    assert "rows have no whole VIN, starting at isn" in capsys.readouterr().err


def test_readme_mapping_example_runs(spark, tmp_path):
    section = (
        (ROOT / "README.md")
        .read_text(encoding="utf-8")
        .split("## A mapping of your own")[1]
    )
    namespace = {
        "accounts": spark.range(2).toDF("account_no"),
        "cards": spark.range(6).selectExpr("id AS isn", "1L AS account_no"),
        "target_dir": str(tmp_path),
    }
    exec(section.split("```")[1].removeprefix("python"), namespace)
    assert rows_of(namespace["written"]["reject"], "source_isn", "detail") == [
        (5, "account 1")
    ]
