"""Test DDL generation and loads into an in-memory database embedded in the test JVM."""

from __future__ import annotations

import re
from decimal import Decimal
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from decantry.sources.database import SETTINGS_PREFIX, Database, open_database
from decantry.sources.ddl import TableDefinition
from decantry.sources.tables import read_table
from tests.support import create_df, rows_of
from tests.test_sources import CHILD, PARENT


@pytest.fixture
def database(spark):
    with open_database(spark) as db:
        yield db


@pytest.fixture
def statements(monkeypatch) -> list[str]:
    executed, original_execute = [], Database.execute

    def record_and_execute(database, *sql_statements):
        executed.extend(sql_statements)
        original_execute(database, *sql_statements)

    monkeypatch.setattr(Database, "execute", record_and_execute)
    return executed


def test_full_refresh_enforces_key_constraints(spark, database, statements):
    parent_df = create_df(spark, PARENT.schema, [(1, "x" * 40_000), (2, None)])
    child_df = create_df(
        spark, CHILD.schema, [(1, 2, Decimal("-0.50")), (2, None, None)]
    )
    for _ in range(2):
        database.replace_all({PARENT: parent_df, CHILD: child_df})
    assert rows_of(database.read(PARENT)) == rows_of(parent_df)
    assert rows_of(database.read(CHILD)) == rows_of(child_df)
    statements.clear()
    with pytest.raises(Py4JJavaError, match="foreign key"):
        database.replace_all({PARENT: parent_df.filter("id = 1"), CHILD: child_df})
    assert statements.count("DELETE FROM child") == 1
    assert not Path("derby.log").exists()


def test_retries_on_replayed_write_but_not_on_duplicate_input(
    spark, database, monkeypatch
):
    df = create_df(spark, PARENT.schema, [(1, "a")])
    original_append = Database.append
    attempts = []

    def append_twice_on_first_attempt(*args):
        attempts.append(args)
        for _ in range(2 if len(attempts) == 1 else 1):
            original_append(*args)

    monkeypatch.setattr(Database, "append", append_twice_on_first_attempt)
    database.replace_all({PARENT: df})
    assert (len(attempts), rows_of(database.read(PARENT))) == (2, [(1, "a")])
    with pytest.raises(Py4JJavaError, match="duplicate key"):
        database.replace_all({PARENT: df.union(df).coalesce(1)})
    assert len(attempts) == 3


def test_deletes_rows_in_key_range_batches(spark, database, statements):
    database.replace_all(
        {PARENT: create_df(spark, PARENT.schema, [(n,) for n in range(100)])}
    )
    statements.clear()
    database.empty(PARENT, rows_at_once=25)
    assert re.findall(r"id < (\d+)", " ".join(statements)) == ["0", "24", "49", "74"]
    assert database.read(PARENT).isEmpty()


def test_preserves_existing_table_definition(spark, database):
    database.execute("CREATE TABLE parent (id BIGINT CHECK (id > 0), note CLOB)")
    with pytest.raises(Py4JJavaError, match="check constraint"):
        database.replace_all({PARENT: create_df(spark, PARENT.schema, [(0, "a")])})


def test_reads_connection_settings_from_session_config(spark):
    session = spark.newSession()
    # The URL and user are placeholders; no connection is opened.
    settings = {
        "url": "jdbc:postgresql://db.invalid/x",
        "user": "clerk",
        "connections": "3",
    }
    settings["types"] = '{"bigint": "INT8"}'
    for name, value in settings.items():
        session.conf.set(SETTINGS_PREFIX + name, value)
    with open_database(session) as database:
        assert (database.url, database.properties) == (
            settings["url"],
            {"user": "clerk"},
        )
        assert database.connections == 3
        assert TableDefinition(PARENT).statements(database.dialect) == [
            "CREATE TABLE parent (\n    id INT8 NOT NULL,\n    note TEXT,\n    PRIMARY KEY (id)\n)"
        ]
