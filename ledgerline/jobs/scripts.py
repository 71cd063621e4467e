"""Build report tables from user-supplied SQL scripts."""

import re
import uuid
from collections.abc import Sequence

from pyspark.sql import SparkSession

from ledgerline.errors import StageFailedError
from ledgerline.jobs.publish import ORDERS_CLEAN
from ledgerline.jobs.results import log
from ledgerline.plans.scratch import create_scratch_folder
from ledgerline.sources import files
from ledgerline.sources.warehouse import Warehouse

# Quoted text and comments, in which a semicolon does not end a statement.
_QUOTED = r"""'(?:[^'\\]|\\.)*+'|"(?:[^"\\]|\\.)*+"|`[^`]*+`"""
_COMMENT = r"--[^\n]*+|/\*.*?\*/"
_STATEMENT = re.compile(rf"(?:{_QUOTED}|{_COMMENT}|[^;])++", re.DOTALL)
_EMPTY_STATEMENT = re.compile(rf"(?:{_COMMENT}|\s)*+", re.DOTALL)


def run_scripts(
    folder: str, warehouse: Warehouse, inputs: Sequence[str] = (ORDERS_CLEAN,)
) -> dict[str, int]:
    """Run the folder's `.sql` files in name order and return the row count of each output table.

    Scripts are Spark SQL and run in an isolated session and database. They can query the `inputs`
    as temporary views, as well as tables created by earlier scripts. A script's tables overwrite
    those in the warehouse only after all its statements succeed. An unreadable file fails the job
    before any write; a failing statement aborts it and leaves that script's report unchanged.
    """
    file_names = files.names_in(
        warehouse.spark, files.require_path(warehouse.spark, folder)
    )
    scripts = {
        name: _read_statements(warehouse.spark, folder, name)
        for name in file_names
        if name.endswith(".sql")
    }
    session = _new_isolated_session(warehouse.spark)
    database = f"reports_{uuid.uuid4().hex}"
    location = create_scratch_folder(warehouse.spark, "reports")
    session.sql(f"CREATE DATABASE {database} LOCATION {{place}}", place=location)
    try:
        session.catalog.setCurrentDatabase(database)
        for table in inputs:
            Warehouse(session, warehouse.root).read(table).createTempView(table)
        files_by_table, row_counts = {}, {}
        for name, statements in scripts.items():
            try:
                for statement in statements:
                    # Commands run eagerly. Force queries to run too, as they may be data checks.
                    session.sql(statement).write.format("noop").mode("append").save()
                for table in _changed_tables(session, files_by_table):
                    if table in inputs:
                        raise ValueError(f"a report cannot replace its input {table}")
                    row_counts[table] = warehouse.replace(
                        table, session.table(table)
                    ).count()
            except Exception as cause:
                raise StageFailedError(name, cause) from cause
    finally:
        session.sql(f"DROP DATABASE {database} CASCADE")
    log.info("report scripts: %s", row_counts)
    return row_counts


def split_statements(script: str) -> list[str]:
    """Split a script into semicolon-delimited statements, dropping blank and comment-only ones."""
    return [
        part.strip()
        for part in _STATEMENT.findall(script)
        if not _EMPTY_STATEMENT.fullmatch(part)
    ]


def _read_statements(spark: SparkSession, folder: str, name: str) -> list[str]:
    try:
        text = files.read_text(spark, files.join_path(folder, name))
        return split_statements(text.removeprefix("\N{ZERO WIDTH NO-BREAK SPACE}"))
    except Exception as cause:
        raise StageFailedError(name, cause) from cause


def _new_isolated_session(spark: SparkSession) -> SparkSession:
    """Create a session with the same config but its own temporary views and current database."""
    session = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if spark.conf.isModifiable(key):
            session.conf.set(key, value)
    return session


def _changed_tables(
    session: SparkSession, files_by_table: dict[str, set[str]]
) -> list[str]:
    """Return the managed tables whose files differ from `files_by_table`, updating it in place."""
    changed = []
    for table in session.catalog.listTables():
        if table.tableType == "MANAGED":
            current_files = set(
                session.table(f"{table.database}.{table.name}").inputFiles()
            )
            if files_by_table.get(table.name) != current_files:
                changed.append(table.name)
            files_by_table[table.name] = current_files
    return changed
