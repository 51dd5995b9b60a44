"""Helpers shared by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark import session
from tidemark.sources.tables import TableStore, read_table


def load(spark: SparkSession, tables: str | TableStore, name: str) -> DataFrame:
    """A stored table of a folder, or of a store as its jobs left it, after pinning the session settings."""
    session.prepare(spark)
    return tables.read(name) if isinstance(tables, TableStore) else read_table(spark, tables, name)


def built(spark: SparkSession, tables: str | TableStore, name: str) -> DataFrame | None:
    """A table that a job of this store has built; None in a folder, and before the job's first run."""
    session.prepare(spark)
    return tables.read(name) if isinstance(tables, TableStore) and tables.has(name) else None


def open_store(spark: SparkSession, tables: str | TableStore, store: TableStore | None, label: str) -> TableStore:
    """The given store, or a fresh one for this run layered over the folder ``tables``."""
    session.prepare(spark)
    if isinstance(tables, TableStore):
        return tables
    return store or TableStore(spark, session.run_folder(spark, label), seed=tables)
