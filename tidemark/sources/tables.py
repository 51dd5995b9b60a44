"""Stored tables: declared-schema scans and tables that jobs change.

``read_table`` scans ``<folder>/<name>.parquet`` under the table's declared
schema, so Catalyst prunes columns and pushes filters into the Parquet reader.

``TableStore`` keeps tables that jobs append to, replace or delete from. A
table is a set of Parquet folders; each change writes new folders first and
then one small file, the snapshot, that names all folders of the table from
then on. A job stopped before that file changes nothing, and readers of an
earlier snapshot keep their files. Tables with a time column are divided by
day, so a deletion writes only the days anew that it touches.

A store may be layered over a read-only ``seed`` folder: each table starts as
``<seed>/<name>.parquet``, which counts as one of its folders.

One job at a time may change a table.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.schemas import DIVIDED_BY_DAY, TABLES


def is_directory(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists and is a directory (on any Hadoop file system)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Scan one stored table under its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(f"{folder.rstrip('/')}/{name}.parquet")


def conform(df: DataFrame, name: str) -> DataFrame:
    """Select and cast ``df`` to the declared schema of table ``name``."""
    schema = TABLES[name]
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


class TableStore:
    """Parquet tables under one root folder that jobs can change (see module docstring)."""

    def __init__(self, spark: SparkSession, root: str, seed: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.seed = seed.rstrip("/") if seed else None

    def _path(self, path: str):
        jvm = self.spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        return hpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), hpath

    def _names(self, folder: str) -> list[str]:
        fs, path = self._path(folder)
        return sorted(s.getPath().getName() for s in fs.listStatus(path)) if fs.exists(path) else []

    def _snapshot(self, name: str) -> tuple[int, dict]:
        """The number and content of the latest snapshot: the table's folders, and the last batch of each stream."""
        numbers = [int(n[:-5]) for n in self._names(f"{self.root}/{name}/snapshots") if n.endswith(".json") and n[:-5].isdigit()]
        if numbers:
            fs, path = self._path(f"{self.root}/{name}/snapshots/{max(numbers):09d}.json")
            stream = fs.open(path)
            text = self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
            stream.close()
            return max(numbers), json.loads(text)
        given = f"{self.seed}/{name}.parquet"
        fs, path = self._path(given)
        return 0, {"folders": [given] if self.seed and fs.exists(path) else [], "batches": {}}

    def _commit(self, name: str, number: int, folders: list[str], batches: dict) -> None:
        fs, draft = self._path(f"{self.root}/{name}/snapshots/_{uuid.uuid4().hex}")
        _, final = self._path(f"{self.root}/{name}/snapshots/{number:09d}.json")
        out = fs.create(draft, False)
        out.write(bytearray(json.dumps({"folders": folders, "batches": batches}).encode()))
        out.close()
        if fs.exists(final) or not fs.rename(draft, final):
            raise RuntimeError(f"another job has changed table {name}")

    def _write(self, name: str, df: DataFrame) -> list[str]:
        """Write rows under the declared schema and return the new folders."""
        folder = f"{self.root}/{name}/{uuid.uuid4().hex[:12]}"
        rows = conform(df, name)
        if name not in DIVIDED_BY_DAY:
            rows.write.parquet(folder)
            return [folder]
        # Spark joins small days and splits large ones before they are written
        day = F.to_date(DIVIDED_BY_DAY[name]).alias("day")
        rows.select("*", day).hint("rebalance", "day").write.partitionBy("day").parquet(folder)
        return [f"{folder}/{n}" for n in self._names(folder) if n.startswith("day=")]

    def _scan(self, name: str, folders: list[str]) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], TABLES[name])
        return self.spark.read.schema(TABLES[name]).parquet(*folders)

    def has(self, name: str) -> bool:
        """True once a job has written the table."""
        return self._snapshot(name)[0] > 0

    def read(self, name: str) -> DataFrame:
        """The table as it is now; later changes don't show in the returned rows."""
        return self._scan(name, self._snapshot(name)[1]["folders"])

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Make ``df``, which may read the table itself, its whole content."""
        written = self._write(name, df)
        number, last = self._snapshot(name)
        self._commit(name, number + 1, written, last["batches"])
        return self._scan(name, written)

    def append(self, name: str, df: DataFrame, batch: tuple[str, int] | None = None) -> DataFrame:
        """Add rows and return them as stored.

        ``batch`` names a stream and the number of its micro-batch. Rows and
        number are recorded in one step, so a batch that is run again after a
        stop adds nothing, and gets the rows that it stored the first time.
        """
        _, last = self._snapshot(name)
        if batch and batch[0] in last["batches"]:
            number, folders = last["batches"][batch[0]]
            if number >= batch[1]:
                return self._scan(name, folders if number == batch[1] else [])
        written = self._write(name, df)
        number, last = self._snapshot(name)
        self._commit(name, number + 1, last["folders"] + written, last["batches"] | ({batch[0]: [batch[1], written]} if batch else {}))
        return self._scan(name, written)

    def delete(self, name: str, unwanted: Column) -> DataFrame:
        """Remove rows for which ``unwanted`` is true and return the rest.

        Only days that hold such rows are written anew. The files of all other
        days stay as they are.
        """
        number, last = self._snapshot(name)
        days = [f for f in last["folders"] if "/day=" in f]
        whole = [f for f in last["folders"] if "/day=" not in f]
        touched = whole if whole and not self._scan(name, whole).where(unwanted).isEmpty() else []
        if days:
            found = self._scan(name, days).where(unwanted).select(F.to_date(DIVIDED_BY_DAY[name]).alias("day")).distinct().collect()
            marks = {f"day={r.day or '__HIVE_DEFAULT_PARTITION__'}" for r in found}
            touched = touched + [f for f in days if f.rsplit("/", 1)[1] in marks]
        folders = [f for f in last["folders"] if f not in set(touched)]
        if touched:
            folders += self._write(name, self._scan(name, touched).where(~F.coalesce(unwanted, F.lit(False))))
        self._commit(name, number + 1, folders, last["batches"])
        return self._scan(name, folders)


def write_batch(df: DataFrame, folder: str) -> DataFrame:
    """Materialise one batch as Parquet in a new folder below ``folder`` and read it back.

    Used where a result must be computed exactly once (for example rows that
    several outputs branch from) and where it becomes another table's input.
    """
    path = f"{folder}/{uuid.uuid4().hex[:12]}"
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
