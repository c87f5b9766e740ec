"""Where jobs write, and versioned tables that never change under a reader.

Every write gets a folder of its own, ``<table>/_v<n>-<random>``, and counts
once Spark has put its ``_SUCCESS`` marker there.  A table is its newest
complete version and what was appended after it.  A version may also hold only
the rows that changed since an earlier one, which its name then ends with.  So two jobs can load the
same table at the same time, a crash leaves the previous version current, and
a result that was returned earlier still reads the files it was returned with.

``read_current`` reads a table, and ``open_tables`` names all tables of a
folder for SQL.  Spark skips folders whose names begin with ``_``: a table
that was created but never loaded opens as a plain, empty Parquet folder, and
a loaded one never shows several versions at once to a reader that opens its
folder directly.

The output root comes from the session: ``spark.bookwise.warehouse.dir`` when
set, else a folder under ``spark.sql.warehouse.dir``; both name shared storage
on a cluster.
"""

from __future__ import annotations

import hashlib
import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

WAREHOUSE_CONF = "spark.bookwise.warehouse.dir"
VERSION = "_v"
APPENDED = "-add"  # ends the name of a version that adds to the ones before it
CHANGES = "-on-"  # in the name of a version of changed rows, before the name of the version that they change
CHANGED_KEY = "bookwise.key"  # metadata of the column by which changed rows replace others
REWRITE_SHARE = 0.1  # once more rows than this have changed, a table is written anew


def _slug(path: str) -> str:
    return re.sub(r"[^A-Za-z0-9]+", "_", path).strip("_") or "default"


def warehouse_root(spark: SparkSession, source_dir: str | None = None) -> str:
    """Root folder for tables written from ``source_dir``.

    Tables built from different source folders never share a target, so a
    stable-key upsert never merges two unrelated datasets.
    """
    root = spark.conf.get(WAREHOUSE_CONF, None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/bookwise"
    root = root.rstrip("/")
    return f"{root}/{_slug(source_dir)}" if source_dir else root


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return hpath.getFileSystem(conf), hpath, jvm


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath, _ = _fs(spark, path)
    return bool(fs.exists(hpath))


def mark(spark: SparkSession, path: str) -> None:
    """Leave an empty file at ``path``."""
    fs, hpath, _ = _fs(spark, path)
    fs.create(hpath, True).close()


def _complete(spark: SparkSession, table_dir: str) -> list[str]:
    """Names of the complete versions of a table, oldest first."""
    fs, hpath, jvm = _fs(spark, table_dir)
    if not fs.exists(hpath):
        return []
    found = [s.getPath() for s in fs.listStatus(hpath) if s.isDirectory() and s.getPath().getName().startswith(VERSION)]
    return sorted(p.getName() for p in found if fs.exists(jvm.org.apache.hadoop.fs.Path(p, "_SUCCESS")))


def version_number(path: str) -> int:
    return int(path.rsplit("/", 1)[-1][len(VERSION):].split("-")[0])


def numbered_version(table_dir: str, number: int) -> str:
    """The path of a version whose number the caller chooses, such as a stream's batch."""
    return f"{table_dir.rstrip('/')}/{VERSION}{number:06d}"


def list_versions(spark: SparkSession, table_dir: str) -> list[int]:
    """Numbers of the complete versions of a table, oldest first."""
    return [version_number(name) for name in _complete(spark, table_dir)]


def new_version(spark: SparkSession, table_dir: str, mark: str = "") -> str:
    """A path for the next version of a table that no other writer uses."""
    versions = list_versions(spark, table_dir)
    return f"{numbered_version(table_dir, (versions[-1] if versions else 0) + 1)}-{uuid.uuid4().hex[:12]}{mark}"


def current_snapshot(spark: SparkSession, table_dir: str) -> str | None:
    """Path of the newest complete version."""
    names = _complete(spark, table_dir)
    return f"{table_dir.rstrip('/')}/{names[-1]}" if names else None


def _created_files(spark: SparkSession, table_dir: str) -> list:
    """Paths of the empty files of a table that was created but not loaded yet."""
    fs, hpath, _ = _fs(spark, table_dir)
    return [s.getPath() for s in fs.listStatus(hpath) if s.getPath().getName().startswith("part-")] if fs.exists(hpath) else []


def create_table(spark: SparkSession, schema: StructType, table_dir: str) -> None:
    """Create an empty table with its full schema, which the first load then fills."""
    spark.createDataFrame([], schema).coalesce(1).write.mode("append").parquet(table_dir)


def read_current(spark: SparkSession, table_dir: str) -> DataFrame | None:
    """The newest whole version of a table with all that was appended since; None if there is no such table."""
    names = _complete(spark, table_dir)
    if not names and _created_files(spark, table_dir):
        return spark.read.parquet(table_dir)
    whole = [k for k, name in enumerate(names) if not name.endswith(APPENDED)]
    paths = [f"{table_dir.rstrip('/')}/{name}" for name in names[whole[-1] if whole else 0:]]
    if not paths or CHANGES not in paths[0]:
        return spark.read.parquet(*paths) if paths else None
    changed = read_version(spark, paths[0])
    return changed.unionByName(spark.read.parquet(*paths[1:])) if paths[1:] else changed


def _changed_version(path: str) -> str | None:
    """The path of the version that the rows at ``path`` change, if they are only changes."""
    table_dir, name = path.rsplit("/", 1)
    return f"{table_dir}/{VERSION}{name.split(CHANGES)[1]}" if CHANGES in name else None


def _replace(rows: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    return rows.join(changes.select(key), key, "left_anti").select(*rows.columns).unionByName(changes)


def read_version(spark: SparkSession, path: str) -> DataFrame:
    """The whole table as of the version at ``path``, which may hold only changed rows."""
    rows, before = spark.read.parquet(path), _changed_version(path)
    if before is None:
        return rows
    key = next(f.name for f in rows.schema if CHANGED_KEY in f.metadata)
    return _replace(spark.read.parquet(before), rows.withMetadata(key, {}), key)


def write_changes(changes: DataFrame, table_dir: str, key: str) -> str:
    """Add rows to a table or replace those with the same ``key``; returns the path of the new version.

    Only the rows changed since the last whole version are written, until they
    make up more than REWRITE_SHARE of it; then the table is written whole.
    Without any change the current version stays.  ``key`` is unique and never
    null in both.
    """
    spark = changes.sparkSession
    current = current_snapshot(spark, table_dir)
    if current is None:
        return write_table(changes, table_dir)
    changes = materialize(changes)
    if changes.isEmpty():
        return current
    whole = _changed_version(current)
    if whole is not None:
        changes = _replace(spark.read.parquet(current), changes, key)
    whole = whole or current
    rows = spark.read.parquet(whole)
    if changes.count() > REWRITE_SHARE * rows.count():
        return write_table(_replace(rows, changes, key), table_dir)
    path = new_version(spark, table_dir, CHANGES + whole.rsplit("/", 1)[1][len(VERSION):])
    changes.withMetadata(key, {CHANGED_KEY: True}).write.parquet(path)
    return path


def write_snapshot(df: DataFrame, table_dir: str) -> str:
    """Write ``df`` as the next version of ``table_dir`` and return its path."""
    return write_table(df, table_dir)


def write_table(df: DataFrame, table_dir: str, mode: str = "overwrite") -> str:
    """Replace (``overwrite``) a table or add rows to it (``append``); returns the path of the rows written.

    ``read_current`` gives the whole table.
    """
    if mode not in ("overwrite", "append"):
        raise ValueError(f"unknown mode {mode!r}")
    path = new_version(df.sparkSession, table_dir, APPENDED if mode == "append" else "")
    df.write.parquet(path)
    for created in _created_files(df.sparkSession, table_dir):  # from now on the table is its versions
        fs, hpath, jvm = _fs(df.sparkSession, table_dir)
        fs.rename(created, jvm.org.apache.hadoop.fs.Path(hpath, "_" + created.getName()))
    return path


def open_tables(spark: SparkSession, root: str) -> list[str]:
    """Name the current version of each table right below ``root`` as a temporary view, for use in SQL."""
    fs, hpath, _ = _fs(spark, root)
    opened = []
    for name in sorted(s.getPath().getName() for s in fs.listStatus(hpath) if s.isDirectory()):
        table = read_current(spark, f"{root.rstrip('/')}/{name}")
        if table is not None:
            table.createOrReplaceTempView(name)
            opened.append(name)
    return opened


def files_fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """A digest of the name, size and time of all files of ``paths``: another one as soon as a file changes."""
    seen = []
    for path in paths:
        fs, hpath, _ = _fs(spark, path)
        files = fs.listFiles(hpath, True)
        while files.hasNext():
            file = files.next()
            seen.append(f"{file.getPath()} {file.getLen()} {file.getModificationTime()}")
    return hashlib.sha256("\n".join(sorted(seen)).encode()).hexdigest()[:32]


def materialize(df: DataFrame, source_dir: str | None = None) -> DataFrame:
    """Cut lineage with a reliable checkpoint in the session's checkpoint folder.

    Used for small intermediate results that several branches of a job read
    (a daily series feeding a backtest, a refit and a report), so the star
    schema under them is built once.  When the session names no checkpoint
    folder, one is set under the warehouse folder (shared storage on a
    cluster), never a machine-local temporary folder.
    """
    from bookwise.session import checkpoint_dir

    spark = df.sparkSession
    checkpoint_dir(spark, warehouse_root(spark, source_dir) + "/_checkpoints")
    return df.checkpoint(eager=True)
