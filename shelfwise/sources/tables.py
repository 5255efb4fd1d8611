"""The published-table lake: raw ("bronze"), cleaned ("silver") and KPI ("gold") layers.

Tables live under one root folder, by default the session's warehouse
directory, as ``<root>/<layer>/<name>/v=<version>``.  Publishing writes a
brand-new version folder; the newest complete one is the table.  Every
application that uses the same root therefore reads the same tables, whether
or not its session catalog outlives it.  Readers never see a half-written
table, a rerun after a failure simply publishes again, and nothing already
written is deleted (old versions are history, to be cleaned up by whatever
retention policy the site runs).  For SQL, the session catalog has each table
as ``<layer>.<name>`` once this session has published or scanned it, or all of
them after ``attach``.

A view is stored as its SQL alone, in the same kind of version folder, and so
always shows the tables it reads as they are published at the time.  A table
that grows by merging is stored in parts, and a new version holds only the
parts that changed.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession

RAW = "bronze"
CLEAN = "silver"
KPI = "gold"

_VIEW = "view"  # mark of versions that hold the SQL of a view
_PART = "part"  # folder names of the parts of a table
_WHOLE = "whole"  # mark of versions that replace all parts before them


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints and stream state.

    Taken from ``spark.checkpoint.dir`` (or the context's checkpoint dir).
    Only when neither is set does it fall back to ``_checkpoints`` under the
    warehouse directory, and it then registers that as the checkpoint dir so
    ``DataFrame.checkpoint()`` works."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_checkpoints"
        spark.sparkContext.setCheckpointDir(root)
    elif not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def subfolders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders inside a folder, wherever it is stored; none if it doesn't exist."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    if not files.exists(folder):
        return []
    return [entry.getPath().getName() for entry in files.listStatus(folder) if entry.isDirectory()]


class Lake:
    """Publishes and reads the layered tables under ``root``."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (root or spark.conf.get("spark.sql.warehouse.dir")).rstrip("/")

    def table_path(self, layer: str, name: str) -> str:
        return f"{self.root}/{layer}/{name}"

    def _versions(self, layer: str, name: str) -> list[tuple[int, str, bool]]:
        """(number, folder, whether it is complete) of every version in storage, oldest first.

        Folders without a number are older than those with one, in the order of their names."""
        found = []
        for folder in subfolders(self.spark, self.table_path(layer, name)):
            if folder.startswith("v="):
                number = re.match(r"v=(\d+)_", folder)
                path = f"{self.table_path(layer, name)}/{folder}"
                success = self.spark._jvm.org.apache.hadoop.fs.Path(path, "_SUCCESS")
                files = success.getFileSystem(self.spark._jsparkSession.sessionState().newHadoopConf())
                found.append((int(number[1]) if number else 0, path, files.exists(success)))
        return sorted(found)

    def _complete(self, layer: str, name: str) -> list[str]:
        return [path for _, path, done in self._versions(layer, name) if done]

    def _current(self, layer: str, name: str) -> str | None:
        return next(reversed(self._complete(layer, name)), None)

    def _new_version(self, layer: str, name: str, mark: str = "") -> str:
        number = max((n for n, _, _ in self._versions(layer, name)), default=0) + 1
        return f"{self.table_path(layer, name)}/v={number:08d}_{uuid.uuid4().hex[:8]}_{mark}"

    def exists(self, layer: str, name: str) -> bool:
        """Whether any application has published the table under this root."""
        return self._current(layer, name) is not None

    def made_from(self, layer: str, name: str, origin: str) -> DataFrame | None:
        """The newest version of a table if it was published with the mark ``origin``, else None.

        The rows are those of the version that was looked at, whatever is published afterwards."""
        table, mark = self.newest(layer, name)
        return table if mark == origin else None

    def newest(self, layer: str, name: str) -> tuple[DataFrame | None, str]:
        """The newest version of a table and the mark it was published with; (None, "") without one."""
        path = self._current(layer, name)
        return (self.spark.read.parquet(path), path.rsplit("_", 1)[1]) if path else (None, "")

    def publish(
        self,
        df: DataFrame,
        layer: str,
        name: str,
        *,
        partition_by: Sequence[str] = (),
        layout: Sequence[str] = (),
        origin: str = "",
    ) -> DataFrame:
        """Write ``df`` as a new version of ``<layer>.<name>`` and make it current.

        ``layout`` range-partitions and sorts the rows by those columns before
        writing, so each file covers a narrow key range and Parquet min/max
        statistics let filters on the leading keys skip files and row groups.
        ``origin`` marks what the version was made from, for ``made_from``.
        Returns the published table as a fresh DataFrame."""
        path = self._new_version(layer, name, origin)
        if layout:
            df = df.repartitionByRange(*layout).sortWithinPartitions(*layout)
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        self._register(layer, name, path)
        return self.spark.read.parquet(path)

    def publish_parts(self, df: DataFrame, layer: str, name: str, part: Column, whole: bool = False) -> DataFrame:
        """Replace the parts of a table that ``df`` has rows for; all others keep their files.

        ``part`` gives each row's part, such as its month.  With ``whole``, ``df`` replaces all parts.
        Returns the whole table."""
        # Rebalancing gives a small part one file and splits a large one over many tasks.
        rows = df.withColumn(_PART, part.cast("string")).hint("rebalance", _PART)
        rows.write.partitionBy(_PART).parquet(self._new_version(layer, name, _WHOLE if whole else ""))
        table = self.scan_parts(layer, name)
        return df.limit(0) if table is None else table

    def part_folders(self, layer: str, name: str) -> dict[str, str]:
        """The newest complete folder of each part of a table."""
        versions = self._complete(layer, name)
        first = max((n for n, path in enumerate(versions) if path.endswith(f"_{_WHOLE}")), default=0)
        return {
            folder.removeprefix(f"{_PART}="): f"{path}/{folder}"
            for path in versions[first:]
            for folder in subfolders(self.spark, path)
            if folder.startswith(f"{_PART}=")
        }

    def scan_parts(self, layer: str, name: str, parts: Sequence[str] | None = None) -> DataFrame | None:
        """The rows of a table stored in parts, or of some of its parts; None if there are none."""
        folders = self.part_folders(layer, name)
        chosen = [path for part, path in folders.items() if parts is None or part in parts]
        return self.spark.read.parquet(*chosen) if chosen else None

    def define_view(self, layer: str, name: str, sql: str) -> None:
        """Store a view: a query over tables named ``<layer>.<name>``, but none of its rows.

        Nothing is written if the view is defined by the same SQL already."""
        path = self._current(layer, name)
        if path is None or not path.endswith(f"_{_VIEW}") or self._view_sql(path) != sql:
            path = self._new_version(layer, name, _VIEW)
            self.spark.createDataFrame([(sql,)], "definition string").coalesce(1).write.parquet(path)

    def _view_sql(self, path: str) -> str:
        return self.spark.read.parquet(path).first()["definition"]

    def _forget(self, layer: str, name: str) -> None:
        """Drop a name from the session catalog; tables are external, so their files stay."""
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{layer}`")
        if self.spark.catalog.tableExists(f"{layer}.{name}"):
            kind = "VIEW" if self.spark.catalog.getTable(f"{layer}.{name}").tableType == "VIEW" else "TABLE"
            self.spark.sql(f"DROP {kind} `{layer}`.`{name}`")

    def _register(self, layer: str, name: str, path: str) -> None:
        spark = self.spark
        self._forget(layer, name)
        spark.catalog.createTable(f"{layer}.{name}", path=path, source="parquet")
        if spark.sql(f"DESCRIBE `{layer}`.`{name}`").where("col_name = '# Partition Information'").count():
            spark.catalog.recoverPartitions(f"{layer}.{name}")

    def _register_view(self, layer: str, name: str, sql: str) -> None:
        for source, table in dict.fromkeys(re.findall(r"\b(\w+)\.(\w+)\b", sql)):
            if source in (RAW, CLEAN, KPI) and self.exists(source, table):
                self.scan(source, table)
        self._forget(layer, name)
        self.spark.sql(f"CREATE VIEW `{layer}`.`{name}` AS {sql}")

    def scan(self, layer: str, name: str) -> DataFrame:
        """The newest complete version of a published table or view, whichever application wrote it."""
        path = self._current(layer, name)
        if path is None:
            raise ValueError(f"{layer}.{name} has not been published under {self.root}")
        if path.endswith(f"_{_VIEW}"):
            self._register_view(layer, name, self._view_sql(path))
            return self.spark.table(f"{layer}.{name}")
        self._register(layer, name, path)
        return self.spark.read.parquet(path)

    def attach(self) -> None:
        """Make every published table and view readable by name in this session's SQL.

        Tables stored in parts are left to ``scan_parts``."""
        for layer in (RAW, CLEAN, KPI):
            for name in subfolders(self.spark, f"{self.root}/{layer}"):
                if self.exists(layer, name) and not self.part_folders(layer, name):
                    self.scan(layer, name)
