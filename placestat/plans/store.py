"""Versioned table snapshots published by a small manifest.

Plain Parquet has no row-level MERGE, UPDATE or DELETE, so every change
writes the changed tables into a new version folder and then writes a
manifest naming the files of every table.  Readers take the newest
manifest; a version whose manifest was never written does not exist, so
a failed or stopped job leaves the previous state readable and readers
never see a mix of versions.  One writer per store is assumed.

Layout under `root`:
    data/<version>-<attempt>/<table>/    Parquet files of the tables changed there
    manifests/<version>-<attempt>/       one JSON record per table: table -> path

Every attempt writes to folders of its own, so what a stopped job left
behind is never in the way of the next one.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placestat.config import DEFAULT_RULES, Rules
from placestat.schemas import SCHEMAS
from placestat.sources.tables import Tables, read_table


def storage_root(spark: SparkSession) -> str:
    """The shared folder jobs write to: the session's checkpoint folder."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    return root.rstrip("/")


def new_run_root(spark: SparkSession, label: str) -> str:
    """A fresh folder for one run of a job under the shared storage root."""
    return f"{storage_root(spark)}/placestat/{label}-{uuid.uuid4().hex[:12]}"


class SnapshotStore:
    """Tables of one deployment: a read-only base folder plus published versions."""

    def __init__(self, spark: SparkSession, root: str, base: str | None = None,
                 rules: Rules = DEFAULT_RULES):
        self.spark = spark
        self.root = root.rstrip("/")
        self.base = base
        self.rules = rules
        self._manifest: tuple[int, dict[str, str]] | None = None

    # Reading ----------------------------------------------------------------
    def manifest(self) -> tuple[int, dict[str, str]]:
        """(version, table -> path) of the newest published version.

        Cached per store object; a publish through this object refreshes it.
        """
        if self._manifest is None:
            self._manifest = self._read_manifest()
        return self._manifest

    def _read_manifest(self) -> tuple[int, dict[str, str]]:
        try:
            m = self.spark.read.schema("version int, table string, path string").json(
                f"{self.root}/manifests/*")
            rows = m.filter(F.col("version") == m.agg(F.max("version")).scalar()).collect()
        except AnalysisException:
            return 0, {}
        if not rows:
            return 0, {}
        return rows[0]["version"], {r["table"]: r["path"] for r in rows}

    def read(self, name: str) -> DataFrame:
        _, paths = self.manifest()
        if name in paths:
            return self._read_path(name, paths[name])
        if self.base is not None and name in SCHEMAS:
            return read_table(self.spark, self.base, name)
        raise KeyError(f"no table {name} in {self.root}")

    def has(self, name: str) -> bool:
        _, paths = self.manifest()
        return name in paths

    def _read_path(self, name: str, path: str) -> DataFrame:
        """The table at `path`: one folder, or several below each other if rows were appended."""
        if name in SCHEMAS:
            from placestat.schemas import schema_of
            return self.spark.read.schema(schema_of(name)).parquet(*path.split("\n"))
        return self.spark.read.parquet(*path.split("\n"))

    def appended(self, written: dict[str, str]) -> dict[str, str]:
        """Paths of tables that keep their published rows and gain those just written."""
        _, paths = self.manifest()
        return {name: f"{paths[name]}\n{path}" if name in paths else path for name, path in written.items()}

    def tables(self, names=None) -> Tables:
        _, paths = self.manifest()
        wanted = list(names) if names is not None else [n for n in SCHEMAS]
        frames = {}
        for n in wanted:
            if n in paths:
                frames[n] = self._read_path(n, paths[n])
            elif self.base is not None:
                frames[n] = read_table(self.spark, self.base, n)
        return Tables(self.spark, frames, self.rules)

    # Writing ------------------------------------------------------------------
    def stage(self, version: int, frames: dict[str, DataFrame]) -> dict[str, str]:
        """Write tables of a version that is not published yet."""
        out, attempt = {}, uuid.uuid4().hex[:8]
        for name, df in frames.items():
            path = f"{self.root}/data/v{version:06d}-{attempt}/{name}"
            df.write.mode("errorifexists").parquet(path)
            out[name] = path
        return out

    def publish(self, version: int, written: dict[str, str]) -> int:
        """Make a version visible: carry over unchanged tables, write its manifest."""
        _, paths = self.manifest()
        merged = {**paths, **written}
        rows = [(version, name, path) for name, path in sorted(merged.items())]
        df = self.spark.createDataFrame(rows, "version int, table string, path string")
        df.coalesce(1).write.mode("errorifexists").json(
            f"{self.root}/manifests/v{version:06d}-{uuid.uuid4().hex[:8]}")
        self._manifest = (version, merged)
        return version

    def commit(self, frames: dict[str, DataFrame]) -> int:
        """Write and publish a new version holding `frames`."""
        version = self.manifest()[0] + 1
        return self.publish(version, self.stage(version, frames))

    def next_version(self) -> int:
        return self.manifest()[0] + 1
