"""Scan the stored tables with their fixed schemas.

A folder holds one Parquet dataset per table (`<folder>/<table>.parquet`).
Reads are lazy and schema-pinned, so Catalyst prunes columns and pushes
filters into each scan; nothing is read until a report runs.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from placestat.config import DEFAULT_RULES, Rules
from placestat.schemas import SCHEMAS, schema_of


def read_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """One stored table, read with its declared schema."""
    return spark.read.schema(schema_of(name)).parquet(f"{path.rstrip('/')}/{name}.parquet")


@dataclass(frozen=True)
class Tables:
    """The bundle of stored tables a report or a merge works on."""

    spark: SparkSession
    frames: dict[str, DataFrame]
    rules: Rules = field(default=DEFAULT_RULES)

    def __getitem__(self, name: str) -> DataFrame:
        return self.frames[name]

    def __contains__(self, name: str) -> bool:
        return name in self.frames

    @property
    def students(self) -> DataFrame:
        return self.frames["students"]

    @property
    def placements(self) -> DataFrame:
        return self.frames["placements"]

    @property
    def fmml(self) -> DataFrame:
        return self.frames["fmml_participation"]

    @property
    def khub(self) -> DataFrame:
        return self.frames["khub_participation"]

    @property
    def intake(self) -> DataFrame:
        return self.frames["yearly_intake"]

    def with_tables(self, **frames: DataFrame) -> "Tables":
        """A copy with some tables replaced (the result of a merge or delete)."""
        return replace(self, frames={**self.frames, **frames})


def load_tables(spark: SparkSession, path: str, names=None, rules: Rules = DEFAULT_RULES) -> Tables:
    """Lazily scan the stored tables under `path`; by default all known ones that Spark finds there."""
    wanted = list(names) if names is not None else list(SCHEMAS)
    frames = {}
    for name in wanted:
        try:
            frames[name] = read_table(spark, path, name)
        except AnalysisException as e:
            if names is not None or e.getCondition() != "PATH_NOT_FOUND":
                raise
    return Tables(spark, frames, rules)
