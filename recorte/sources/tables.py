"""Access to the source tables of a run.

Sources are Parquet tables named after the upstream tables, one folder (or
file) per table under a common location. Reads are lazy and declarative:
column pruning and filter pushdown reach the Parquet scan through Catalyst.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession


@dataclass
class SourceTables:
    """Tables under `location`, each at `<location>/<name>.parquet`.

    `overrides` replaces a named table with a DataFrame the caller built
    (a view, a catalog table or a filtered copy). Each table is opened once
    per instance (schema and file listing are resolved once).
    """

    spark: SparkSession
    location: str
    overrides: dict[str, DataFrame] = field(default_factory=dict)
    _read: dict[str, DataFrame] = field(default_factory=dict, repr=False)

    def path(self, name: str) -> str:
        return f"{self.location.rstrip('/')}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        if name in self.overrides:
            return self.overrides[name]
        if name not in self._read:
            self._read[name] = self.spark.read.parquet(self.path(name))
        return self._read[name]

    def with_table(self, name: str, df: DataFrame) -> "SourceTables":
        return SourceTables(self.spark, self.location, {**self.overrides, name: df})
