"""Stored rounds of an iterative job: one Parquet folder per round.

Each round is written to ``<path>/round=<r>`` as soon as it is computed and
read back before the next round starts, which both cuts the plan's lineage
and lets a stopped run continue at the round after its last complete one.
A round is complete when Spark's commit wrote its ``_SUCCESS`` marker.  A
round folder without the marker is a partly written round: it is reported as
an error, never silently replaced or skipped.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


class IncompleteRoundError(RuntimeError):
    """A stored round is missing or was only partly written."""


def store_once(spark: SparkSession, path: str, build: Callable[[], DataFrame]) -> DataFrame:
    """The table stored at ``path``; when there is none yet, what ``build`` returns, stored there.

    A table that was only partly written is an error, like a partly written round.
    """
    fs, p = _fs_path(spark, path)
    if not fs.exists(p):
        build().write.mode("errorifexists").parquet(path)
    elif not fs.exists(_fs_path(spark, f"{path}/_SUCCESS")[1]):
        raise IncompleteRoundError(f"{path} was only partly written; remove it before continuing the run")
    return spark.read.parquet(path)


def is_stored(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` holds results that were written to the end."""
    fs, p = _fs_path(spark, f"{path}/_SUCCESS")
    return bool(fs.exists(p))


def _fs_path(spark: SparkSession, path: str):
    """File system access through the cluster's Hadoop configuration."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


class RoundStore:
    """Rounds ``0, 1, ...`` of one iterative job, with the row ``schema`` of a round."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema

    def _exists(self, path: str) -> bool:
        fs, p = _fs_path(self.spark, path)
        return bool(fs.exists(p))

    def round_path(self, r: int) -> str:
        return f"{self.path}/round={r}"

    def scratch_path(self, r: int) -> str:
        """A new folder for the intermediate tables of computing round ``r``."""
        return f"{self.path}/_work/round={r}/{uuid.uuid4().hex}"

    def stored_rounds(self) -> dict[int, bool]:
        """Every round folder found, mapped to whether it is complete."""
        if not self._exists(self.path):
            return {}
        fs, p = _fs_path(self.spark, self.path)
        found = {}
        for status in fs.listStatus(p):
            name = status.getPath().getName()
            if status.isDirectory() and name.startswith("round="):
                r = int(name.split("=", 1)[1])
                found[r] = self._exists(f"{self.round_path(r)}/_SUCCESS")
        return found

    def last_complete_round(self) -> int | None:
        """The highest round such that it and every earlier round are complete."""
        found = self.stored_rounds()
        partial = sorted(r for r, ok in found.items() if not ok)
        if partial:
            raise IncompleteRoundError(
                f"round {partial[0]} under {self.path} was only partly written; "
                "remove it before continuing the run")
        last = None
        for r in range(len(found)):
            if not found.get(r):
                break
            last = r
        if found and last != max(found):
            raise IncompleteRoundError(f"rounds under {self.path} are not contiguous from 0")
        return last

    def write(self, df: DataFrame, r: int) -> DataFrame:
        """Store round ``r`` (never overwriting) and return it read back."""
        df.select(*[F.col(f.name).cast(f.dataType) for f in self.schema.fields]) \
            .write.mode("errorifexists").parquet(self.round_path(r))
        return self.read(r)

    def read(self, r: int) -> DataFrame:
        """Round ``r`` as stored; an error when it is missing or partly written."""
        path = self.round_path(r)
        if not self._exists(path):
            raise IncompleteRoundError(f"round {r} is missing under {self.path}")
        if not self._exists(f"{path}/_SUCCESS"):
            raise IncompleteRoundError(f"round {r} under {self.path} was only partly written")
        return self.spark.read.schema(self.schema).parquet(path)

    def history(self, last: int | None = None) -> DataFrame:
        """Every complete round up to ``last`` as one table with an int ``round`` column."""
        top = self.last_complete_round() if last is None else last
        if top is None:
            raise IncompleteRoundError(f"no complete round under {self.path}")
        paths = [self.round_path(r) for r in range(top + 1)]
        for r in range(top + 1):
            self.read(r)
        schema = T.StructType([T.StructField("round", T.IntegerType()), *self.schema.fields])
        return (self.spark.read.schema(schema).option("basePath", self.path).parquet(*paths)
                .select("round", *self.schema.fieldNames()))
