"""Stored tables with atomic changes, using only Spark reads and writes.

Each table lives in ``<root>/<name>/``.  Every write, append and partial
replacement goes to a folder of its own; a row appended to the small
``_versions`` table then lists the folders that make up the table from there on.
A failed or interrupted job leaves no such row, so readers never see part of
its output, and no job overwrites a folder that it or another one reads.
Superseded folders stay for readers that still use them.

A table may be split by a key, given as columns or SQL expressions: its rows are
dealt into slices by a hash of that key.  ``read_slices`` reads and ``update``
rewrites only the slices that hold given keys.  There are as many slices as the
session has shuffle partitions when the table is first written.
One writer per store is assumed; it remembers the versions it has seen.
"""

from __future__ import annotations

import math
import re
import uuid
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

_SLICE, _PART = "slice_no", "slice_part"
# A slice's rows are dealt to up to this many tasks when they are brought together by key, or to more if a task would get too many rows.
_PARTS = 8
_TASK_ROWS = 500_000
_DEALT = [_SLICE, _PART]
_VERSIONS_DDL = "version int, columns string, split_by array<string>, slices int, paths array<string>"


class TableStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        # Current version per table, as this (single) writer last saw it.
        self._known: dict[str, Row] = {}

    def _path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _current(self, name: str) -> Row | None:
        if name not in self._known:
            try:
                versions = self.spark.read.schema(_VERSIONS_DDL).parquet(f"{self._path(name)}/_versions")
            except AnalysisException as error:
                if error.getCondition() != "PATH_NOT_FOUND":
                    raise
                return None
            row = versions.agg(F.max_by(F.struct(*versions.columns), "version").alias("v")).first().v
            if row is None:
                return None
            self._known[name] = row
        return self._known[name]

    def current_version(self, name: str) -> int | None:
        current = self._current(name)
        return None if current is None else current.version

    def folders(self, name: str) -> list[str]:
        """The folders that make up the table now."""
        current = self._current(name)
        return [] if current is None else [f"{self._path(name)}/{p}" for p in current.paths]

    def exists(self, name: str) -> bool:
        return self._current(name) is not None

    def _frame(self, name: str, columns: StructType, paths: Sequence[str]) -> DataFrame:
        if not paths:
            return self.spark.createDataFrame([], columns)
        return self.spark.read.schema(columns).parquet(*[f"{self._path(name)}/{p}" for p in paths])

    def read(self, name: str, schema: StructType | str | None = None) -> DataFrame:
        """The current version, or an empty frame of ``schema`` when none exists."""
        current = self._current(name)
        if current is None:
            if schema is None:
                raise FileNotFoundError(f"no stored table {name!r} under {self.root}")
            return self.spark.createDataFrame([], schema)
        return self._frame(name, StructType.fromDDL(current.columns), current.paths)

    def read_version(self, name: str, version: int) -> DataFrame:
        """The table as it was at an earlier version."""
        row = self.spark.read.schema(_VERSIONS_DDL).parquet(f"{self._path(name)}/_versions").where(F.col("version") == version).first()
        return self._frame(name, StructType.fromDDL(row.columns), row.paths)

    def _save(self, name: str, df: DataFrame, split_by: Sequence[str], slices: int, partition_by: Sequence[str] = ()) -> list[str]:
        """Write ``df`` to a new folder; returns the paths to list, one per slice of a split table."""
        folder = uuid.uuid4().hex
        place = f"{self._path(name)}/{folder}"
        if not split_by:
            df.write.option("compression", "zstd").partitionBy(*partition_by).parquet(place)
            return [folder]
        # Adaptive execution cuts large slices into several tasks and files.
        return self._save_dealt(name, df.withColumn(_SLICE, _slice_of(split_by, slices)).hint("rebalance", _SLICE), folder)

    def _save_dealt(self, name: str, dealt: DataFrame, folder: str) -> list[str]:
        """Write rows that have their slice number; returns the paths of the slices."""
        place = f"{self._path(name)}/{folder}"
        dealt.write.option("compression", "zstd").partitionBy(_SLICE).parquet(place)
        files = self.spark.read.schema(dealt.drop(_SLICE).schema).parquet(place).inputFiles()
        found = {int(m.group(1)) for f in files if (m := re.search(rf"/{_SLICE}=(-?\d+)/", f))}
        return [f"{folder}/{_SLICE}={number}" for number in sorted(found)]

    def _commit(self, name: str, columns: str, split_by: Sequence[str], slices: int, paths: list[str]) -> int:
        version = (self.current_version(name) or 0) + 1
        row = (version, columns, list(split_by), slices, paths)
        self.spark.createDataFrame([row], _VERSIONS_DDL).coalesce(1).write.mode("append").parquet(f"{self._path(name)}/_versions")
        self._known.pop(name, None)
        return version

    def write(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = (), split_by: Sequence[str] = ()
    ) -> int:
        """Write ``df`` as the whole table; returns the version.

        ``partition_by`` lays the files out in folders by value; ``split_by``
        names the key that ``update`` can replace rows by.  A table keeps the
        split of its first write.
        """
        current = self._current(name)
        if current is not None and not split_by:
            split_by, slices = current.split_by, current.slices
        else:
            slices = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        return self._commit(name, _ddl(df), split_by, slices, self._save(name, df, split_by, slices, partition_by))

    def create(self, name: str, schema: StructType | str, split_by: Sequence[str]) -> None:
        """Make an empty table split by a key, unless the table exists."""
        if not self.exists(name):
            self.write(name, self.spark.createDataFrame([], schema), split_by=split_by)

    def append(self, name: str, df: DataFrame) -> None:
        """Add rows to the table (creating it if needed); they become visible all at once."""
        current = self._current(name)
        if current is None:
            self.write(name, df)
            return
        rows = df.select(*StructType.fromDDL(current.columns).fieldNames())
        added = self._save(name, rows, current.split_by, current.slices)
        self._commit(name, current.columns, current.split_by, current.slices, [*current.paths, *added])

    def append_sorted_out(self, name: str, offered: DataFrame, within: str, judge: Callable[[DataFrame, list[str]], DataFrame], belongs: str) -> DataFrame:
        """Add those of the ``offered`` rows that belong to a split table, and return the others that ``judge`` keeps.

        ``judge`` gets the rows, brought together by slice and by the column ``within``, and the
        names of the columns that say so, which belong in front of its own grouping keys.  Its
        boolean column ``belongs`` decides.  Rows are shuffled once, for the judgement and the slices alike.
        """
        current = self._current(name)
        columns = StructType.fromDDL(current.columns)
        tasks = math.ceil(offered.count() / _TASK_ROWS)
        parts = max(_PARTS, math.ceil(2 * tasks / current.slices))
        # Another hash than that of the slices, which may follow from the same column.
        part = F.pmod(F.hash(within), F.lit(parts)).cast("int")
        dealt = offered.withColumns({_SLICE: _slice_of(current.split_by, current.slices), _PART: part})
        # A set number of tasks only where the usual one would make them sort more than fits their memory.
        many = tasks > int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        dealt = dealt.repartition(tasks, *_DEALT) if many else dealt.repartition(*_DEALT)
        number = F.when(F.col(belongs), F.col(_SLICE)).otherwise(-1).alias(_SLICE)
        saved = self._save_dealt(name, judge(dealt, _DEALT).select(*columns.fieldNames(), number), uuid.uuid4().hex)
        added = [path for path in saved if _number(path) >= 0]
        self._commit(name, current.columns, current.split_by, current.slices, [*current.paths, *added])
        return self._frame(name, columns, [path for path in saved if _number(path) < 0])

    def replace(self, name: str, build: Callable[[DataFrame], DataFrame]) -> int:
        """Make ``build(current table)`` the next version."""
        return self.write(name, build(self.read(name)))

    def _touched(self, current: Row, keys: DataFrame) -> set[int]:
        """Numbers of the slices that may hold ``keys``."""
        return {r[0] for r in keys.select(_slice_of(current.split_by, current.slices)).distinct().collect()}

    def read_slices(self, name: str, keys: DataFrame) -> DataFrame:
        """Of a table split by a key, the slices that may hold ``keys``: every row with such a key, among others."""
        current = self._current(name)
        touched = self._touched(current, keys) if current.paths else set()
        return self._frame(name, StructType.fromDDL(current.columns), [p for p in current.paths if _number(p) in touched])

    def update(self, name: str, keys: DataFrame, build: Callable[[DataFrame], DataFrame], in_place: bool = False) -> None:
        """Replace only the slices that hold ``keys``; the files of all others stay as they are.

        ``build`` gets the rows of those slices and returns what they hold from
        now on.  It may add rows of the given keys only.  With ``in_place`` it only drops or changes
        rows where they are, without a shuffle, and so they are written without one.
        """
        current = self._current(name)
        if not current.split_by:
            raise ValueError(f"table {name!r} is not split by a key")
        touched = self._touched(current, keys)
        if not touched:
            return
        old = [p for p in current.paths if _number(p) in touched]
        columns = StructType.fromDDL(current.columns)
        rows = build(self._frame(name, columns, old)).select(*columns.fieldNames())
        if in_place:
            added = self._save_dealt(name, rows.withColumn(_SLICE, _slice_of(current.split_by, current.slices)), uuid.uuid4().hex)
        else:
            added = self._save(name, rows, current.split_by, current.slices)
        kept = [p for p in current.paths if p not in set(old)]
        self._commit(name, current.columns, current.split_by, current.slices, [*kept, *added])


def _slice_of(split_by: Sequence[str], slices: int) -> F.Column:
    key = [F.expr(part) if "(" in part else F.col(part) for part in split_by]
    return F.pmod(F.xxhash64(*key), F.lit(slices)).cast("int")


def _number(path: str) -> int:
    """The slice whose rows a listed folder holds."""
    return int(path.rsplit("=", 1)[1])


def _ddl(df: DataFrame) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields)
