"""Tables published together: readers see all tables of a release or none.

Each release writes fresh folders. Its entry in the manifest, a single small file written last,
makes all of its tables current at once. A run that stops before leaves the release before it
current, and earlier releases stay readable. Nothing is overwritten or deleted.
"""

from __future__ import annotations

import json
import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stratus.sources.files import scan_csv, write_snapshot
from stratus.sources.tables import path_exists

MANIFEST = "number long, release string, table_name string, folder string, row_count long, format string, columns string"
# Floating-point values this close count as equal: sums may differ by the order of their parts.
SAME = 1e-9


def manifest(spark: SparkSession, dest: str) -> DataFrame:
    """The tables of all releases under `dest`; later entries have greater numbers."""
    if not path_exists(spark, f"{dest}/manifest"):
        return spark.createDataFrame([], MANIFEST)
    return spark.read.schema(MANIFEST).json(f"{dest}/manifest")


def _read(spark: SparkSession, entry: Row) -> DataFrame:
    if entry.format == "csv":
        return scan_csv(spark, entry.folder, T.StructType.fromJson(json.loads(entry.columns)))
    return spark.read.parquet(entry.folder)


def _entries(spark: SparkSession, dest: str, release: str | None = None) -> dict[str, Row]:
    """The manifest's rows for the tables of a release, by default of the last one."""
    entries = manifest(spark, dest)
    if release is not None:
        entries = entries.where(F.col("release") == release)
    rows = entries.collect()
    last = max((r.number for r in rows), default=None)
    return {r.table_name: r for r in rows if r.number == last}


def read_release(spark: SparkSession, dest: str, release: str | None = None) -> dict[str, DataFrame]:
    """The tables of a release by name, by default of the one published last; none if there is none."""
    return {name: _read(spark, entry) for name, entry in _entries(spark, dest, release).items()}


class Release:
    """Tables written one after another, of which readers see none before `commit`.

    A later table may be computed from an earlier one as written. One publisher at a time:
    entries are numbered in order.
    """

    def __init__(self, spark: SparkSession, dest: str, release: str):
        self.spark, self.dest, self.release = spark, dest, release
        self.folder = f"{dest}/tables/{release}-{uuid.uuid4().hex[:12]}"
        self.written: dict[str, Row] = {}

    def write(self, name: str, table: DataFrame, fmt: str = "parquet") -> DataFrame:
        """Write a table of the release, as 'parquet' or 'csv', and read it back."""
        rows = write_snapshot(table, f"{self.folder}/{name}", fmt)
        self.written[name] = Row(table_name=name, folder=f"{self.folder}/{name}", row_count=rows, format=fmt, columns=table.schema.json())
        return _read(self.spark, self.written[name])

    def commit(self) -> dict[str, int]:
        """Make the tables current, beside those of the release before that were not written anew.

        Returns the rows written to each.
        """
        number = (manifest(self.spark, self.dest).agg(F.max("number")).first()[0] or 0) + 1
        tables = _entries(self.spark, self.dest) | self.written
        rows = [(number, self.release, name, t.folder, t.row_count, t.format, t.columns) for name, t in tables.items()]
        self.spark.createDataFrame(rows, MANIFEST).coalesce(1).write.mode("append").json(f"{self.dest}/manifest")
        return {name: entry.row_count for name, entry in self.written.items()}


def publish(spark: SparkSession, dest: str, release: str, tables: dict[str, DataFrame], keys: dict[str, tuple[str, ...]] | None = None) -> bool:
    """Write `tables` as one release; did that change anything?

    With `keys`, a release of that name whose tables are all equal stays as it is.
    """
    new = Release(spark, dest, release)
    written = {name: new.write(name, table) for name, table in tables.items()}
    before = read_release(spark, dest, release) if keys else {}
    if before and set(tables) <= set(before):
        changes = [table_changes(before[name], written[name], keys[name]).first() for name in tables]
        if not any(sum(c) for c in changes):
            return False
    new.commit()
    return True


def replace_table(table: DataFrame, dest: str | None, name: str, fmt: str = "parquet") -> DataFrame:
    """Make `table` the current version of the table `name` kept under `dest`, and return that.

    Other tables kept there stay current. Without `dest`, nothing is written and `table` itself
    is returned. Versions before stay readable until their folders are cleared.
    """
    if dest is None:
        return table
    release = Release(table.sparkSession, dest, name)
    written = release.write(name, table, fmt)
    release.commit()
    return written


def land_reference_table(table: DataFrame, dest: str, name: str) -> int:
    """Copy a reference table to bronze as CSV, every row and column unchanged.

    The copy becomes the current version of the table `name` under `dest`; returns the rows written.
    """
    release = Release(table.sparkSession, dest, name)
    release.write(name, table, "csv")
    return release.commit()[name]


def _same_value(field: T.StructField, a: Column, b: Column) -> Column:
    a, b = a[field.name], b[field.name]
    if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
        return a.eqNullSafe(b) | F.coalesce(F.abs(a - b) < SAME, F.lit(False))
    return a.eqNullSafe(b)


def table_changes(old: DataFrame | None, new: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """One row: added_keys, removed_keys and changed_keys between two versions of a table.

    A key may have several rows; it has changed if any of them has. NULL counts as a value.
    """
    # Exact values come first, so that rows line up although floating-point values differ a little.
    fields = sorted(new.schema.fields, key=lambda f: isinstance(f.dataType, (T.DoubleType, T.FloatType)))
    rows = F.array_sort(F.collect_list(F.struct(*[f.name for f in fields]))).alias("rows")
    after = new.groupBy(*keys).agg(rows).alias("n")
    before = (new.where("false") if old is None else old).groupBy(*keys).agg(rows).alias("o")
    both = before.join(after, reduce(lambda a, b: a & b, [F.col(f"o.{k}").eqNullSafe(F.col(f"n.{k}")) for k in keys]), "full_outer")
    pairs = F.arrays_zip(F.col("o.rows").alias("a"), F.col("n.rows").alias("b"))
    alike = F.forall(pairs, lambda p: reduce(lambda x, y: x & y, [_same_value(f, p["a"], p["b"]) for f in fields]))
    same = (F.size("o.rows") == F.size("n.rows")) & alike
    return both.agg(
        F.count_if(F.col("o.rows").isNull()).alias("added_keys"),
        F.count_if(F.col("n.rows").isNull()).alias("removed_keys"),
        F.count_if(F.col("o.rows").isNotNull() & F.col("n.rows").isNotNull() & ~same).alias("changed_keys"),
    )
