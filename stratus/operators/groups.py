"""Group values for rows, safe where one group holds a large part of all rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A group's rows are dealt to this many sub-groups; one bit of a long marks each in use.
SALTS = 64


def salt_of(*by: Column) -> Column:
    """A sub-group number in [0, SALTS), the same for equal values on every retry."""
    return F.pmod(F.xxhash64(*by), F.lit(SALTS)).cast("int")


def salt_bits(salt: str) -> Column:
    """Aggregate: which sub-groups a group uses, one bit each."""
    return F.bit_or(F.expr(f"shiftleft(1L, {salt})"))


def each_salt(bits: str) -> Column:
    """Generator: the sub-group numbers set in `bits`."""
    return F.explode(F.expr(f"filter(sequence(0, {SALTS - 1}), s -> getbit({bits}, s) = 1)"))


def with_group_values(rows: DataFrame, keys: list[str], spread_by: str, having: Column | None = None, **values: Column) -> DataFrame:
    """Add each group's aggregated `values` to its rows without gathering a group in one task.

    The aggregation combines before its shuffle. The way back joins on the group's key and a
    sub-group taken from the column `spread_by`, so a hot group's rows are spread over up to
    `SALTS` tasks. Only groups that pass `having` keep their rows. Rows with a NULL key are
    left out. `rows` is evaluated twice: pass a table that is cheap to read again.
    """
    salted = rows.withColumn("_salt", salt_of(F.col(spread_by)))
    groups = salted.groupBy(*keys).agg(*[c.alias(n) for n, c in values.items()], salt_bits("_salt").alias("_salts"))
    if having is not None:
        groups = groups.where(having)
    lookup = groups.select(*keys, *values, each_salt("_salts").alias("_salt"))
    return salted.join(lookup, [*keys, "_salt"]).drop("_salt")
