"""Column-role helpers: which columns are numeric, what counts as missing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
FRACTIONAL = (T.FloatType, T.DoubleType)


def is_numeric_type(dtype: T.DataType) -> bool:
    return isinstance(dtype, INTEGRAL + FRACTIONAL) or isinstance(dtype, T.DecimalType)


def is_fractional_type(dtype: T.DataType) -> bool:
    return isinstance(dtype, FRACTIONAL)


def numeric_columns(df: DataFrame, exclude=()) -> list[str]:
    """Names of the numeric columns in table order, minus ``exclude``."""
    skip = set(exclude)
    return [f.name for f in df.schema.fields if is_numeric_type(f.dataType) and f.name not in skip]


def type_name(dtype: T.DataType) -> str:
    """Short SQL type name: string, bigint, double, int, ..."""
    return dtype.simpleString()


def missing(name: str, dtype: T.DataType) -> Column:
    """True where the cell is null, or NaN in a floating-point column."""
    c = F.col(name)
    if is_fractional_type(dtype):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def nan_to_null(name: str, dtype: T.DataType) -> Column:
    """The column with NaN turned into null (floating point only)."""
    c = F.col(name)
    if is_fractional_type(dtype):
        return F.when(~F.isnan(c), c)
    return c


def any_missing(df: DataFrame, cols=None) -> Column:
    """True where any of ``cols`` (default: all) is missing."""
    fields = {f.name: f.dataType for f in df.schema.fields}
    names = list(cols) if cols is not None else list(fields)
    if not names:
        return F.lit(False)
    cond = None
    for n in names:
        m = missing(n, fields[n])
        cond = m if cond is None else (cond | m)
    return cond


def qcol(name: str) -> Column:
    """Column reference that tolerates dots, spaces and hyphens in names."""
    return F.col(f"`{name}`") if any(ch in name for ch in ".` -") else F.col(name)
