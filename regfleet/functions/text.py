"""Rendering values as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def plain_number(c: Column) -> Column:
    """A double in plain decimal notation, without trailing fractional zeros or point.

    14.2 -> '14.2', 16.0 -> '16', 0.05 -> '0.05'. The double is first turned
    into its shortest exact decimal, so no binary noise shows.
    """
    as_dec = c.try_cast(T.DecimalType(38, 12))
    text = F.regexp_replace(F.regexp_replace(as_dec.cast("string"), r"0+$", ""), r"\.$", "")
    return F.when(as_dec.isNotNull(), text).otherwise(c.cast("string"))


def value_text(c: Column, dtype: T.DataType) -> Column:
    """Any history value as text: integers in decimal, doubles plain, strings unchanged."""
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return plain_number(c)
    if isinstance(dtype, T.DecimalType):
        return plain_number(c.cast("double"))
    return c.cast("string")
