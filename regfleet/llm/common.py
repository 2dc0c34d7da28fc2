"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructField, StructType

from regfleet.operators.util import small_broadcast
from regfleet.session import fresh_path

#: The whitespace that separates words: space, tab, line feed, vertical tab, form feed, return.
WHITESPACE = " \t\n\x0b\x0c\r"

#: So many rows have their new column made at a time, which bounds the memory that a batch of long texts takes.
ROWS = 256


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a table in the shared folder and read it back.

    What follows reads the same rows however often tasks are repeated, and
    lost executors cost no recomputation of what came before.
    """
    spark = df.sparkSession
    path = fresh_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def packed(df: DataFrame) -> DataFrame:
    """The rows in one struct column ``row``, so that no working column can clash with theirs."""
    return df.select(F.struct(*[F.col(f"`{c}`") for c in df.columns]).alias("row"))


def unpacked(df: DataFrame, **added: Column) -> DataFrame:
    """The columns of ``row`` and the added ones, which replace columns of the same name."""
    names = {name.lower() for name in added}
    kept = [F.col(f"row.`{c}`").alias(c) for c in df.schema["row"].dataType.names if c.lower() not in names]
    return df.select(*kept, *[value.alias(name) for name, value in added.items()])


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body names it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def running_total(df: DataFrame, group: str, order: str, amount: str, pieces: Column) -> DataFrame:
    """Add ``before``: the sum of ``amount`` over the rows of ``group`` that come earlier.

    ``order`` is a 64-bit hash. Its remainder cuts each group into ``pieces``
    even parts, which are summed first; so no task sorts more than a part,
    however large the group is. The order is by remainder, then by hash.
    """
    cut = df.withColumn("part", F.pmod(F.col(order), pieces).cast("long"))
    earlier = Window.partitionBy(group).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    totals = cut.groupBy(group, "part").agg(F.sum(amount).alias("total"))
    offsets = staged(totals.select(F.col(group).alias("of"), F.col("part").alias("at"),
                                   F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("offset")), "offsets")
    inside = Window.partitionBy(group, "part").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    return (cut.join(small_broadcast(offsets), (F.col(group) == F.col("of")) & (F.col("part") == F.col("at")))
            .withColumn("before", F.col("offset") + F.coalesce(F.sum(amount).over(inside), F.lit(0)))
            .drop("of", "at", "offset", "part"))


def add_column(df: DataFrame, field: StructField, values: Callable[[pa.StructArray], list]) -> DataFrame:
    """Packed rows with one more column, made in Python from the column ``row`` batch by batch."""
    schema = StructType([*df.schema.fields, field])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = to_arrow_type(field.dataType)
        for whole in batches:
            for begin in range(0, len(whole), ROWS):
                batch = whole.slice(begin, ROWS)
                yield batch.append_column(field.name, pa.array(values(batch["row"]), kind))

    return df.mapInArrow(add, schema)


def texts(rows: pa.StructArray, column: str = "text") -> Iterator[str]:
    """The texts in a column of packed rows, one at a time; nulls are empty."""
    return (text.as_py() or "" for text in rows.field(column))


class TokenHashes(dict):
    """64-bit hashes of tokens, remembered for frequent ones; ``clear`` keeps the memory bounded."""

    def __init__(self, seed: int = 0, most: int = 500_000) -> None:
        super().__init__()
        self.seed, self.most = seed, most

    def __missing__(self, token: str | bytes) -> int:
        if len(self) >= self.most:
            self.clear()
        value = self[token] = xxhash.xxh64_intdigest(token, self.seed)
        return value

    def of(self, tokens: list) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, tokens), np.uint64, len(tokens))


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")
