"""Loading the inputs of the jobs from a folder of tables."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regfleet.session import ensure_utc
from regfleet.sources import catalog as catalog_mod
from regfleet.sources.tables import read_table


# Parsed catalogs per (application, folder), each with a digest of its documents:
# one parse serves every job of a session until a document changes.
_CATALOGS: dict = {}


@dataclass
class Inputs:
    """Lazy access to the tables of one data folder and the parsed catalog."""

    spark: SparkSession
    folder: str

    def __post_init__(self):
        ensure_utc(self.spark)

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)

    @cached_property
    def catalog(self) -> catalog_mod.Catalog:
        key = (self.spark.sparkContext.applicationId, self.folder)
        docs = self.table("catalog_docs")
        digest = docs.agg(F.count(F.lit(1)), F.sum(F.xxhash64("model", "doc").cast("decimal(38,0)"))).first()
        if key not in _CATALOGS or _CATALOGS[key][0] != digest:
            _CATALOGS[key] = digest, catalog_mod.load_catalog(docs)
        return _CATALOGS[key][1]

    @property
    def polls(self) -> DataFrame:
        return self.table("polls")

    @property
    def registers(self) -> DataFrame:
        return self.catalog.registers
