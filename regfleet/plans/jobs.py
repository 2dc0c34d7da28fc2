"""Whole jobs that write tables: ingest, history logging, backfill, state upsert
and the write-request job.

Every write is either a dynamic partition overwrite (rerunning replaces a
partition with identical content) or an append of keys not stored yet, so a
rerun, or a restart after a stop part-way, leaves the same table. Rows that
are computed and then written elsewhere are first written to a staging
folder under the shared folder, which also cuts their lineage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regfleet.functions import codec
from regfleet.operators import history as H
from regfleet.operators import polls as P
from regfleet.operators import settings as S
from regfleet.operators import state as ST
from regfleet.operators.carrying import latest_readings
from regfleet.operators.hourly import hourly_statistics
from regfleet.operators.util import small_broadcast
from regfleet.sources.buckets import BucketTable
from regfleet.sources.catalog import Catalog

DAY = "date"

#: So many days are written side by side; with more, the rest is sorted.
OPEN_DAYS = 16


def _utc_date(ms_col: str):
    return F.to_date(F.timestamp_millis(F.col(ms_col)))


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def _write_partitions(df: DataFrame, path: str, mode: str = "overwrite", partition_col: str = DAY) -> None:
    """Write by partition, by default over only those present in ``df`` (idempotent on rerun).

    A task keeps the files of some partitions open side by side, so the rows
    need not be sorted by partition first.
    """
    conf, setting = df.sparkSession.conf, "spark.sql.maxConcurrentOutputFileWriters"
    before = conf.get(setting)
    conf.set(setting, str(OPEN_DAYS))
    try:
        df.write.mode(mode).option("partitionOverwriteMode", "dynamic").partitionBy(partition_col).parquet(path)
    finally:
        conf.set(setting, before)


def ingest_readings(spark: SparkSession, polls: DataFrame, catalog: Catalog, target: str,
                    models: DataFrame | None = None) -> DataFrame:
    """Decode the whole poll log into ``<target>/readings`` (by UTC date of poll_ms) and write
    quarantined problems to ``<target>/quarantine``. ``models`` lists the models that
    have a catalog document (default: those with accepted registers). Returns the
    written readings."""
    rejects = P.poll_rejects(polls, catalog.models if models is None else models)
    rejects.write.mode("overwrite").parquet(os.path.join(target, "quarantine"))
    readings = P.readings_table(polls, catalog.registers).withColumn(DAY, _utc_date("poll_ms"))
    _write_partitions(readings, os.path.join(target, "readings"))
    return spark.read.parquet(os.path.join(target, "readings")).drop(DAY)


def write_hourly_statistics(spark: SparkSession, readings: DataFrame, max_hold_ms: int, target: str) -> DataFrame:
    """Write the hourly statistics of good readings to ``target``, by UTC date; a rerun gives the same table."""
    hours = hourly_statistics(readings, max_hold_ms)
    _write_partitions(hours.withColumn(DAY, _utc_date("hour_ms")), target)
    return spark.read.schema(hours.schema).parquet(target).drop(DAY)


def stored_keys(spark: SparkSession, locations: list, times: DataFrame) -> DataFrame | None:
    """(device_id, t) of the history rows across the given tables or paths, for the days of ``times`` (column ``t``).

    Only the date partitions of these days are read, and of tables only the times between the first and last.
    """
    found = times.where(F.col("t").isNotNull()).groupBy(_utc_date("t")).agg(F.min("t"), F.max("t")).collect()  # one row a day
    days, low, high = [r[0] for r in found], min((r[1] for r in found), default=None), max((r[2] for r in found), default=None)
    keys = None
    for loc in locations:
        if isinstance(loc, DataFrame):
            k = loc
        elif _exists(spark, loc):
            k = spark.read.schema(f"device_id long, t long, {DAY} date").parquet(loc).where(F.col(DAY).isin(days))
        else:
            continue
        k = k.where(F.col("t").between(low, high)).select("device_id", "t")
        keys = k if keys is None else keys.unionByName(k)
    return keys


def read_history(spark: SparkSession, target: str) -> DataFrame:
    """A stored history table with all columns that any of its files has."""
    return spark.read.option("mergeSchema", "true").parquet(target)


def column_types(spark: SparkSession, catalog: Catalog, dbtable: str, target: str) -> dict[str, str]:
    """Type of each value column to store: as the table has it, else whole numbers for
    registers of scale 1, texts for clocks and timers, and doubles for the rest."""
    held = dict(read_history(spark, target).dtypes) if _exists(spark, target) else {}
    regs = ST.table_registers(catalog.registers, dbtable).groupBy("name").agg(
        F.max(F.col("scale") != 1).alias("scaled"), F.max(F.col("width") > 1).alias("wide"))
    kinds = {r["name"]: r for r in regs.collect()}  # one row per register name of the catalog

    def new_type(name, dtype):
        if dtype in codec.TEXT_LAYOUTS:
            return "string"
        if kinds[name]["scaled"]:
            return "double"
        return "bigint" if kinds[name]["wide"] else "int"

    return {name: held.get(name, new_type(name, dtype)) for name, dtype in H.history_columns(catalog, dbtable)}


def log_history(spark: SparkSession, polls: DataFrame, catalog: Catalog, dbtable: str,
                interval_ms: int | None, stored: list, target: str, staging: str) -> DataFrame:
    """Append a history table's new wide rows to ``target`` (created if missing).

    ``stored`` lists what is stored elsewhere (tables or paths); the target is
    always included, so a rerun appends nothing. New rows are first written
    to ``staging`` (with poll_ms), then appended without poll_ms, partitioned
    by the UTC date of t. Columns that the target has keep their types, the
    others are added to it. Returns the appended rows with poll_ms.
    """
    fresh = os.path.join(staging, "new")
    answered = polls.select(F.explode(F.array_distinct("blocks.read_ms")).alias("t"))  # a row's t is the time of an answer
    H.new_history_rows(H.wide_snapshots(polls, catalog, dbtable, interval_ms), stored_keys(spark, [*stored, target], answered)) \
        .write.mode("overwrite").parquet(fresh)
    staged = spark.read.parquet(fresh)
    types = column_types(spark, catalog, dbtable, target)
    _write_partitions(staged.select("t", "device_id", *[F.col(c).cast(kind).alias(c) for c, kind in types.items()])
                      .withColumn(DAY, _utc_date("t")), target, "append")
    return staged


def backfill_history_day(spark: SparkSession, polls: DataFrame, catalog: Catalog, dbtable: str,
                         interval_ms: int | None, stored: list, day: str, target: str) -> DataFrame:
    """Rebuild one UTC day of a history table and replace only that day's partition,
    also when the day has no rows left.

    Cursors come from the whole archive before the day, so the rows equal
    those of a full run. Returns the day's rows with poll_ms.
    """
    snaps = H.wide_snapshots(polls, catalog, dbtable, interval_ms).filter(_utc_date("t") == F.lit(day).cast("date"))
    partition, candidates = os.path.join(target, f"{DAY}={day}"), os.path.join(target, f"_candidates-{day}")
    snaps.write.mode("overwrite").parquet(candidates)
    snaps = spark.read.parquet(candidates)
    rows = H.new_history_rows(snaps, stored_keys(spark, stored, snaps))
    rows.write.mode("overwrite").parquet(partition)
    return spark.read.schema(rows.schema).parquet(partition)


# ---- device state upsert --------------------------------------------------

def _state_parts(polls: DataFrame, catalog: Catalog) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Mergeable state: per (device, register) the latest good reading and latest reading,
    each with its poll time, plus the device's model and last answer, each with its time."""
    regs = catalog.registers
    per_reg = P.decode(latest_readings(polls, regs, regs)).select(
        "device_id", "name",
        F.when(F.col("good_ms").isNotNull(), F.struct(
            F.col("good_ms").alias("poll_ms"), "raw_hex", "value_num", "value_text", "read_ms")).alias("good"),
        F.struct(F.col("last_ms").alias("poll_ms"), "error").alias("last"))
    model = ST.catalog_polls(polls, regs).groupBy("device_id").agg(
        F.max_by(F.struct("poll_ms", "model"), "poll_ms").alias("m")
    )
    upd = ST.last_update(polls)
    return per_reg, model, upd


def _assemble_state(per_reg: DataFrame, model: DataFrame, upd: DataFrame, catalog: Catalog) -> DataFrame:
    regs = catalog.registers.select("model", "name", "dtype")
    grid = model.select("device_id", F.col("m.model").alias("model"), F.col("m.poll_ms").alias("model_poll_ms")) \
        .join(small_broadcast(regs, "registers"), "model")
    s = grid.join(per_reg, ["device_id", "name"], "left").join(upd, "device_id", "left")
    has = F.col("good").isNotNull()
    return s.select(
        "device_id", "model", "name",
        F.when(has, F.col("good.raw_hex")).otherwise(F.lit("")).alias("raw_hex"),
        F.when(has, F.col("good.value_num")).otherwise(codec.never_read_num(F.col("dtype"))).alias("value_num"),
        F.when(has, F.col("good.value_text")).otherwise(codec.never_read_text(F.col("dtype"))).alias("value_text"),
        F.when(has, F.col("good.read_ms")).otherwise(F.lit(0).cast("long")).alias("read_ms"),
        F.coalesce(F.col("last.error"), F.lit(True)).alias("error"),
        "last_update_ms",
        F.col("good.poll_ms").alias("good_poll_ms"),
        F.col("last.poll_ms").alias("last_poll_ms"),
        "model_poll_ms",
    )


def update_state(polls: DataFrame, catalog: Catalog, table: BucketTable) -> None:
    """Merge polls into a stored state table, keyed by (device_id, name), which may be empty yet.

    Each part (latest good reading, latest reading, model, last answer) is
    kept if its poll time is newer than the stored one, so merging the same
    polls twice, or late polls, never replaces newer data. Only the buckets
    of the polls' devices are written.
    """
    per_reg, model, upd = _state_parts(polls, catalog)

    def merge(old: DataFrame | None) -> DataFrame:
        if old is None:
            return _assemble_state(per_reg, model, upd, catalog)
        old_reg = old.select(
            "device_id", "name",
            F.when(F.col("good_poll_ms").isNotNull(), F.struct(
                F.col("good_poll_ms").alias("poll_ms"), "raw_hex", "value_num", "value_text", "read_ms")).alias("good"),
            F.when(F.col("last_poll_ms").isNotNull(),
                   F.struct(F.col("last_poll_ms").alias("poll_ms"), "error")).alias("last"),
        )

        def newer(a, b):
            return F.when(a.isNull(), b).when(b.isNull(), a).when(b["poll_ms"] > a["poll_ms"], b).otherwise(a)

        regs = old_reg.alias("o").join(per_reg.alias("n"), ["device_id", "name"], "full").select(
            "device_id", "name",
            newer(F.col("o.good"), F.col("n.good")).alias("good"),
            newer(F.col("o.last"), F.col("n.last")).alias("last"),
        )
        old_model = old.groupBy("device_id").agg(
            F.max(F.struct(F.col("model_poll_ms").alias("poll_ms"), "model")).alias("m"),
            F.max("last_update_ms").alias("last_update_ms"),
        )
        m = old_model.alias("o").join(model.alias("n"), "device_id", "full").select(
            "device_id", newer(F.col("o.m"), F.col("n.m")).alias("m")
        )
        u = old_model.select("device_id", "last_update_ms").unionByName(upd).groupBy("device_id").agg(
            F.max("last_update_ms").alias("last_update_ms")
        )
        return _assemble_state(regs, m, u, catalog)

    table.update(polls, merge)


# ---- write requests -------------------------------------------------------

def process_write_requests(spark: SparkSession, requests: DataFrame, acks: DataFrame, polls: DataFrame,
                           catalog: Catalog, target: str) -> DataFrame:
    """From the request log to stored commands, rejects and one response per request."""
    models = ST.device_models(polls, catalog.registers)
    rejects = S.request_rejects(requests, models, catalog.registers)
    rejects.write.mode("overwrite").parquet(os.path.join(target, "rejects"))
    rejects = spark.read.parquet(os.path.join(target, "rejects"))
    accepted = requests.join(rejects.select("request_id"), "request_id", "left_anti")
    commands = S.explode_requests(accepted).join(models, "device_id", "left")
    encoded = S.encode_commands(commands, catalog.registers)
    encoded.write.mode("overwrite").parquet(os.path.join(target, "commands"))
    encoded = spark.read.parquet(os.path.join(target, "commands"))
    out = S.responses(rejects, S.request_outcomes(accepted, encoded, acks))
    out.write.mode("overwrite").parquet(os.path.join(target, "responses"))
    return spark.read.parquet(os.path.join(target, "responses"))
