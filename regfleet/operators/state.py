"""Device state: the latest value of every register, and the reports built on it (lookups, freshness, liveness, clock offsets).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regfleet.functions import codec
from regfleet.operators.carrying import latest_readings
from regfleet.operators.polls import decode, distinct_polls
from regfleet.operators.util import small_broadcast

STATE_COLUMNS = [
    "device_id", "model", "name", "raw_hex", "value_num", "value_text", "read_ms", "error",
    "last_update_ms",
]


def catalog_polls(polls: DataFrame, registers: DataFrame) -> DataFrame:
    """Polls whose model has a catalog."""
    models = small_broadcast(registers.select("model").distinct(), "models")
    return polls.join(models, "model", "left_semi")


def device_models(polls: DataFrame, registers: DataFrame) -> DataFrame:
    """Each device's model: that of its latest poll whose model has a catalog."""
    return catalog_polls(polls, registers).groupBy("device_id").agg(
        F.max_by("model", "poll_ms").alias("model")
    )


def last_update(polls: DataFrame) -> DataFrame:
    """Largest answer time (error answers included) over each device's polls."""
    return polls.groupBy("device_id").agg(
        F.max(F.array_max(F.col("blocks.read_ms"))).alias("last_update_ms")
    )


def current_state(polls: DataFrame, registers: DataFrame, wanted: DataFrame | None = None) -> DataFrame:
    """Current state of every accepted register of every device's model, or of those in ``wanted``
    (some of ``registers``): then only their words are looked up and decoded.

    Value, raw text and time come from the latest reading without error, decoded
    as the model did that it was read with; the error flag comes from the latest
    reading. A register never read without error shows raw '' and 0 (or '0'),
    time 0; never read at all, error is true.
    """
    wanted = registers if wanted is None else wanted
    latest = decode(latest_readings(polls, wanted, registers)).drop("dtype", "scale", "signed")
    regs = small_broadcast(
        wanted.select("model", "name", "dtype", "ordinal", "kind", "address", "width", "dbtable", "logged", "read_alone", "unit"),
        "registers",
    )
    has_good = F.col("good_ms").isNotNull()
    out = (device_models(polls, registers).join(regs, "model").join(latest, ["device_id", "name"], "left")
           .join(last_update(polls), "device_id", "left"))
    return out.select(
        "device_id", "model", "name", "raw",
        F.when(has_good, F.col("raw_hex")).otherwise(F.lit("")).alias("raw_hex"),
        F.when(has_good, F.col("value_num")).otherwise(codec.never_read_num(F.col("dtype"))).alias("value_num"),
        F.when(has_good, F.col("value_text")).otherwise(codec.never_read_text(F.col("dtype"))).alias("value_text"),
        F.when(has_good, F.col("read_ms")).otherwise(F.lit(0).cast("long")).alias("read_ms"),
        F.coalesce(F.col("error"), F.lit(True)).alias("error"),
        "last_update_ms",
        # catalog context used by the reports below
        "dtype", "ordinal", "kind", "address", "width", "dbtable", "logged", "read_alone", "unit",
    )


def state_as_of(polls: DataFrame, registers: DataFrame, as_of_ms: int,
                wanted: DataFrame | None = None) -> DataFrame:
    """current_state over only the polls at or before ``as_of_ms`` (pushed to the scan)."""
    return current_state(polls.filter(F.col("poll_ms") <= F.lit(as_of_ms)), registers, wanted)


def table_registers(registers: DataFrame, dbtable: str) -> DataFrame:
    """Registers logged into one history table."""
    return registers.filter(F.col("logged") & (F.col("dbtable") == dbtable))


def selected_registers(registers: DataFrame, selectors: list[str]) -> DataFrame:
    """The registers that any of the selectors can name."""
    asked = [s.lower() for s in selectors]
    if "all" in asked or "*" in asked:
        return registers
    return registers.filter(F.lower("dbtable").isin(asked) | F.lower("name").isin(asked))


def lookup_state(state: DataFrame, registers: DataFrame, selectors: list[str]) -> DataFrame:
    """Answer lookups by table name, else register name, ignoring case; 'all'/'*' list all.

    One row per selector, device and selected register; a selector that selects
    nothing gives one row flagged ``unknown``.
    """
    spark = state.sparkSession
    sel = spark.createDataFrame([(s,) for s in selectors], "selector string")
    tables = registers.filter("logged").select(F.lower("dbtable").alias("t")).distinct()
    names = registers.select(F.lower("name").alias("n")).distinct()
    sel = (
        sel.withColumn("_l", F.lower("selector"))
        .join(small_broadcast(tables.withColumnRenamed("t", "_l").withColumn("is_table", F.lit(True)), "tables"), "_l", "left")
        .join(small_broadcast(names.withColumnRenamed("n", "_l").withColumn("is_name", F.lit(True)), "names"), "_l", "left")
        .withColumn("mode", F.when(F.col("is_table"), F.lit("table"))
                    .when(F.col("is_name"), F.lit("name"))
                    .when(F.col("_l").isin("all", "*"), F.lit("all")))
    )
    cond = (
        ((F.col("mode") == "table") & F.col("logged") & (F.lower("dbtable") == F.col("_l")))
        | ((F.col("mode") == "name") & (F.lower("name") == F.col("_l")))
        | (F.col("mode") == "all")
    )
    st = state.select("device_id", "name", "kind", "value_num", "value_text", "read_ms", "error",
                      "dbtable", "logged")
    hits = st.join(F.broadcast(sel.filter(F.col("mode").isNotNull()).select("selector", "_l", "mode")), cond)
    found = hits.select(
        "selector", "device_id", "name", "kind", "value_num", "value_text", "read_ms", "error",
        F.lit(False).alias("unknown"),
    )
    missing = sel.join(hits.select("selector").distinct(), "selector", "left_anti").select(
        "selector",
        F.lit(-1).cast("long").alias("device_id"),
        F.lit("").alias("name"),
        F.lit(None).cast("string").alias("kind"),
        F.lit(None).cast("double").alias("value_num"),
        F.lit(None).cast("string").alias("value_text"),
        F.lit(None).cast("long").alias("read_ms"),
        F.lit(None).cast("boolean").alias("error"),
        F.lit(True).alias("unknown"),
    )
    return found.unionByName(missing)


def stale_registers(state: DataFrame, acks: DataFrame, as_of_ms: int,
                    stats_ttl_ms: int = 10_000, other_ttl_ms: int = 86_400_000) -> DataFrame:
    """Registers whose last good read is older than the table's TTL, or whose device
    was written to (any ack) after that read and at or before ``as_of_ms``."""
    ttl = F.when(F.col("dbtable") == "stats", F.lit(stats_ttl_ms)).otherwise(F.lit(other_ttl_ms))
    last_write = (
        acks.filter(F.col("ack_ms") <= F.lit(as_of_ms))
        .groupBy("device_id").agg(F.max("ack_ms").alias("last_ack_ms"))
    )
    s = state.join(last_write, "device_id", "left")
    reason = (
        F.when(F.col("read_ms") < F.lit(as_of_ms) - ttl, F.lit("stale"))
        .when(F.col("last_ack_ms") > F.col("read_ms"), F.lit("written"))
    )
    return s.select("device_id", "name", "kind", "address", "width", "read_alone", "read_ms",
                    reason.alias("reason")).filter(F.col("reason").isNotNull())


def device_liveness(polls: DataFrame, as_of_ms: int) -> DataFrame:
    """When each device last polled, last answered, last answered without error,
    and how many of its newest polls in a row had no good answer."""
    per_poll = distinct_polls(polls.filter(F.col("poll_ms") <= F.lit(as_of_ms)).select(
        "device_id", "poll_ms",
        F.array_max(F.col("blocks.read_ms")).alias("answer_ms"),
        F.array_max(F.transform(
            "blocks",
            lambda b: F.when(~F.coalesce(b["error"], F.lit(False)) & b["read_ms"].isNotNull(), b["read_ms"]),
        )).alias("good_ms"),
    ))
    agg = per_poll.groupBy("device_id").agg(
        F.max("poll_ms").alias("last_poll_ms"),
        F.max("answer_ms").alias("last_answer_ms"),
        F.max("good_ms").alias("last_good_ms"),
        F.count(F.lit(1)).alias("n_polls"),
        F.max(F.when(F.col("good_ms").isNotNull(), F.col("poll_ms"))).alias("_last_good_poll"),
    )
    silent = (
        per_poll.join(agg.select("device_id", "_last_good_poll"), "device_id")
        .filter(F.col("_last_good_poll").isNull() | (F.col("poll_ms") > F.col("_last_good_poll")))
        .groupBy("device_id").agg(F.count(F.lit(1)).alias("silent_polls"))
    )
    return agg.join(silent, "device_id", "left").select(
        "device_id", "last_poll_ms", "last_answer_ms", "last_good_ms", "n_polls",
        F.coalesce(F.col("silent_polls"), F.lit(0)).cast("long").alias("silent_polls"),
    )


def clock_offsets(state: DataFrame) -> DataFrame:
    """Device clock minus collector clock, in whole seconds, for clock registers."""
    c = state.filter((F.col("dtype") == "date_sm_hd_MY") & (F.col("read_ms") > 0))
    ts = F.try_to_timestamp(F.col("value_text"), F.lit("yyyy-MM-dd'T'HH:mm:ss"))
    offset = F.unix_seconds(ts) - F.floor(F.col("read_ms") / F.lit(1000))
    return c.select(
        "device_id", "name", F.col("value_text").alias("clock_text"), "read_ms",
        offset.cast("long").alias("offset_s"),
    )
