"""Every job as a function of (spark, folder): read the folder's tables, run, return the result.

These are the entry points a scheduler calls. Parameters that a deployment
would set (as-of times, intervals, topic prefix) are keyword arguments with
the defaults the jobs are normally run with. Jobs that write tables write to
a fresh location under the shared folder (``spark.checkpoint.dir``) and
return what they wrote.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regfleet.operators import battery
from regfleet.operators import carrying as K
from regfleet.operators import energy as E
from regfleet.operators import polls as P
from regfleet.operators import ranges as R
from regfleet.operators import settings as S
from regfleet.operators import state as ST
from regfleet.operators.hourly import summed_readings
from regfleet.operators.util import small_broadcast
from regfleet.plans import jobs as J
from regfleet.plans.context import Inputs
from regfleet.session import fresh_path, materialize, stored
from regfleet.sources.catalog import REGISTER_COLUMNS

DAY_MS = 86_400_000
STATUS_MODEL = "sc20"
PREFIX = "solar"
STATE_COLUMNS = ST.STATE_COLUMNS
READING_COLUMNS = P.READING_COLUMNS


# ---- catalog --------------------------------------------------------------

def catalog_registers(spark: SparkSession, folder: str) -> DataFrame:
    return Inputs(spark, folder).registers.select(*REGISTER_COLUMNS)


def catalog_status_fields(spark: SparkSession, folder: str) -> DataFrame:
    return Inputs(spark, folder).catalog.status_fields


def catalog_rejects(spark: SparkSession, folder: str) -> DataFrame:
    return Inputs(spark, folder).catalog.rejects


def catalog_read_blocks(spark: SparkSession, folder: str) -> DataFrame:
    return R.address_ranges(Inputs(spark, folder).registers, ["model", "kind", "dbtable"])


def catalog_model_diff(spark: SparkSession, folder: str) -> DataFrame:
    regs = Inputs(spark, folder).registers
    definition = F.struct("kind", "address", "width", "dtype", "scale", "unit", "dbtable", "skip_db",
                          "write_only", "read_alone", "signed")
    return regs.groupBy("name").agg(
        F.array_join(F.array_sort(F.collect_set("model")), ",").alias("models"),
        F.countDistinct("model").cast("int").alias("n_models"),
        F.size(F.collect_set(definition)).cast("int").alias("n_variants"),
    )


# ---- polls and readings -----------------------------------------------------

def explode_polls(spark: SparkSession, folder: str) -> DataFrame:
    return P.explode_polls(Inputs(spark, folder).polls)


def poll_rejects(spark: SparkSession, folder: str) -> DataFrame:
    inp = Inputs(spark, folder)
    return P.poll_rejects(inp.polls, inp.table("catalog_docs").select("model"))


def assemble_readings(spark: SparkSession, folder: str) -> DataFrame:
    inp = Inputs(spark, folder)
    return P.assemble_readings(inp.polls, inp.registers).select(
        "device_id", "model", "poll_ms", "name", "raw", "read_ms", "error")


def decode_readings(spark: SparkSession, folder: str) -> DataFrame:
    inp = Inputs(spark, folder)
    return P.readings_table(inp.polls, inp.registers)


def ingest_readings(spark: SparkSession, folder: str) -> DataFrame:
    inp = Inputs(spark, folder)
    return J.ingest_readings(spark, inp.polls, inp.catalog, fresh_path(spark, "ingest"),
                             inp.table("catalog_docs").select("model")).select(*READING_COLUMNS)


def route_readings(spark: SparkSession, folder: str) -> DataFrame:
    inp = Inputs(spark, folder)
    regs = small_broadcast(inp.registers.filter("logged").select("model", "name", "dbtable"), "registers")
    return P.readings_table(inp.polls, inp.registers).join(regs, ["model", "name"]).select(
        "device_id", "poll_ms", "name", "raw_hex", "value_num", "value_text", "read_ms", "dbtable", "error")


def poll_fault_summary(spark: SparkSession, folder: str) -> DataFrame:
    inp = Inputs(spark, folder)
    per_dev = P.answer_counts(inp.polls).groupBy("device_id").agg(
        F.count("poll_ms").alias("n_polls"),
        *[F.sum(n).alias(n) for n in ("n_blocks", "n_failed", "n_unanswered", "n_short")],
        F.min("poll_ms").alias("first_poll_ms"),
        F.max("poll_ms").alias("last_poll_ms"),
    )
    reads = P.assemble_readings(inp.polls, inp.registers).groupBy("device_id").agg(
        F.count(F.lit(1)).alias("n_readings"),
        F.sum(F.col("error").cast("long")).alias("n_error_readings"),
        F.sum(F.col("torn").cast("long")).alias("n_torn"),
    )
    out = per_dev.join(reads, "device_id", "left")
    return out.select(
        "device_id", "n_polls", "n_blocks", "n_failed", "n_unanswered", "n_short",
        F.coalesce("n_readings", F.lit(0)).cast("long").alias("n_readings"),
        F.coalesce("n_error_readings", F.lit(0)).cast("long").alias("n_error_readings"),
        F.coalesce("n_torn", F.lit(0)).cast("long").alias("n_torn"),
        "first_poll_ms", "last_poll_ms",
    )


def register_fault_summary(spark: SparkSession, folder: str) -> DataFrame:
    inp = Inputs(spark, folder)
    r = P.assemble_readings(inp.polls, inp.registers)
    return r.groupBy("model", "name").agg(
        F.count(F.lit(1)).alias("n_readings"),
        F.sum(F.col("error").cast("long")).alias("n_error"),
        F.sum(F.col("partial").cast("long")).alias("n_partial"),
        F.sum(F.col("failed").cast("long")).alias("n_failed"),
        F.sum(F.col("torn").cast("long")).alias("n_torn"),
        F.countDistinct("device_id").alias("n_devices"),
    )


def daily_register_extremes(spark: SparkSession, folder: str) -> DataFrame:
    inp = Inputs(spark, folder)
    r = P.readings_table(inp.polls, inp.registers).filter(~F.col("error") & F.col("value_num").isNotNull())
    return r.groupBy("device_id", "name", F.to_date(F.timestamp_millis("poll_ms")).alias("day")).agg(
        F.min("value_num").alias("min_value"),
        F.max("value_num").alias("max_value"),
        F.count(F.lit(1)).alias("n_readings"),
        F.min("poll_ms").alias("first_poll_ms"),
        F.max("poll_ms").alias("last_poll_ms"),
    )


# ---- state ----------------------------------------------------------------

def current_state(spark: SparkSession, folder: str) -> DataFrame:
    inp = Inputs(spark, folder)
    return ST.current_state(inp.polls, inp.registers).select(*STATE_COLUMNS)


def state_as_of(spark: SparkSession, folder: str, as_of_ms: int = 1772668800000) -> DataFrame:
    inp = Inputs(spark, folder)
    return ST.state_as_of(inp.polls, inp.registers, as_of_ms).select(*STATE_COLUMNS)


def carry_forward(spark: SparkSession, folder: str, dbtable: str = "stats") -> DataFrame:
    inp = Inputs(spark, folder)
    return K.carried_rows(inp.polls, ST.table_registers(inp.registers, dbtable), inp.registers, None, [
        "device_id", "poll_ms", "name", "raw_hex", "value_num", "value_text", "read_ms", "fresh", "error"])


def lookup_state(spark: SparkSession, folder: str, selectors=("stats", "FLOAT_VOLTS", "no_such")) -> DataFrame:
    inp = Inputs(spark, folder)
    st = ST.current_state(inp.polls, inp.registers, ST.selected_registers(inp.registers, list(selectors)))
    return ST.lookup_state(st, inp.registers, list(selectors))


def stale_registers(spark: SparkSession, folder: str, as_of_ms: int = 1772755200000) -> DataFrame:
    inp = Inputs(spark, folder)
    st = ST.state_as_of(inp.polls, inp.registers, as_of_ms)
    return ST.stale_registers(st, inp.table("acks"), as_of_ms).select(
        "device_id", "name", "kind", "address", "read_ms", "reason")


def stale_address_ranges(spark: SparkSession, folder: str, as_of_ms: int = 1772755200000) -> DataFrame:
    inp = Inputs(spark, folder)
    st = ST.state_as_of(inp.polls, inp.registers, as_of_ms)
    stale = ST.stale_registers(st, inp.table("acks"), as_of_ms)
    return R.address_ranges(stale, ["device_id", "kind"])


def refresh_read_plan(spark: SparkSession, folder: str, as_of_ms: int = 1772755200000) -> DataFrame:
    """The read requests that refresh every stale register of each device."""
    inp = Inputs(spark, folder)
    readable = inp.registers.filter(~F.col("write_only")).select("model", "name")
    st = ST.state_as_of(inp.polls, inp.registers, as_of_ms).join(
        small_broadcast(readable, "registers"), ["model", "name"], "left_semi")
    return R.read_requests(ST.stale_registers(st, inp.table("acks"), as_of_ms), inp.table("device_limits"))


def daily_energy(spark: SparkSession, folder: str) -> DataFrame:
    inp = Inputs(spark, folder)
    counters = inp.registers.filter(F.col("name").isin(*E.COUNTERS))
    return E.daily_energy(P.readings_table(inp.polls, counters))


def array_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Arrays that fall behind: each device's daily yield against its usual day and the fleet's result."""
    return E.array_performance(daily_energy(spark, folder))


def battery_cycles(spark: SparkSession, folder: str) -> DataFrame:
    """Battery wear: charge cycles of each depth, in percentage points, per device."""
    inp = Inputs(spark, folder)
    charge = P.readings_table(inp.polls, inp.registers.filter("name = 'charge_pct'")).filter(~F.col("error"))
    return battery.battery_cycles(charge.select("device_id", "poll_ms", F.col("value_num").cast("int").alias("charge")))


def hourly_statistics(spark: SparkSession, folder: str, max_hold_ms: int = DAY_MS) -> DataFrame:
    """Long-term table of every measured stats register: hourly means and extremes."""
    inp = Inputs(spark, folder)
    measured = inp.registers.filter(
        F.col("logged") & (F.col("dbtable") == "stats") & (F.coalesce(F.size("status_bits"), F.lit(0)) <= 0))
    readings = summed_readings(inp.polls, measured, max_hold_ms)
    return J.write_hourly_statistics(spark, readings, max_hold_ms, fresh_path(spark, "hourly-statistics"))


def device_liveness(spark: SparkSession, folder: str, as_of_ms: int = 1773014400000) -> DataFrame:
    return ST.device_liveness(Inputs(spark, folder).polls, as_of_ms)


def clock_offsets(spark: SparkSession, folder: str) -> DataFrame:
    inp = Inputs(spark, folder)
    clocks = inp.registers.filter(F.col("dtype") == "date_sm_hd_MY")
    return ST.clock_offsets(ST.current_state(inp.polls, inp.registers, clocks))


# ---- change feeds and history -------------------------------------------------

def _fresh_changes(inp: Inputs, registers: DataFrame, interval_ms: int | None, columns: list[str]) -> DataFrame:
    """Good readings that changed or are due, without carried values."""
    return K.carried_rows(inp.polls, registers, registers, interval_ms, columns, sent_only=True, fresh_only=True)


def changed_readings(spark: SparkSession, folder: str) -> DataFrame:
    inp = Inputs(spark, folder)
    regs = inp.registers.filter(~F.col("skip_db") & ~F.col("write_only"))
    return _fresh_changes(inp, regs, None, ["device_id", "poll_ms", "name", "raw_hex", "value_num", "value_text", "read_ms"])


def changed_or_due(spark: SparkSession, folder: str, interval_ms: int = DAY_MS) -> DataFrame:
    inp = Inputs(spark, folder)
    regs = inp.registers.filter(~F.col("skip_db") & ~F.col("write_only"))
    return _fresh_changes(inp, regs, interval_ms, [
        "device_id", "poll_ms", "name", "raw_hex", "value_num", "value_text", "read_ms", "reason"])


def _log_history(spark: SparkSession, folder: str, dbtable: str, stored_table: str | None,
                 interval_ms: int = DAY_MS) -> DataFrame:
    inp = Inputs(spark, folder)
    run = fresh_path(spark, f"history-{dbtable}")
    stored = [inp.table(stored_table)] if stored_table else []
    return J.log_history(spark, inp.polls, inp.catalog, dbtable, interval_ms, stored,
                         os.path.join(run, dbtable), os.path.join(run, f"_staging_{dbtable}"))


def log_history_stats(spark: SparkSession, folder: str) -> DataFrame:
    return _log_history(spark, folder, "stats", "hist_stats")


def log_history_config(spark: SparkSession, folder: str) -> DataFrame:
    return _log_history(spark, folder, "config", "hist_config")


STORED_HISTORY = {"stats": "hist_stats", "config": "hist_config"}


def append_history(spark: SparkSession, folder: str) -> DataFrame:
    """The stored stats history, continued by the logger in a new copy; returns the whole table."""
    inp = Inputs(spark, folder)
    run = fresh_path(spark, "append-history")
    target = os.path.join(run, "stats")
    inp.table("hist_stats").withColumn(J.DAY, F.to_date(F.timestamp_millis("t"))) \
        .write.partitionBy(J.DAY).parquet(target)
    J.log_history(spark, inp.polls, inp.catalog, "stats", DAY_MS, [], target, os.path.join(run, "_staging"))
    return J.read_history(spark, target).drop(J.DAY)


def backfill_history_day(spark: SparkSession, folder: str, day: str = "2026-03-05") -> DataFrame:
    inp = Inputs(spark, folder)
    target = os.path.join(fresh_path(spark, "backfill"), "stats")
    return J.backfill_history_day(spark, inp.polls, inp.catalog, "stats", DAY_MS,
                                  [inp.table("hist_stats")], day, target)


# ---- status dashboards ------------------------------------------------------


def history_coverage_ranges(spark: SparkSession, folder: str, max_delta_ms: int = DAY_MS) -> DataFrame:
    hist = Inputs(spark, folder).table("hist_stats").select("device_id", "t").distinct()
    p = R.with_previous(hist, ["device_id"], "t", [])
    p = p.withColumn("_start", F.col("_prev_t").isNull() | ((F.col("t") - F.col("_prev_t")) > F.lit(max_delta_ms)))
    r = R.segments(p, ["device_id"], "t")
    return r.select("device_id", F.col("start").alias("start_t"), F.col("end").alias("end_t"),
                    F.col("n").alias("n_rows"), (F.col("end") - F.col("start")).alias("span_ms"))


# ---- write requests and settings ------------------------------------------

def _request_parts(inp: Inputs):
    models = materialize(ST.device_models(inp.polls, inp.registers))
    requests = inp.table("requests")
    rejects = S.request_rejects(requests, models, inp.registers)
    accepted = requests.join(rejects.select("request_id"), "request_id", "left_anti")
    return models, requests, rejects, accepted


def request_rejects(spark: SparkSession, folder: str) -> DataFrame:
    _, _, rejects, _ = _request_parts(Inputs(spark, folder))
    return rejects


def explode_requests(spark: SparkSession, folder: str) -> DataFrame:
    _, _, _, accepted = _request_parts(Inputs(spark, folder))
    return S.explode_requests(accepted)


def encode_commands(spark: SparkSession, folder: str) -> DataFrame:
    inp = Inputs(spark, folder)
    models, _, _, accepted = _request_parts(inp)
    cmds = S.explode_requests(accepted).join(models, "device_id", "left")
    return S.encode_commands(cmds, inp.registers).select(
        "request_id", "seq", "device_id", "name", "value", "function", "address", "raw", "error_msg")


def request_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    inp = Inputs(spark, folder)
    models, _, _, accepted = _request_parts(inp)
    enc = S.encode_commands(S.explode_requests(accepted).join(models, "device_id", "left"), inp.registers)
    return S.request_outcomes(accepted, enc, inp.table("acks"))


def process_write_requests(spark: SparkSession, folder: str) -> DataFrame:
    inp = Inputs(spark, folder)
    return J.process_write_requests(spark, inp.table("requests"), inp.table("acks"), inp.polls,
                                    inp.catalog, fresh_path(spark, "write-requests"))


def _profile_registers(inp: Inputs) -> DataFrame:
    """Only the registers some profile names: the readings the audit needs."""
    names = inp.table("profiles").select("name").distinct()
    return inp.registers.join(small_broadcast(names, "names"), "name", "left_semi")


def _profile_readings(inp: Inputs) -> DataFrame:
    """Readings of the registers profiles name, computed once for the whole audit."""
    reads = P.assemble_readings(inp.polls, _profile_registers(inp)).select(
        "device_id", "name", "poll_ms", "read_ms", "raw", "error")
    return stored(reads, "readings")


def _drift(inp: Inputs, reads: DataFrame | None = None) -> DataFrame:
    steps = S.run_steps(inp.table("sync_runs"), inp.table("profiles"))
    cpolls = ST.catalog_polls(inp.polls, inp.registers).select("device_id", "poll_ms", "model")
    reads = _profile_readings(inp) if reads is None else reads
    good = reads.filter(~F.col("error")).select("device_id", "name", "poll_ms", "raw")
    return S.settings_drift(steps, cpolls, good, inp.registers)


def settings_drift(spark: SparkSession, folder: str) -> DataFrame:
    return _drift(Inputs(spark, folder)).select(
        "run_id", "device_id", "profile", "step", "name", "value", "raw", "drifted", "error_msg")


def _verified(inp: Inputs) -> DataFrame:
    reads = _profile_readings(inp)
    drift = materialize(_drift(inp, reads))
    return S.verify_settings(drift, inp.table("acks"), reads)


def verify_settings(spark: SparkSession, folder: str) -> DataFrame:
    return _verified(Inputs(spark, folder)).select("run_id", "device_id", "step", "name", "drifted", "outcome")


def sync_run_results(spark: SparkSession, folder: str) -> DataFrame:
    inp = Inputs(spark, folder)
    return S.sync_run_results(inp.table("sync_runs"), inp.table("profiles"), _verified(inp))


def _writes_and_readings(inp: Inputs) -> tuple[DataFrame, DataFrame]:
    """The write history, and the readings of all writable registers that it was made from."""
    models, _, _, accepted = _request_parts(inp)
    commands = S.encode_commands(S.explode_requests(accepted).join(models, "device_id", "left"), inp.registers)
    writable = inp.registers.filter(F.col("kind").isin("holding", "coil"))
    reads = stored(P.assemble_readings(inp.polls, writable).select(
        "device_id", "model", "name", "poll_ms", "read_ms", "raw", "error"), "readings")
    drift = materialize(_drift(inp, reads))
    outcomes = S.verify_settings(drift, inp.table("acks"), reads).select("run_id", "step", "outcome")
    steps = materialize(drift.join(outcomes, ["run_id", "step"]))
    return S.write_history(materialize(commands), steps, inp.table("acks"), reads), reads


def setting_write_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every write sent to a device with its ack and the first read-back, in time order."""
    return _writes_and_readings(Inputs(spark, folder))[0]


def setting_change_causes(spark: SparkSession, folder: str) -> DataFrame:
    """Settings audit: the write that explains each change of a setting, or none."""
    inp = Inputs(spark, folder)
    writes, reads = _writes_and_readings(inp)
    return S.change_causes(reads.filter(~F.col("error")), materialize(writes), inp.registers)


def restore_settings(spark: SparkSession, folder: str, as_of_ms: int = 1772668800000) -> DataFrame:
    """The writes that put each device's settings back to what they were at a past moment."""
    inp = Inputs(spark, folder)
    settings = S.settings_registers(inp.registers)
    then = ST.state_as_of(inp.polls, inp.registers, as_of_ms, settings)
    return S.restore_settings(then, ST.current_state(inp.polls, inp.registers, settings), inp.registers)


def fleet_drift_summary(spark: SparkSession, folder: str) -> DataFrame:
    return S.fleet_drift_summary(_verified(Inputs(spark, folder)))


def profile_compliance(spark: SparkSession, folder: str) -> DataFrame:
    inp = Inputs(spark, folder)
    st = ST.current_state(inp.polls, inp.registers)
    return S.profile_compliance(inp.table("assignments"), inp.table("profiles"), st, inp.registers)
