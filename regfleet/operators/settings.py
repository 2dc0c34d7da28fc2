"""Settings traffic: write requests, command encoding, responses, and the
reconciliation of settings profiles with what devices report.

Everything per request happens inside the request's row, so the only shuffles are
the joins to acks and to device state, all keyed by request or by
(device, register).
"""

from __future__ import annotations

import json
from urllib.parse import parse_qsl

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from regfleet.operators.asof import first_after, last_at_or_before
from regfleet.operators.ranges import with_previous
from regfleet.operators.util import small_broadcast

JSON_TYPE = "application/json"
FORM_TYPE = "application/x-www-form-urlencoded"
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
LAST_SECOND = 253_402_300_799  # the end of the year 9999
FAILED = ("write_error", "read_error", "still_wrong")


def _ascii_trim(c: Column) -> Column:
    return F.regexp_replace(c, r"^[ \t\n\r\x0B\f]+|[ \t\n\r\x0B\f]+$", "")


def _refuse(token: str):
    raise ValueError(token)  # NaN and Infinity are no JSON


def _json_members(body: bytes) -> dict | None:
    """Members of a JSON object: strings as they are, numbers as written, other values None.
    None if the body is not exactly one JSON object in UTF-8."""
    try:
        doc = json.loads(body.decode("utf-8"), parse_int=str, parse_float=str, parse_constant=_refuse)
    except (ValueError, RecursionError):
        return None
    if not isinstance(doc, dict):
        return None
    return {k: v if isinstance(v, str) else None for k, v in doc.items()}


def _form_members(body: bytes) -> dict:
    """Pairs of a form body. Malformed % escapes stay as written, bytes that are no UTF-8 go."""
    return dict(parse_qsl(body.decode("utf-8", "ignore"), errors="ignore"))


MEMBERS = T.ArrayType(T.StructType().add("name", "string").add("value", "string"))


def _storable(text: str | None) -> str | None:
    """JSON can escape half a surrogate pair, which no UTF-8 column can hold: it becomes '?'."""
    return None if text is None else text.encode("utf-8", "replace").decode("utf-8")


@F.pandas_udf(MEMBERS)
def _body_members(body: pd.Series, content_type: pd.Series) -> pd.Series:
    """(name, value) pairs of each /write body; null if it has another type or does not parse.

    Spark's own JSON reader accepts more than JSON and prints numbers anew, so
    the bodies are read here. A dict keeps a repeated name where it came first,
    with its last value.
    """
    readers = {JSON_TYPE: _json_members, FORM_TYPE: _form_members}

    def members(b, kind):
        found = readers[kind](bytes(b)) if kind in readers and b is not None else None
        if found is None:
            return None
        return [{"name": _storable(k), "value": _storable(v)} for k, v in found.items()]

    return pd.Series([members(b, kind) for b, kind in zip(body, content_type)], dtype=object)


def request_rejects(requests: DataFrame, device_models: DataFrame, registers: DataFrame) -> DataFrame:
    """Requests refused before any command is built, with their HTTP status."""
    regs = small_broadcast(registers.select("model", F.col("name").alias("_reg")), "registers")
    r = requests.join(device_models, "device_id", "left")
    target = F.expr("substring(path, 2)")
    known = r.join(
        regs.withColumn("_known", F.lit(True)),
        (r["model"] == regs["model"]) & (target == regs["_reg"]),
        "left",
    ).drop(regs["model"]).drop("_reg")
    is_write = F.col("path") == "/write"
    code = (
        F.when(~F.col("can_write"), F.lit(501))
        .when(is_write & _body_members("body", "content_type").isNull(), F.lit(400))
        .when(~is_write & F.col("_known").isNull(), F.lit(404))
    )
    return known.select("request_id", "device_id", code.alias("code")).filter(F.col("code").isNotNull())


def explode_requests(accepted: DataFrame) -> DataFrame:
    """One (name, value) command per distinct name of each accepted request, in body order.

    A repeated name keeps the position of its first occurrence and the value of its last.
    """
    one_setting = F.array(F.struct(
        F.expr("substring(path, 2)").alias("name"),
        _ascii_trim(F.regexp_replace(F.decode(F.col("body"), "ISO-8859-1"), r"[^\x00-\x7F]", "")).alias("value"),
    ))
    commands = F.when(F.col("path") == "/write", _body_members("body", "content_type")).otherwise(one_setting)
    return accepted.select(
        "request_id", "device_id", "request_ms", F.posexplode(commands).alias("_pos", "_c")
    ).select(
        "request_id", (F.col("_pos") + 1).cast("int").alias("seq"), "device_id", "request_ms",
        F.col("_c.name").alias("name"), F.col("_c.value").alias("value"),
    )


def _parse_values(commands: DataFrame, time_col: str) -> DataFrame:
    """Add what a value text can mean: ``_num`` (a finite number), ``_parts`` (the whole
    numbers of a 'H:M' or 'H:M:S' text) and ``_ts`` (a moment).

    Kept as columns of their own, so that the encoding uses each without
    computing it again and the generated code stays small.
    """
    v = F.col("_text")
    num = F.when(v.rlike(NUMBER_PATTERN), v.try_cast("double"))
    seconds = F.when(v == "now", F.floor(F.col(time_col) / F.lit(1000))).when(
        v.rlike("^[0-9]+$"), v.try_cast("long"))
    parts = F.when(v.rlike("^[0-9]+(:[0-9]+){1,2}$"), F.split(v, ":"))
    return (
        commands.withColumn("_text", _ascii_trim(F.col("value")))
        .withColumns({
            "_num": F.when(F.abs(num) < float("inf"), num),
            "_parts": F.transform(parts, lambda p: p.try_cast("int")),
            "_seconds": F.when(seconds.between(0, LAST_SECOND), seconds),
        })
        .withColumn("_ts", F.coalesce(F.timestamp_seconds("_seconds"),
                                      F.try_to_timestamp(v, F.lit("y-M-d'T'H:m:s"))))
        .withColumn("_scaled", F.try_divide("_num", "scale"))
    )


def _encoded_words() -> Column:
    """The words (array<int>) of a parsed value in its register's layout, null if it has none."""
    q = F.col("_scaled")
    short = F.greatest(F.least(F.rint(q), F.lit(32767.0)), F.lit(-32768.0)).cast("int").bitwiseAND(65535)
    whole = F.when(q >= 0, F.floor(q)).otherwise(F.ceil(q))
    long_words = F.array(whole.bitwiseAND(65535).cast("int"), F.shiftright(whole, 16).bitwiseAND(65535).cast("int"))

    def part(i):
        return F.get("_parts", F.lit(i))

    hour_minute = part(0).between(0, 23) & part(1).between(0, 59)
    ts = F.col("_ts")
    year = F.year(ts) - 2000
    clock = F.array(
        (F.minute(ts) * 256 + F.second(ts)).cast("int"),
        (F.dayofmonth(ts) * 256 + F.hour(ts)).cast("int"),
        (year * 256 + F.month(ts)).cast("int"),
    )
    dtype = F.col("dtype")
    return (
        F.when(dtype == "short", F.when(q.isNotNull(), F.array(short)))
        .when(dtype == "long", F.when(whole.between(-2147483648, 2147483647), long_words))
        .when(dtype == "delay_hm", F.when((F.size("_parts") == 2) & hour_minute,
                                          F.array((part(0) * 256 + part(1)).cast("int"))))
        .when(dtype == "delay_smh", F.when((F.size("_parts") == 3) & hour_minute & part(2).between(0, 59),
                                           F.array(part(2), part(1), part(0))))
        .when(dtype == "date_sm_hd_MY", F.when(year.between(0, 255), clock))
    )


def write_function(kind: Column, width: Column) -> Column:
    """The device call that writes a register."""
    return (
        F.when(kind == "coil", F.lit("write_coil"))
        .when(width == 1, F.lit("write_register"))
        .otherwise(F.lit("write_registers"))
    )


def encode_commands(commands: DataFrame, registers: DataFrame, model_col: str = "model",
                    time_col: str = "request_ms") -> DataFrame:
    """Validate each (name, value) against the device model's catalog and encode its words.

    Adds function, address, raw and error_msg ('unknown register',
    'read-only register' or 'bad value'; null when the command is good).
    """
    regs = small_broadcast(
        registers.select(F.col("model").alias("_m"), F.col("name").alias("_n"), "kind", "address",
                         "width", "dtype", "scale"),
        "registers",
    )
    j = commands.join(regs, (F.col(model_col) == F.col("_m")) & (F.col("name") == F.col("_n")), "left")
    j = _parse_values(j, time_col).withColumn("_words", _encoded_words())
    raw = F.col("_words")
    error = (
        F.when(F.col("_n").isNull(), F.lit("unknown register"))
        .when(F.col("kind").isin("input", "discrete"), F.lit("read-only register"))
        .when(raw.isNull(), F.lit("bad value"))
    )
    ok = error.isNull()
    return j.withColumns({
        "function": F.when(ok, write_function(F.col("kind"), F.col("width"))),
        "address": F.when(ok, F.col("address")),
        "raw": F.when(ok, raw),
        "error_msg": error,
    }).drop("_m", "_n", "kind", "width", "dtype", "scale", "_text", "_num", "_parts", "_seconds", "_ts",
            "_scaled", "_words")


def latest_acks(acks: DataFrame) -> DataFrame:
    """One ack per (request_id, seq): the largest ack_ms, an error ack winning a tie."""
    return acks.groupBy("request_id", "seq").agg(
        F.max_by(F.struct("ack_ms", "is_error", "message"), F.struct("ack_ms", "is_error")).alias("a")
    ).select("request_id", "seq", "a.ack_ms", "a.is_error", "a.message")


def request_outcomes(accepted: DataFrame, encoded: DataFrame, acks: DataFrame) -> DataFrame:
    """Per accepted request: results (name -> 'ok' or error), status 200/500 and counts."""
    a = latest_acks(acks)
    c = encoded.join(a, ["request_id", "seq"], "left")
    result = (
        F.when(F.col("error_msg").isNotNull(), F.col("error_msg"))
        .when(F.col("ack_ms").isNull(), F.lit("no reply"))
        .when(F.col("is_error"), F.coalesce(F.col("message"), F.lit("write failed")))
        .otherwise(F.lit("ok"))
    )
    per_req = c.groupBy("request_id").agg(
        F.count(F.lit(1)).cast("int").alias("n_commands"),
        F.sum((result != "ok").cast("int")).cast("int").alias("n_failed"),
        F.array_sort(F.collect_list(F.struct("seq", "name", result.alias("result")))).alias("_all"),
    )
    by_name = F.map_from_entries(F.transform("_all", lambda c: F.struct(c["name"], c["result"])))
    per_req = per_req.withColumn("results", F.to_json(by_name)).drop("_all")
    return accepted.select("request_id", "device_id").join(per_req, "request_id", "left").select(
        "request_id", "device_id",
        F.when(F.coalesce(F.col("n_failed"), F.lit(0)) > 0, F.lit(500)).otherwise(F.lit(200)).alias("status"),
        F.coalesce("n_commands", F.lit(0)).alias("n_commands"),
        F.coalesce("n_failed", F.lit(0)).alias("n_failed"),
        F.coalesce("results", F.lit("{}")).alias("results"),
    )


def responses(rejects: DataFrame, outcomes: DataFrame) -> DataFrame:
    """One HTTP response per request: refused ones carry their code and no results."""
    refused = rejects.select(
        "request_id", "device_id", F.col("code").alias("status"),
        F.lit(0).alias("n_commands"), F.lit(0).alias("n_failed"), F.lit("{}").alias("results"),
    )
    return outcomes.unionByName(refused)


def write_history(commands: DataFrame, steps: DataFrame, acks: DataFrame, readings: DataFrame) -> DataFrame:
    """Every write sent to a device, by request or by profile step, with its ack and read-back.

    ``commands`` are encoded requests, ``steps`` the audited profile steps with their
    words. The read-back is the register's first reading after the ack, by poll.
    """
    cols = ["device_id", "name", "function", "raw"]
    writes = commands.filter(F.col("error_msg").isNull()).select(
        F.lit("request").alias("source"), "request_id", "seq", F.col("request_ms").alias("write_ms"), *cols,
    ).unionByName(steps.filter(F.col("raw").isNotNull() & ~F.col("outcome").isin("in_sync", "skipped")).select(
        F.lit("profile").alias("source"), F.col("run_id").alias("request_id"), F.col("step").alias("seq"),
        F.col("started_ms").alias("write_ms"), *cols))
    key = ["source", "request_id", "seq"]
    acked = writes.join(latest_acks(acks), ["request_id", "seq"], "left")
    facts = readings.select("device_id", "name", "poll_ms", "read_ms", F.struct("read_ms", "error", "raw").alias("rd"))
    back = first_after(facts, acked.filter(F.col("ack_ms").isNotNull()).select(*key, "device_id", "name", "ack_ms"),
                       ["device_id", "name"], "read_ms", "poll_ms", "ack_ms", "rd").select(*key, "rd")
    read_raw = F.when(~F.col("rd.error"), F.col("rd.raw"))
    expected = F.when(F.col("function") == "write_coil", F.array((F.col("raw")[0] != 0).cast("int"))) \
        .otherwise(F.col("raw"))
    in_time = Window.partitionBy("device_id", "name").orderBy("write_ms", "request_id", "seq")
    return acked.join(back, key, "left").select(
        *key, "device_id", "name", F.row_number().over(in_time).cast("long").alias("nth"), "write_ms", "raw",
        "ack_ms", F.col("is_error").alias("ack_error"), F.col("message").alias("ack_message"),
        F.col("rd.read_ms").alias("read_ms"), read_raw.alias("read_raw"), (read_raw == expected).alias("applied"),
    )


def change_causes(readings: DataFrame, writes: DataFrame, registers: DataFrame) -> DataFrame:
    """Every change of a setting seen on a device, with the write that explains it, if any.

    ``readings`` are those without error, ``writes`` rows of ``write_history``.
    The cause is the latest write of the new words between the two readings; a
    write without an ack, or with an error, may have been applied too. Readings
    of different models are not compared.
    """
    key = ["device_id", "name"]
    settings = small_broadcast(settings_registers(registers).select("model", "name", "kind"), "settings")
    seen = with_previous(readings.join(settings, ["model", "name"]), key, "poll_ms", ["model", "read_ms", "raw"])
    changes = seen.filter((F.col("model") == F.col("_prev_model")) & (F.col("raw") != F.col("_prev_raw"))).select(
        *key, "poll_ms", F.col("_prev_read_ms").alias("prev_read_ms"), "read_ms", F.col("_prev_raw").alias("old_raw"),
        "raw", (F.col("kind") == "coil").alias("coil"), F.col("raw").alias("sought"))
    # a coil reads 1 after any word but 0
    as_coil = F.array((F.col("raw")[0] != 0).cast("int"))
    written = writes.withColumn("time", F.coalesce("ack_ms", "write_ms")).select(
        *key, "time", F.struct("time", "request_id", "seq", "source", "write_ms").alias("cause"),
        F.inline(F.array(F.struct(F.lit(False).alias("coil"), F.col("raw").alias("sought")),
                         F.struct(F.lit(True).alias("coil"), as_coil.alias("sought"))))
    ).groupBy(*key, "coil", "sought", "time").agg(F.max("cause").alias("cause"))
    found = last_at_or_before(written, changes, [*key, "coil", "sought"], "time", "read_ms", "cause")
    between = F.col("cause.time") > F.col("prev_read_ms")
    return found.select(*key, "poll_ms", "prev_read_ms", "read_ms", "old_raw", "raw", *[
        F.when(between, F.col(f"cause.{c}")).alias(c) for c in ("source", "request_id", "seq", "write_ms")])


def restore_settings(then: DataFrame, now: DataFrame, registers: DataFrame) -> DataFrame:
    """The writes that bring back each setting's last good words of the state ``then``
    where the state ``now`` has other ones. Devices of another model since are left out."""
    old = then.filter(F.col("raw").isNotNull()).select("device_id", "model", "name", F.col("raw").alias("_then"))
    settings = small_broadcast(settings_registers(registers).select("model", "name"), "settings")
    return (
        now.join(settings, ["model", "name"], "left_semi").join(old, ["device_id", "model", "name"])
        .filter(~F.col("_then").eqNullSafe(F.col("raw")))
        .select("device_id", "name", write_function(F.col("kind"), F.col("width")).alias("function"), "address",
                F.col("_then").alias("raw"), F.col("raw").alias("current_raw"))
    )


def settings_registers(registers: DataFrame) -> DataFrame:
    """Registers that hold a setting: writable, readable, and not a clock."""
    return registers.filter(F.col("kind").isin("holding", "coil") & ~F.col("write_only")
                            & (F.col("dtype") != "date_sm_hd_MY"))


# ---- profiles -------------------------------------------------------------

def run_steps(sync_runs: DataFrame, profiles: DataFrame) -> DataFrame:
    """Every step of every run whose profile exists."""
    prof = small_broadcast(profiles.dropDuplicates(["profile", "step"]), "profiles")
    return sync_runs.join(prof, "profile")


def settings_drift(steps: DataFrame, polls_models: DataFrame, good_readings: DataFrame,
                   registers: DataFrame) -> DataFrame:
    """For each run step: the encoded desired words and whether a write is needed.

    ``polls_models``: (device_id, poll_ms, model) of polls with a catalog;
    ``good_readings``: (device_id, name, poll_ms, raw) of readings without error.
    The device's model and last good words are taken as of the run's start. A step
    is compared with the run's previous step for the same register, if there is one;
    steps that cannot be encoded are never written, so these do not count.
    """
    runs = steps.select("run_id", "device_id", "started_ms").distinct()
    with_model = last_at_or_before(
        polls_models.select("device_id", "poll_ms", "model"), runs, ["device_id"], "poll_ms",
        "started_ms", "model",
    ).select("run_id", "model")
    s = steps.join(with_model, "run_id", "left")
    enc = encode_commands(s, registers, model_col="model", time_col="started_ms")
    probes = enc.select("run_id", "step", "device_id", "name", "started_ms")
    reported = last_at_or_before(
        good_readings.select("device_id", "name", "poll_ms", "raw"), probes, ["device_id", "name"],
        "poll_ms", "started_ms", "raw",
    ).select("run_id", "step", F.col("raw").alias("reported_raw"))
    enc = enc.join(reported, ["run_id", "step"], "left")
    w = Window.partitionBy("run_id", "name").orderBy("step")
    prev_target = F.last(F.when(F.col("error_msg").isNull(), F.col("raw")), ignorenulls=True).over(
        w.rowsBetween(Window.unboundedPreceding, -1)
    )
    has_prev = F.max(F.when(F.col("error_msg").isNull(), F.lit(1))).over(
        w.rowsBetween(Window.unboundedPreceding, -1)
    ).isNotNull()
    compare_to = F.when(has_prev, prev_target).otherwise(F.col("reported_raw"))
    drifted = F.when(
        F.col("error_msg").isNull(),
        compare_to.isNull() | ~F.col("raw").eqNullSafe(compare_to),
    )
    return enc.select(
        "run_id", "device_id", "profile", "step", "name", "value", "function", "raw",
        drifted.alias("drifted"), "error_msg", "started_ms",
    )


def verify_settings(drift: DataFrame, acks: DataFrame, readings: DataFrame) -> DataFrame:
    """Audit each step: in_sync, fixed, write_error, read_error, still_wrong, or skipped
    after the run's first failure."""
    a = latest_acks(acks).withColumnRenamed("request_id", "run_id").withColumnRenamed("seq", "step")
    d = drift.join(a, ["run_id", "step"], "left")
    probes = d.filter(F.col("ack_ms").isNotNull() & ~F.col("is_error") & F.col("error_msg").isNull()
                      & F.col("drifted")).select("run_id", "step", "device_id", "name", "ack_ms")
    facts = readings.select("device_id", "name", "poll_ms", "read_ms",
                            F.struct("error", "raw").alias("rd"))
    back = first_after(facts, probes, ["device_id", "name"], "read_ms", "poll_ms", "ack_ms",
                       "rd").select("run_id", "step", "rd")
    d = d.join(back, ["run_id", "step"], "left")
    raw_outcome = (
        F.when(F.col("drifted") == F.lit(False), F.lit("in_sync"))
        .when(F.col("error_msg").isNotNull() | F.col("ack_ms").isNull() | F.col("is_error"), F.lit("write_error"))
        .when(F.col("rd").isNull() | F.col("rd.error"), F.lit("read_error"))
        .when(F.col("rd.raw").eqNullSafe(F.col("raw")), F.lit("fixed"))
        .otherwise(F.lit("still_wrong"))
    )
    w = Window.partitionBy("run_id").orderBy("step").rowsBetween(Window.unboundedPreceding, -1)
    failed_before = F.max(F.col("_o").isin(*FAILED).cast("int")).over(w)
    return (
        d.withColumn("_o", raw_outcome)
        .withColumn("outcome", F.when(F.coalesce(failed_before, F.lit(0)) == 1, F.lit("skipped")).otherwise(F.col("_o")))
        .select("run_id", "device_id", "profile", "step", "name", "drifted", "outcome", "ack_ms", "is_error")
    )


def sync_run_results(sync_runs: DataFrame, profiles: DataFrame, verified: DataFrame) -> DataFrame:
    """One result per run: ok, failed (first failing step and outcome) or unknown_profile."""
    known = profiles.select("profile").distinct().withColumn("_known", F.lit(True))
    per_run = verified.groupBy("run_id").agg(
        F.count(F.lit(1)).cast("int").alias("n_steps"),
        F.sum((F.col("outcome").isin("fixed", "still_wrong", "read_error")
               | ((F.col("outcome") == "write_error") & F.coalesce(F.col("is_error"), F.lit(False)))).cast("int"))
        .cast("int").alias("n_written"),
        F.min(F.when(F.col("outcome").isin(*FAILED), F.struct("step", "outcome"))).alias("_f"),
    )
    r = sync_runs.join(small_broadcast(known, "profiles"), "profile", "left").join(per_run, "run_id", "left")
    unknown = F.col("_known").isNull()
    return r.select(
        "run_id", "device_id", "profile",
        F.when(unknown, F.lit("unknown_profile")).when(F.col("_f").isNull(), F.lit("ok"))
        .otherwise(F.lit("failed")).alias("result"),
        F.when(unknown, F.lit(0)).otherwise(F.coalesce("n_steps", F.lit(0))).cast("int").alias("n_steps"),
        F.when(unknown, F.lit(0)).otherwise(F.coalesce("n_written", F.lit(0))).cast("int").alias("n_written"),
        F.when(~unknown, F.col("_f.step")).cast("int").alias("failed_step"),
        F.when(~unknown, F.col("_f.outcome")).alias("failed_outcome"),
    )


def fleet_drift_summary(verified: DataFrame) -> DataFrame:
    """Per profile step: how many runs ended in each outcome."""
    def n(o):
        return F.sum((F.col("outcome") == o).cast("long")).alias(f"n_{o}")

    return verified.groupBy("profile", "step").agg(
        F.first("name").alias("name"),
        F.count(F.lit(1)).alias("n_runs"),
        n("in_sync"), n("fixed"), n("write_error"), n("read_error"), n("still_wrong"), n("skipped"),
    )


def profile_compliance(assignments: DataFrame, profiles: DataFrame, state: DataFrame,
                       registers: DataFrame) -> DataFrame:
    """Each assigned device against its profile's final value per register."""
    final = (
        profiles.filter(_ascii_trim(F.col("value")) != "now")
        .groupBy("profile", "name").agg(F.max_by("value", "step").alias("value"))
    )
    dev = assignments.join(small_broadcast(profiles.select("profile").distinct(), "profiles"), "profile", "left_semi")
    dev = dev.join(state.select("device_id", "model").distinct(), "device_id")
    desired = dev.join(small_broadcast(final, "settings"), "profile").withColumn("request_ms", F.lit(0).cast("long"))
    enc = encode_commands(desired, registers, model_col="model", time_col="request_ms")
    rep = state.select("device_id", "name", F.col("raw").alias("_reported"))
    out = enc.join(rep, ["device_id", "name"], "left")
    reported = F.col("_reported")
    return out.select(
        "device_id", "profile", "name", F.col("raw").alias("desired_raw"), reported.alias("reported_raw"),
        F.when(F.col("raw").isNotNull() & reported.isNotNull(), F.col("raw") == reported).alias("compliant"),
        "error_msg",
    )
