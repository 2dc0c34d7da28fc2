"""From archived poll answers to decoded register readings.

A poll row holds every block (request/answer) of one poll of one device. Words
are gathered and decoded as arrays, a batch of polls at a time (see
``vectors``), after one shuffle keyed by (device_id, poll_ms), which removes
repeated polls and spreads a busy device over all tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regfleet.functions import codec
from regfleet.operators.util import small_broadcast
from regfleet.operators.vectors import read_polls

POLL_KEY = ["device_id", "poll_ms"]
WORD_KINDS = ("input", "holding")
BIT_KINDS = ("coil", "discrete")
KINDS = WORD_KINDS + BIT_KINDS


def distinct_polls(polls: DataFrame) -> DataFrame:
    """One row per (device_id, poll_ms); repeated polls are exact copies."""
    return polls.dropDuplicates(POLL_KEY)


def _word_of(block: str, addr: str) -> str:
    """SQL for the word a block gives for an address, null when failed or missing."""
    return f"""CASE
        WHEN coalesce({block}.error, false) OR {block}.read_ms IS NULL THEN NULL
        WHEN {block}.kind IN ('input', 'holding') THEN get({block}.words, {addr} - {block}.start)
        WHEN {block}.kind IN ('coil', 'discrete') THEN
            CASE get({block}.bits, {addr} - {block}.start) WHEN true THEN 1 WHEN false THEN 0 END
        END"""


def explode_polls(polls: DataFrame, dedupe: bool = True) -> DataFrame:
    """One row per distinct poll and requested address.

    If two blocks of a poll ask for the same kind and address, the first block
    in array order counts. ``word`` is null for failed, unanswered or short
    answers, and ``error`` is true exactly then.
    """
    if dedupe:  # dealt out before they are compared, whole polls are sorted once, in parts of a fixed number
        n = int(polls.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        polls = distinct_polls(polls.repartition(n, *POLL_KEY))
    per_block = polls.select(
        "device_id", "model", "poll_ms",
        F.expr("""
            transform(blocks, (b, i) -> named_struct(
                'b', b,
                'addrs', filter(
                    sequence(b.start, b.start + b.count - 1),
                    a -> b.count >= 1 AND NOT exists(
                        slice(blocks, 1, i),
                        e -> e.kind = b.kind AND e.start <= a AND a < e.start + e.count))))
        """).alias("bl"),
    )
    rows = (
        per_block.select("device_id", "model", "poll_ms", F.explode("bl").alias("x"))
        .select("device_id", "model", "poll_ms", F.col("x.b").alias("b"),
                F.explode("x.addrs").alias("address"))
    )
    word = F.expr(_word_of("b", "address")).cast("int")
    return rows.select(
        "device_id", "model", "poll_ms",
        F.col("b.kind").alias("kind"),
        F.col("address").cast("int").alias("address"),
        word.alias("word"),
        F.col("b.read_ms").alias("read_ms"),
        word.isNull().alias("error"),
    )


def poll_rejects(polls: DataFrame, models: DataFrame) -> DataFrame:
    """Quarantine list: repeated polls, unknown models, empty polls, short and bad blocks.

    Problems are looked for before repeated polls are dropped, so only keys and problems are shuffled.
    """
    repeated = (
        polls.groupBy(*POLL_KEY).agg((F.count(F.lit(1)) - 1).alias("n"))
        .filter(F.col("n") > 0)
        .select(*POLL_KEY, F.lit("repeated_poll").alias("reason"), F.lit("").alias("block_kind"),
                F.lit(-1).alias("block_start"), F.col("n").cast("int").alias("n"))
    )
    known = small_broadcast(models.select("model").distinct(), "models")
    unknown = (
        polls.select(*POLL_KEY, "model").join(known, "model", "left_anti").select(*POLL_KEY).distinct()
        .select(*POLL_KEY, F.lit("unknown_model").alias("reason"), F.lit("").alias("block_kind"),
                F.lit(-1).alias("block_start"), F.lit(1).alias("n"))
    )
    # an empty poll gives one row without a place
    blocks = polls.filter(F.col("blocks").isNotNull()).select(*POLL_KEY, F.posexplode_outer("blocks").alias("place", "b"))
    n_values = (
        F.when(F.col("b.kind").isin(*WORD_KINDS), F.size(F.coalesce("b.words", F.array())))
        .otherwise(F.size(F.coalesce("b.bits", F.array())))
    )
    empty = F.col("place").isNull()
    short = (
        ~F.coalesce(F.col("b.error"), F.lit(False)) & F.col("b.read_ms").isNotNull()
        & F.col("b.kind").isin(*KINDS) & (n_values < F.col("b.count"))
    )
    bad = (
        (F.col("b.count") < 1) | F.col("b.count").isNull()
        | ~F.coalesce(F.col("b.kind").isin(*KINDS), F.lit(False))
    )
    within = (
        blocks.select(
            *POLL_KEY,
            F.when(empty, "empty_poll").when(short, "short_answer").when(bad, "bad_block").alias("reason"),
            F.coalesce(F.col("b.kind"), F.lit("")).alias("block_kind"),
            F.when(empty, -1).otherwise(F.col("b.start")).alias("block_start"))
        .filter(F.col("reason").isNotNull())
        .groupBy(*POLL_KEY, "reason", "block_kind", "block_start")
        .agg(F.lit(1).alias("n"))
    )
    return repeated.unionByName(unknown).unionByName(within)


def answer_counts(polls: DataFrame) -> DataFrame:
    """Per distinct poll, its number of requests (blocks) and of failed, unanswered and short answers.

    The blocks are counted before repeated polls are dropped, so only the numbers are shuffled.
    """
    def count(condition):
        return F.size(F.filter(F.coalesce("blocks", F.array()), condition)).cast("long")

    def failed(b):
        return F.coalesce(b["error"], F.lit(False))

    def short(b):
        values = F.when(b["kind"].isin(*WORD_KINDS), F.size(F.coalesce(b["words"], F.array()))).otherwise(
            F.size(F.coalesce(b["bits"], F.array())))
        return ~failed(b) & b["read_ms"].isNotNull() & b["kind"].isin(*KINDS) & (values < b["count"])

    return distinct_polls(polls.select(
        *POLL_KEY, count(lambda b: b.isNotNull()).alias("n_blocks"),
        count(lambda b: failed(b) & b["read_ms"].isNotNull()).alias("n_failed"),
        count(lambda b: b.isNotNull() & b["read_ms"].isNull()).alias("n_unanswered"), count(short).alias("n_short")))


FAULTS = ["partial", "failed", "torn"]


def assemble_readings(polls: DataFrame, registers: DataFrame) -> DataFrame:
    """One row per distinct poll and register of its model with any of its addresses requested.

    ``raw`` has the words in address order and is null on error, ``read_ms`` is the time of the
    first address. The fault is ``partial`` (an address was not requested), ``failed`` (an
    address failed or came back short) or ``torn`` (answers of different times).
    """
    return read_polls(polls, registers, ["device_id", "model", "poll_ms", "name", "raw", "read_ms", "error", *FAULTS])


def decode(reads: DataFrame) -> DataFrame:
    """Add raw_hex, value_num and value_text to rows carrying raw, dtype, scale and signed."""
    return reads.withColumns({
        "raw_hex": codec.raw_hex(F.col("raw")),
        "value_num": codec.decode_number(F.col("dtype"), F.col("raw"), F.col("scale"), F.col("signed")),
        "value_text": codec.decode_text(F.col("dtype"), F.col("raw")),
    })


READING_COLUMNS = [
    "device_id", "model", "poll_ms", "name", "dtype", "raw_hex", "value_num", "value_text",
    "read_ms", "error",
]


def decode_readings(polls: DataFrame, registers: DataFrame) -> DataFrame:
    """Readings with their words and faults, engineering values and hex text."""
    return read_polls(polls, registers, [*READING_COLUMNS, "raw", *FAULTS])


def readings_table(polls: DataFrame, registers: DataFrame) -> DataFrame:
    """The readings table: one row per distinct poll and present register, flat columns."""
    return read_polls(polls, registers, READING_COLUMNS)
