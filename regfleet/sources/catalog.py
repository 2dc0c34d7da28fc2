"""Register catalog loader.

A catalog document is JSON text, one per controller model:
``{"category": {...}, "registers": {category: [entry, ...]}}``. The loader
flattens every document into one row per accepted register, lists the
status-bit fields the registers declare, and reports the entries it refuses
(bad or repeated names) so that a broken map is fixed rather than half used.

The catalog is small and fixed in size (tens of registers per model), so the
tables built here are safe to broadcast into the per-poll jobs.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from regfleet.functions import codec

# Register names the loader accepts (case matters).
NAME_PATTERN = r"^[a-z][a-z_0-9]+\z"

# Every entry field is read as text first: a number, a boolean or a string
# all arrive as their JSON text, and are typed below.
ENTRY = T.StructType([
    T.StructField("type", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("address", T.StringType()),
    T.StructField("id", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("unit", T.StringType()),
    T.StructField("scale", T.StringType()),
    T.StructField("dtype", T.StringType()),
    T.StructField("dbtable", T.StringType()),
    T.StructField("skip_db", T.StringType()),
    T.StructField("write_only", T.StringType()),
    T.StructField("read_alone", T.StringType()),
    T.StructField("signed", T.StringType()),
    T.StructField("disable", T.StringType()),
    T.StructField("status_bits", T.MapType(T.StringType(), T.MapType(T.StringType(), T.StringType()))),
])

DOC = T.StructType([
    T.StructField("registers", T.MapType(T.StringType(), T.ArrayType(T.StringType()))),
])


def _flag(c):
    return F.coalesce(F.lower(F.trim(c)) == F.lit("true"), F.lit(False))


def catalog_entries(docs: DataFrame) -> DataFrame:
    """Every entry of every document, in document order, with its parsed fields.

    Columns: model, category, position (1-based in its list), ordinal (1-based
    across the model's lists), disabled, and the typed entry fields.
    """
    parsed = docs.select(
        "model",
        F.monotonically_increasing_id().alias("doc_order"),
        F.from_json("doc", DOC).alias("d"),
    )
    flat = parsed.select(
        "model", "doc_order",
        F.flatten(
            F.transform(
                F.map_entries(F.col("d.registers")),
                lambda cat: F.transform(
                    cat["value"],
                    lambda e, i: F.struct(
                        cat["key"].alias("category"),
                        (i + 1).alias("position"),
                        e.alias("entry"),
                    ),
                ),
            )
        ).alias("entries"),
    )
    rows = flat.select("model", "doc_order", F.posexplode("entries").alias("pos", "e")).select(
        "model", "doc_order",
        (F.col("pos") + 1).cast("int").alias("ordinal"),
        F.col("e.category").alias("category"),
        F.col("e.position").cast("int").alias("position"),
        F.from_json(F.col("e.entry"), ENTRY).alias("x"),
    )
    scale = F.coalesce(F.col("x.scale").try_cast("double"), F.lit(1.0))
    dtype = F.coalesce(F.col("x.dtype"), F.lit("short"))
    return rows.select(
        "model",
        "doc_order",
        "category",
        "position",
        "ordinal",
        F.col("x.name").alias("name"),
        F.col("x.type").alias("kind"),
        codec.parse_number_text(F.col("x.address")).alias("address"),
        codec.layout_width(dtype).alias("width"),
        dtype.alias("dtype"),
        scale.alias("scale"),
        F.coalesce(F.col("x.unit"), F.lit("")).alias("unit"),
        F.coalesce(F.col("x.dbtable"), F.lit("none")).alias("dbtable"),
        _flag(F.col("x.skip_db")).alias("skip_db"),
        _flag(F.col("x.write_only")).alias("write_only"),
        _flag(F.col("x.read_alone")).alias("read_alone"),
        _flag(F.col("x.signed")).alias("signed"),
        _flag(F.col("x.disable")).alias("disabled"),
        F.col("x.id").alias("id"),
        F.col("x.description").alias("description"),
        F.col("x.status_bits").alias("status_bits"),
    )


def _judged(docs: DataFrame) -> DataFrame:
    """Entries that are not disabled, each with its reject reason (null when accepted)."""
    live = catalog_entries(docs).filter(~F.col("disabled"))
    copies = F.count(F.lit(1)).over(Window.partitionBy("model", "name"))
    bad_name = F.col("name").isNull() | ~F.col("name").rlike(NAME_PATTERN)
    return live.withColumn(
        "reason",
        F.when(bad_name, F.lit("bad_name")).when(copies > 1, F.lit("repeated_name")),
    )


def registers(docs: DataFrame) -> DataFrame:
    """One row per accepted register per model (the register catalog table)."""
    logged = (
        ~F.col("dbtable").isin("", "none") & ~F.col("skip_db") & ~F.col("write_only")
    )
    return _judged(docs).filter(F.col("reason").isNull()).select(
        "model", "name", "category", "ordinal", "kind", "address", "width", "dtype",
        "scale", "unit", "dbtable", "skip_db", "write_only", "read_alone", "signed",
        logged.alias("logged"), "id", "description", "status_bits", "doc_order",
    )


REGISTER_COLUMNS = [
    "model", "name", "category", "ordinal", "kind", "address", "width", "dtype", "scale",
    "unit", "dbtable", "skip_db", "write_only", "read_alone", "signed", "logged", "id",
    "description",
]


def rejects(docs: DataFrame) -> DataFrame:
    """Entries the loader refuses, with the reason."""
    return _judged(docs).filter(F.col("reason").isNotNull()).select(
        "model", "category", "position", "name", "reason"
    )


def status_field_defs(regs: DataFrame) -> DataFrame:
    """One row per status-bit field (labelled or not), with its labels as MAP<INT, STRING>."""
    fields = regs.select(
        "model",
        F.col("name").alias("register"),
        F.explode("status_bits").alias("key", "labels"),
    )
    return fields.select(
        "model",
        "register",
        F.substring_index("key", "|", 1).alias("mask_text"),
        F.when(F.instr("key", "|") > 0, F.expr("substring(key, instr(key, '|') + 1)"))
        .otherwise(F.lit("")).alias("tag"),
        F.concat_ws(".", "register", F.substring_index("key", "|", 1)).alias("field_id"),
        codec.parse_number_text(F.substring_index("key", "|", 1)).alias("mask"),
        F.map_from_entries(F.transform(
            F.map_entries("labels"),
            lambda e: F.struct(codec.parse_number_text(e["key"]).alias("k"), e["value"].alias("v")),
        )).alias("labels"),
    ).withColumn("shift", codec.trailing_zeros(F.col("mask")))


def status_fields(regs: DataFrame) -> DataFrame:
    """One row per status-bit field label of the accepted registers.

    A key '<mask>|<tag>' names a field; code keys are integers (hex when they
    end in h). Unlabelled codes are not listed; overlapping masks are kept.
    """
    fields = regs.select(
        "model",
        F.col("name").alias("register"),
        F.explode("status_bits").alias("key", "labels"),
    )
    mask = codec.parse_number_text(F.substring_index("key", "|", 1))
    fields = fields.select(
        "model",
        "register",
        F.substring_index("key", "|", 1).alias("mask_text"),
        F.when(F.instr("key", "|") > 0, F.expr("substring(key, instr(key, '|') + 1)"))
        .otherwise(F.lit("")).alias("tag"),
        mask.alias("mask"),
        "labels",
    )
    labelled = fields.select(
        "model",
        "register",
        "mask_text",
        "tag",
        F.concat_ws(".", "register", "mask_text").alias("field_id"),
        "mask",
        codec.trailing_zeros(F.col("mask")).alias("shift"),
        F.explode("labels").alias("code_text", "label"),
    )
    return labelled.select(
        "model", "register", "mask_text", "tag", "field_id", "mask", "shift",
        codec.parse_number_text(F.col("code_text")).alias("code"),
        "label",
    )


@dataclass
class Catalog:
    """The loaded catalog: registers (with status_bits), status fields and rejects."""

    registers: DataFrame
    status_fields: DataFrame
    field_defs: DataFrame
    rejects: DataFrame

    @property
    def models(self) -> DataFrame:
        return self.registers.select("model").distinct()

    def column_order(self, names_df: DataFrame) -> list[tuple[str, str]]:
        """(name, dtype) of the given registers, ordered by the first model that has
        them (document order) and then catalog order. The catalog is small and
        fixed, so collecting it to generate column lists is safe."""
        rows = (
            names_df.groupBy("name")
            .agg(F.min(F.struct("doc_order", "ordinal", "dtype")).alias("o"))
            .orderBy("o.doc_order", "o.ordinal")
            .select("name", "o.dtype")
            .collect()
        )
        return [(r["name"], r["dtype"]) for r in rows]

    def fields_of(self, model: str) -> list:
        """The labelled status-field definitions of one model, collected (a few dozen rows)."""
        return (
            self.field_defs.filter((F.col("model") == model) & (F.size("labels") > 0))
            .orderBy("field_id").collect()
        )


def load_catalog(docs: DataFrame) -> Catalog:
    """Parse the catalog documents once.

    The accepted registers (tens per model) are collected and rebuilt as a
    local table, so every job, batch or streaming, joins a plain small
    relation that Spark broadcasts without re-parsing the documents.
    """
    parsed = registers(docs)
    rows = sorted(parsed.collect(), key=lambda r: (r["model"], r["name"]))
    schema = T.StructType(parsed.schema.fields + [T.StructField("reg_id", T.IntegerType(), False)])
    # a dense integer id per (model, register) keeps grouping keys narrow in the per-poll jobs
    regs = docs.sparkSession.createDataFrame(
        [tuple(r) + (i,) for i, r in enumerate(rows)], schema
    ).cache()
    return Catalog(
        registers=regs,
        status_fields=status_fields(regs).cache(),
        field_defs=status_field_defs(regs).cache(),
        rejects=rejects(docs),
    )
