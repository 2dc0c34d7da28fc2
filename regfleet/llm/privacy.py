"""Finding and masking of personal data, and of terms that give it away."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regfleet.llm.common import bind, packed, staged, unpacked
from regfleet.operators.util import small_broadcast

# A search never starts inside a run that could not begin a match further left, and gives back
# nothing that it took; so its time grows with the text alone, however long its runs are.
LOCAL = "A-Za-z0-9._%+-"
PATTERNS = {
    "email": rf"(?:\G|(?<![{LOCAL}]))[{LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
    "card": r"[0-9](?<![0-9]{2})(?<![0-9][ -][0-9])(?:[ -]?[0-9]){13,18}+(?![ -]?[0-9])",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}

#: What every match contains; texts without it are not searched.
SIGNS = {"email": "@", "ip": ".", "card": "", "phone": "+"}
BYTE = "0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"

#: What follows from co-occurrence is of this kind.
TERM = "term"
KINDS = [*PATTERNS, TERM]

#: Words that can name somebody: with a capital first, or with a digit.
NAME = r"(?<![\p{L}\p{N}])(?:\p{Lu}|\p{L}*+\p{N})[\p{L}\p{N}]++"

#: So many characters on either side of personal data are its surroundings.
NEAR = 60

#: So many sums are made one after the other; see ``sums_before``.
RUN = 1000

SPANS = "array<struct<kind:string,start:bigint,end:bigint>>"


def sums_before(sizes: Column) -> Column:
    """For each number of an array, the sum of those before it.

    Arrays grow by copying, so sums are made within runs and then over the runs.
    """
    def sums(values: Column) -> Column:
        start = F.struct(F.lit(0).cast("long").alias("sum"), F.array().cast("array<bigint>").alias("before"))
        return F.aggregate(values, start, lambda state, size: F.struct(
            (state["sum"] + size).alias("sum"), F.array_append(state["before"], state["sum"]).alias("before")))

    runs = F.transform(F.sequence(F.lit(0), F.floor(F.size(sizes) / RUN).cast("int")),
                       lambda i: sums(F.slice(sizes, i * RUN + 1, F.lit(RUN))))
    return bind(runs, lambda r: F.flatten(F.zip_with(r, sums(F.transform(r, lambda x: x["sum"]))["before"], lambda x, base:
                                                     F.transform(x["before"], lambda before: before + base))))


def matches(text: Column, pattern: str, sign: str = "") -> Column:
    """All matches in a text, each of which has the ``sign``: ``start``, ``end`` (in characters), ``value`` and the text ``before`` and ``after``."""
    none = F.array().cast("array<struct<start:bigint,end:bigint,value:string,before:string,after:string>>")

    def located(gaps: Column, values: Column) -> Column:
        steps = F.zip_with(gaps, values, lambda gap, value: (F.length(gap) + F.coalesce(F.length(value), F.lit(0))).cast("long"))
        return bind(sums_before(steps), lambda begins: F.transform(values, lambda value, i: bind(
            F.get(begins, i) + F.length(F.get(gaps, i)), lambda start: F.struct(
                start.alias("start"), (start + F.length(value)).alias("end"), value.alias("value"),
                F.right(F.get(gaps, i), F.lit(NEAR)).alias("before"), F.left(F.get(gaps, i + 1), F.lit(NEAR)).alias("after")))))

    return F.when(text.contains(sign), bind(F.split(text, pattern), lambda gaps: F.when(F.size(gaps) > 1, bind(
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), lambda values: located(gaps, values)))
        .otherwise(none))).otherwise(none)


def is_valid(kind: str, value: Column) -> Column:
    """Whether a match is what it looks like."""
    digits = F.regexp_replace(value, "[^0-9]", "")
    return {"email": F.lit(True), "ip": value.rlike(rf"^{BYTE}(?:\.{BYTE}){{3}}$"), "card": F.call_function("luhn_check", digits),
            "phone": F.length(digits).between(10, 15)}[kind]


def personal_data(text: Column) -> Column:
    """All addresses, card and phone numbers in a text, by kind: ``kind`` and what ``matches`` says."""
    def of_kind(kind: str, pattern: str) -> Column:
        valid = F.filter(matches(text, pattern, SIGNS[kind]), lambda m: is_valid(kind, m["value"]))
        return F.transform(valid, lambda m: F.struct(
            F.lit(kind).alias("kind"), *[m[name].alias(name) for name in ("start", "end", "value", "before", "after")]))

    return F.concat(*[of_kind(kind, pattern) for kind, pattern in PATTERNS.items()])


def sanitize(docs: DataFrame, most_disclosed: float = 0.9, least_contexts: int = 3) -> DataFrame:
    """Find personal data in every text, and the names and numbers that give it away, and mask both.

    A piece of personal data (say, one email address) is an entity. How much a
    term near it discloses is the pointwise mutual information of the two over
    all different texts, as a share of the entity's own information: 1 if the
    term never stands in a text without the entity. Terms that disclose
    ``most_disclosed`` of some entity are masked in all texts. Fewer than
    ``least_contexts`` different surroundings are no evidence; so copies of
    one passage, however many, count once.

    Adds ``spans`` (``kind``, ``start``, ``end`` in characters, end exclusive;
    by start, then kind in the order of ``KINDS``) and ``clean_text``, with a
    mark like ``[email]`` in place of each span, and one for those that
    overlap. They replace columns of the same name. Null texts count as
    empty. Equal texts have equal spans, whatever their ids.
    """
    text = F.coalesce("row.text", F.lit(""))
    rows = packed(docs).withColumn("text_id", F.md5(text))
    found = disclosing_terms(rows.select("text_id", text.alias("text")), most_disclosed, least_contexts)
    marked = rows.join(small_broadcast(found.withColumnRenamed("text_id", "of")), F.col("text_id") == F.col("of"), "left")
    base = F.transform(personal_data(text), lambda m: F.struct(
        m["kind"].alias("kind"), m["start"].alias("start"), m["end"].alias("end")))
    terms = F.when(F.col("terms").isNotNull(), F.transform(
        F.filter(matches(text, NAME), lambda m: F.array_contains("terms", m["value"])),
        lambda m: F.struct(F.lit(TERM).alias("kind"), m["start"].alias("start"), m["end"].alias("end"))))
    apart = bind(base, lambda b: F.concat(b, F.filter(F.coalesce(terms, F.array().cast(SPANS)), lambda t: ~F.exists(
        b, lambda s: (s["start"] < t["end"]) & (t["start"] < s["end"])))))
    spanned = marked.withColumn("spans", in_order(apart))
    return unpacked(spanned, spans=F.col("spans"), clean_text=masked(text, F.col("spans")))


def in_order(spans: Column) -> Column:
    """Spans by start, then kind."""
    place = F.array(*map(F.lit, KINDS))
    keyed = F.transform(spans, lambda s: F.struct(s["start"].alias("start"), F.array_position(place, s["kind"]), s.alias("span")))
    return F.transform(F.array_sort(keyed), lambda k: k["span"])


def masked(text: Column, spans: Column) -> Column:
    """The text with a mark for every span; of overlapping ones, the first gives the mark."""
    start = F.struct(F.lit(0).cast("long").alias("end"), F.array().cast("array<string>").alias("parts"))

    def step(state: Column, span: Column) -> Column:
        kept = F.substring(text, (state["end"] + 1).cast("int"), (span["start"] - state["end"]).cast("int"))
        return F.struct(F.greatest(state["end"], span["end"]).alias("end"), F.when(
            span["start"] >= state["end"], F.array_append(state["parts"], F.concat(kept, F.lit("["), span["kind"], F.lit("]"))))
            .otherwise(state["parts"]).alias("parts"))

    return F.when(F.size(spans) == 0, text).otherwise(F.aggregate(spans, start, step, lambda state: F.concat(
        F.array_join(state["parts"], ""), F.substring(text, (state["end"] + 1).cast("int"), F.length(text)))))


def disclosing_terms(rows: DataFrame, most_disclosed: float, least_contexts: int) -> DataFrame:
    """The disclosing terms of every text that has any: ``text_id, terms``, from ``text_id, text``."""
    entity = rows.select("text_id", F.explode(personal_data(F.col("text"))).alias("m"))
    names = F.array_union(F.regexp_extract_all("m.before", F.lit(NAME), F.lit(0)),
                          F.regexp_extract_all("m.after", F.lit(NAME), F.lit(0)))
    near = staged(entity.select(
        "text_id", F.xxhash64("m.kind", "m.value").alias("entity"), F.xxhash64("m.before", "m.after").alias("context"),
        names.alias("names")).distinct(), "entities")
    pairs = near.select("entity", "text_id", "context", F.explode("names").alias("term"))
    both = pairs.groupBy("entity", "term").agg(
        F.countDistinct("text_id").alias("n_both"), F.countDistinct("context").alias("contexts")).where(
        F.col("contexts") >= least_contexts).drop("contexts")
    both = staged(both, "entity-terms")
    asked = small_broadcast(both.select("term").distinct())
    held = staged(rows.select("text_id", F.explode(F.array_distinct(
        F.regexp_extract_all("text", F.lit(NAME), F.lit(0)))).alias("term")).join(asked, "term", "left_semi").distinct(), "term-texts")
    n_texts = rows.agg(F.countDistinct("text_id")).first()[0]
    of_entity = near.select("entity", "text_id").distinct().groupBy("entity").agg(F.count(F.lit(1)).alias("n_entity"))
    of_term = held.groupBy("term").agg(F.count(F.lit(1)).alias("n_term"))
    own = F.log(F.lit(float(n_texts)) / F.col("n_entity"))
    mutual = F.log(F.col("n_both") * F.lit(float(n_texts)) / (F.col("n_entity") * F.col("n_term")))
    disclosed = both.join(of_entity, "entity").join(of_term, "term").where(
        (own > 0) & (mutual >= most_disclosed * own)).select("term").distinct()
    disclosed = small_broadcast(staged(disclosed, "disclosing-terms"))  # a frequent term must not gather its texts
    return staged(held.join(disclosed, "term").groupBy("text_id").agg(F.collect_set("term").alias("terms")), "text-terms")
