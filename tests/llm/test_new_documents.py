"""Target sampling, filling in the middle and masking, against plain versions, on small made-up documents."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from regfleet.llm import fill_in_middle, privacy, target_sampling

WORDS = "the of and to in is that it Was FOR été 漢字 x9 don't re-do".split()
COLUMNS = "doc_id long, text string, n string, Score string, spans string"


def prose(seed, n):
    return " ".join(random.Random(seed).choices(WORDS, k=n))


@pytest.fixture(scope="module")
def docs(spark):
    """Texts with nulls, blanks, copies, a repeated row, a long text and columns of clashing names."""
    texts = [prose(i, 5 + i) for i in range(70)] + [None, "", " \n", prose(1, 30_000), "a" * 50_000, "<P>x", "😀" * 30]
    rows = [(i, text, "x", "y", "z") for i, text in enumerate(texts)]
    rows += [(5, prose(5, 10), "x", "y", "z")] * 2 + [(None, prose(3, 40), None, None, None), (-7, prose(3, 40), "x", "y", "z")]
    return spark.createDataFrame(rows, COLUMNS).repartition(5).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], COLUMNS)


# ---- target sampling

def test_radix_ranks_are_those_of_a_sort(spark):
    rng = random.Random(4)
    values = [(rng.choice([-3, 0, 7, 2**40]), rng.choice([rng.randrange(-2**63, 2**63), 5])) for _ in range(3000)]
    rows = spark.createDataFrame(values, "a long, b long").repartition(7).cache().withColumn(
        "id", F.monotonically_increasing_id())
    ranks = target_sampling.radix_ranks(rows, "id", [F.col("a"), F.col("b")])
    got = rows.join(ranks, "id").orderBy("rank").collect()
    assert [r["rank"] for r in got] == list(range(1, 3001))
    assert [(r["a"], r["b"]) for r in got] == sorted(values)


def features(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def test_draw_matches_a_plain_version(spark, docs, empty):
    target = spark.createDataFrame([("the it été",), (None,), (prose(2, 50),)], "text string")
    rows = docs.collect()
    raw, wanted = Counter(), Counter()
    for counts, texts in ((raw, [r.text for r in rows]), (wanted, [r.text for r in target.collect()])):
        for text in texts:
            counts.update(zlib.crc32(w.encode()) % 10_000 for w in features(text))
    total, aimed = sum(raw.values()), sum(wanted.values())

    def score(row):
        found = [zlib.crc32(w.encode()) % 10_000 for w in features(row.text)]
        gains = [math.floor(1000 * math.log((wanted[b] + 1) * (total + 10_000) / ((raw[b] + 1) * (aimed + 10_000)))) for b in found]
        weight = sum(gains) // len(gains) if gains else 0
        h = int(hashlib.sha256(f"2024:{'' if row.doc_id is None else row.doc_id}".encode()).hexdigest()[:8], 16)
        return len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))

    expected = [(row.doc_id, *score(row)) for row in rows]
    able = sorted((-s, -2**63 if i is None else i) for i, n, _, s in expected if n >= 20)
    got = target_sampling.resample(docs, target)
    assert got.columns == ["doc_id", "text", "n", "spans", "n_features", "weight", "score", "rank"]
    found = got.collect()
    assert Counter((r.doc_id, r.n_features, r.weight, r.score) for r in found) == Counter(expected)
    drawn = sorted((r["rank"], -r.score, -2**63 if r.doc_id is None else r.doc_id) for r in found if r["rank"])
    assert drawn == [(i + 1, *key) for i, key in enumerate(able[:len(able) // 10])] and len(drawn) > 4
    assert target_sampling.resample(empty, target).count() == 0
    assert target_sampling.resample(docs, empty, longest=2).count() == len(rows)


# ---- filling in the middle

def rearranged(doc_id, text):
    text = text or ""
    units = re.findall("[A-Za-z]+|[^A-Za-z]", text)
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * i:8 * i + 8], 16) for i in range(4)]
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return doc_id, len(units), "plain", None, None, text
    if h[3] % 100 < 20:
        return doc_id, len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return doc_id, len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_texts_are_cut_as_by_a_plain_version_and_come_back(docs, empty):
    cut = fill_in_middle.rearrange(docs)
    rows = cut.withColumn("back", fill_in_middle.restored(F.col("form"), F.col("output"))).collect()
    assert Counter((r.doc_id, r.n, r.form, r.prefix_chars, r.middle_chars, r.output) for r in rows) == Counter(
        rearranged(r.doc_id, r.text) for r in docs.collect())
    assert {r.form for r in rows} == {"plain", "psm", "spm"}
    assert all(r.back == (r.text or "") for r in rows)
    assert fill_in_middle.rearrange(empty).count() == 0


# ---- personal data. All of it is made up for these tests.

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def plain_spans(text):
    found = []
    for place, (kind, pattern) in enumerate(PLAIN.items()):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            if {"email": True, "ip": kind == "ip" and all(int(x) <= 255 for x in m[0].split(".")),
                    "card": 14 <= len(digits) <= 19 and luhn(digits), "phone": 10 <= len(digits) <= 15}[kind]:
                found.append((m.start(), place, kind, m.end()))
    return [(kind, start, end) for start, _, kind, end in sorted(found)]


def odd_texts():
    """Made-up addresses and numbers between signs that could confuse the search."""
    rng = random.Random(8)
    parts = ["a.b@c.example", "x@y", "_z@q.example.org", "@", ".", "-", " ", "  ", "+", "1.2.3.4", "300.1.2.3.4", "001.02.3.255",
             "4465758382889437", "4465 7583-8288 9437", "5", "12", "+1 (555) 010-2233", "+49.30", "漢😀", "word", "_", "\n", "0", ")"]
    return ["".join(rng.choices(parts, k=rng.randrange(1, 40))) for _ in range(600)]


def test_personal_data_is_found_as_by_plain_patterns(spark, empty):
    texts = [*odd_texts(), None, "", "7" * 30_000, "a." * 4_000, "a@b" + ".c" * 20_000, "1.1.1.1 " * 3000 + "end"]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string").repartition(8)
    for r in privacy.sanitize(rows).collect():
        assert [tuple(s) for s in r.spans if s.kind != privacy.TERM] == plain_spans(r.text or ""), r.text
    assert privacy.sanitize(empty).count() == 0


def test_terms_that_give_a_person_away_are_masked_everywhere(spark):
    """Zorba's name stands with one address only; Monday with all sorts of texts; copies are no evidence."""
    rng = random.Random(1)

    def fill():
        return " ".join(rng.choices(["this", "that", "more", "less", "then", "when"], k=12))

    texts = [f"{fill()} Zorba wrote z@made.example on Monday {fill()}" for _ in range(5)]
    texts += [f"{fill()} ask Zorba"] + [f"{fill()} on Monday {fill()}" for _ in range(60)]
    texts += ["by Copied at c@made.example" + " now" * 30] * 9
    rows = spark.createDataFrame([(i, t, None, None, None) for i, t in enumerate(texts)], COLUMNS)
    got = {r.text: r for r in privacy.sanitize(rows).collect()}
    assert got[texts[0]].clean_text == texts[0].replace("Zorba", "[term]").replace("z@made.example", "[email]")
    assert got[texts[5]].clean_text == texts[5].replace("Zorba", "[term]")
    assert got[texts[5]].spans[0].asDict() == {"kind": "term", "start": texts[5].index("Zorba"), "end": len(texts[5])}
    assert got[texts[6]].clean_text == texts[6] and not got[texts[6]].spans
    assert got[texts[-1]].clean_text == texts[-1].replace("c@made.example", "[email]")


def test_overlapping_spans_have_one_mark(spark):
    row = privacy.sanitize(spark.createDataFrame([(1, "é +4465758382889437 é")], "doc_id long, text string")).first()
    assert [s.kind for s in row.spans] == ["card"] and row.clean_text == "é +[card] é"
