"""The corpus operators against brute force, exact round trips and held-out accuracy, on small made-up rows."""

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
import tiktoken
import xxhash
from pyspark.sql import functions as F

from regfleet.llm import (
    byte_bpe,
    exact_dedup,
    fingerprints,
    language,
    mixing,
    near_duplicates,
    quality,
    sharding,
    url_filter,
    warc,
)
from regfleet.llm.components import components

DOCS = "doc_id long, text string, source string, shard string, turn string"


def prose(seed, n=60, words="the of and to in is that it was for on are with as his they at be this from".split()):
    return " ".join(random.Random(seed).choices(words, k=n))


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up documents with nulls, blanks, copies, a repeated row, a long text and columns of clashing names."""
    rows = [(i, prose(i), "ab"[i % 2], "x", "y") for i in range(60)]
    rows += [(60, None, None, None, None), (61, "", "a", "x", "y"), (62, " \n\t", "a", "x", "y"),
             (63, prose(1).replace(" ", "  "), "a", "x", "y"), (64, "Żółw 漢字 😀 don't", "b", "x", "y"),
             (65, prose(9, 20_000), "b", "x", "y"), (2, prose(2), "a", "x", "y"), (2, prose(2), "a", "x", "y"),
             (None, "no id", "a", "x", "y")]
    return spark.createDataFrame(rows, DOCS).repartition(5).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


@pytest.fixture(scope="module")
def ranks():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def test_shards_hold_all_rows_evenly_and_without_gaps(docs, empty):
    rows = sharding.shard_rows(docs, 7).collect()
    assert Counter(r.text for r in rows) == Counter(r.text for r in docs.collect())
    by_shard = {}
    for r in rows:
        by_shard.setdefault(r.shard, []).append(r.slot)
    assert all(sorted(slots) == list(range(len(slots))) for slots in by_shard.values())
    assert sorted(map(len, by_shard.values())) == [9, 10, 10, 10, 10, 10, 10]
    assert sharding.shard_rows(empty, 3).count() == 0


def test_hypergeometric_draws_follow_their_law(spark):
    n = 4000
    drawn = spark.range(n).select(sharding.hypergeometric(
        F.lit(50).cast("long"), F.lit(20).cast("long"), F.lit(10).cast("long"), (F.col("id") + 0.5) / n).alias("x"))
    found = Counter(r.x for r in drawn.collect())
    from math import comb
    for k in range(11):
        assert abs(found[k] / n - comb(20, k) * comb(30, 10 - k) / comb(50, 10)) < 1 / n + 1e-9


def test_communication_matrix_adds_up(spark):
    counts = {0: 5, 1: 0, 2: 1000, 5000: 17}
    rows = sharding.communication_matrix(spark.createDataFrame(list(counts.items()), "source long, n long"), 4, 3).collect()
    assert {r.source: sum(r.to_shards) for r in rows} == counts
    assert sorted(map(sum, zip(*(r.to_shards for r in rows), strict=True))) == [255, 255, 256, 256]


@pytest.mark.parametrize("lap", [1000, 20])
def test_mix_stays_within_a_block_of_the_ideal(spark, lap):
    sizes, weights = {"=a": 600, "=b": 300, "=c": 60, "=d": 40}, {"a": 5.0, "b": 3.0, "c": 1.5, "d": 0.5}
    weight = F.create_map(*[F.lit(x) for pair in weights.items() for x in pair])[F.col("source")]
    sources, laps = mixing.plan_laps(spark.createDataFrame(list(sizes.items()), "name string, bytes long"), weight, 5, lap)
    blocks = sources.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    turns = mixing.take_turns(blocks, laps).collect()
    order = [r.name for r in sorted(turns, key=lambda r: r.turn)]
    assert sorted(r.turn for r in turns) == list(range(200))
    left, ideal, done = {k: n / 5 for k, n in sizes.items()}, Counter(), Counter()
    for name in order:
        time = 1.0
        while time > 1e-9:  # the ideal flow, with the rates of used-up sources shared out
            active = {k: weights[k[1:]] for k in left if left[k] > 1e-9}
            step = min([time, *(left[k] * sum(active.values()) / w for k, w in active.items())])
            for k, w in active.items():
                flow = step * w / sum(active.values())
                left[k] -= flow
                ideal[k] += flow
            time -= step
        done[name] += 1
        assert all(abs(done[k] - ideal[k]) < 1 + 1e-6 for k in sizes)


def test_mix_keeps_every_document(docs, empty):
    mixed = mixing.mix_sources(docs, block_bytes=5000)
    assert Counter(r.text for r in mixed.collect()) == Counter(r.text for r in docs.collect())
    assert dict(mixed.dtypes)["turn"] == "bigint"
    assert mixing.mix_sources(empty).count() == 0


def test_quality_draw_keeps_prose_and_drops_junk(spark, empty):
    rows = [(i, prose(i), "a", "x", "y") for i in range(200)]
    rows += [(1000 + i, prose(i).replace(" ", "$$$ "), "a", "x", "y") for i in range(60)] + [(2000, None, None, None, None)]
    good = spark.createDataFrame([(i,) for i in range(0, 200, 2)] + [(None,)], "doc_id long")
    drawn = quality.resample(spark.createDataFrame(rows, DOCS), good).collect()
    assert {r.doc_id for r in drawn if r.kept} == {*range(200), 2000}
    assert quality.resample(empty, good).count() == 0


def test_kth_largest(spark):
    values = [random.Random(1).gauss(0, 1) for _ in range(500)] + [2.5] * 40
    df = spark.createDataFrame([(v,) for v in values], "v double")
    for k in (7, 60):  # within the ties, and below them
        assert quality.kth_largest(df, "v", k, bins=8) == sorted(values)[-k]
    assert quality.kth_largest(df, "v", 0) == float("inf")
    assert quality.kth_largest(df, "v", 540) == float("-inf")


def test_languages_of_held_out_documents(spark, small, docs, empty):
    given = spark.read.parquet(f"{small}/documents.parquet").select("doc_id", "text", "lang")
    model = language.train(given.where(~language.held_out("doc_id")))
    named = language.identify(given.where(language.held_out("doc_id")), model).collect()
    assert sum(r.lang == r.lang_pred for r in named) >= 0.95 * len(named)
    odd = {r.doc_id: (r.lang_pred, r.score) for r in language.identify(docs, model).collect()}
    assert odd[60] == odd[61] == odd[62] == ("und", 0.0)
    untrained = language.train(given.where("false"))
    assert {r.lang_pred for r in language.identify(docs, untrained).collect()} == {"und"}
    assert language.identify(empty, model).count() == 0


def test_fingerprints_estimate_generalised_jaccard():
    sampler, errors = fingerprints.Sampler(), []
    vocabulary = [f"w{i}" * (1 + i % 4) for i in range(300)]
    for seed in range(40):
        a, b = prose(seed, 400, vocabulary), prose(seed, 200, vocabulary) + " " + prose(-seed - 1, 200, vocabulary)
        x, y = ({w: n * len(w) for w, n in Counter(t.split()).items()} for t in (a, b))
        both = x.keys() | y.keys()
        real = sum(min(x.get(w, 0), y.get(w, 0)) for w in both) / sum(max(x.get(w, 0), y.get(w, 0)) for w in both)
        errors.append(fingerprints.likeness(sampler.sign(a), sampler.sign(b)) - real)
    assert abs(np.mean(errors)) < 0.03 and np.abs(errors).max() < 0.25
    assert fingerprints.Sampler(most=50, chunk=7).sign(a) == sampler.sign(a)


def test_edits_take_the_beginning_of_the_next_document(spark, docs, empty):
    rows = sorted({(-1 if r.doc_id is None else r.doc_id, r.text or "") for r in docs.where("doc_id != 2").collect()})
    want = {i: hashlib.sha256((t[:len(t) - len(t) // 2] + n[:len(t) // 2]).encode()).hexdigest()
            for (i, t), (_, n) in zip(rows, rows[1:] + rows[:1], strict=True)}
    for parts in (1, 9):
        got = fingerprints.compare_with_edits(docs.where("doc_id != 2"), parts).collect()
        assert {r.doc_id: r.edited_sha256 for r in got} == want
    assert fingerprints.compare_with_edits(docs).count() == docs.count()
    assert fingerprints.compare_with_edits(empty).count() == 0


def test_simhash_is_the_majority_of_shingle_hashes():
    for text in ("", " \t", "One", "a b", "The cat sat on THE mat the cat sat on", prose(3)):
        words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if c.isascii() else c for c in text))
        shingles = [" ".join(words[k:k + 3]) for k in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert near_duplicates.simhash(text, 3) % 2**64 == want


def test_close_links_join_what_brute_force_joins(spark):
    rng = np.random.default_rng(5)
    values = rng.integers(0, 2**63, 400, np.uint64)
    for _ in range(3):  # chains of copies with some bits turned over, and a dense group
        turned = np.bitwise_or.reduce(np.uint64(1) << rng.integers(0, 64, (3, 200), np.uint64))
        values = np.concatenate([values, rng.choice(values, 200) ^ turned, values[:1] ^ (np.uint64(1) << rng.integers(
            0, 64, 40, np.uint64))])
    values = np.unique(values)
    group, before = np.arange(len(values)), None
    while before is None or (group != before).any():
        before = group
        group = np.array([group[np.bitwise_count(values ^ v) <= 3].min() for v in values])
    want = {(int(v), int(values[g])) for v, g in zip(values.view(np.int64), group, strict=True) if (group == g).sum() > 1}
    df = spark.createDataFrame([(int(v),) for v in values.view(np.int64)], "fingerprint long")
    got = {r.node: r.root for r in components(near_duplicates.close_links(df, 3)).collect()}
    assert got and all(node > root for node, root in got.items())
    got |= {root: root for root in got.values()}
    assert got.keys() == {v for v, _ in want}
    roots = {}
    for v, g in want:
        roots.setdefault(g, set()).add(got[v])
    assert all(len(r) == 1 for r in roots.values()) and len({min(r) for r in roots.values()}) == len(roots)


def test_near_groups_of_odd_documents(docs, empty):
    groups = {r.doc_id: r.component_id for r in near_duplicates.near_groups(docs).collect()}
    assert groups[60] == groups[61] == groups[62] == 60 and groups[63] == 1
    assert near_duplicates.drop_near_duplicates(docs).columns == docs.columns
    assert near_duplicates.near_groups(empty).count() == 0


@pytest.mark.parametrize("most_bytes", [1, 64 << 20])
def test_copy_groups_match_brute_force(docs, empty, monkeypatch, most_bytes):
    monkeypatch.setattr(exact_dedup, "MOST_BYTES", most_bytes)
    want = {}
    for r in docs.collect():
        key = re.sub(r"[\x20\x09-\x0D]", "", r.text or "")
        want.setdefault(key, []).append((-len(r.text or ""), r.doc_id is None, r.doc_id or 0, r.doc_id))
    got = exact_dedup.copy_groups(docs).collect()
    assert len(got) == docs.count() and sum(r.kept for r in got) == len(want)
    digests = {hashlib.sha256(k.encode()).hexdigest(): (min(v)[3], len(v)) for k, v in want.items()}
    assert all(digests[r.text_sha256] == (r.keep_id, r.group_size) for r in got)
    assert exact_dedup.drop_copies(docs).count() == len(want)
    assert exact_dedup.copy_groups(empty).count() == 0


def test_trie_splits_edges():
    root = exact_dedup.Node(b"")
    words = [b"romane", b"romanus", b"rom", b"rubens", b"", b"romane"]
    ends = [exact_dedup.insert(root, word, [i]).owner for i, word in enumerate(words)]
    assert ends[5] == [0] and dict(exact_dedup.owners(root)) == {w: [i] for i, w in enumerate(words[:5])}


def test_longest_rule_decides(spark):
    rules = [("allow", "org/"), ("block", "a.org/x/"), ("allow", "a.org/x/y1"), ("block", "com/"), ("allow", "com/")]
    want = {
        "http://a.org/": ("org/", "allow"), "https://B.A.ORG/x/": ("a.org/x/", "block"), "http://a.org/x": ("org/", "allow"),
        "http://a.org/x/y12?q=/": ("a.org/x/y1", "allow"), "http://ba.org/x/": ("org/", "allow"),
        "http://com/#": ("com/", "block"), "http://a.org": (None, "allow"), "a.org/x/": (None, "allow"), None: (None, "allow"),
    }
    pages = spark.createDataFrame([(u, "kept", 1) for u in want], "url string, extra string, rule int")
    assert {r.url: (r.rule, r.verdict) for r in url_filter.judge_urls(pages, rules).collect()} == want
    with pytest.raises(ValueError, match="5 rules"):
        url_filter.judge_urls(pages, rules, most_rules=4)


def test_token_ids_equal_those_of_the_reference_library(docs, empty, ranks):
    tokens = {token: rank for rank, token in enumerate(byte_bpe.ranked_tokens(ranks))}
    library = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT, mergeable_ranks=tokens, special_tokens={})
    for r in byte_bpe.decode(byte_bpe.encode(docs, ranks), ranks).collect():
        assert r.token_ids == library.encode_ordinary(r.text or "")
        assert bytes(r.decoded) == (r.text or "").encode()
    assert byte_bpe.encode(empty, ranks).count() == 0


def test_new_letters_are_split_as_by_the_reference_library(ranks):
    codec = byte_bpe.Codec(ranks)
    library = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT, special_tokens={},
                                mergeable_ranks={token: rank for rank, token in enumerate(codec.tokens)})
    for first in {*re.findall(r"(.)-", byte_bpe.late_letters()), "\u088f", "é", "漢"}:
        text = f"a{first}b {first}{first}1!{first} 'll"
        assert codec.encode(text).tolist() == library.encode_ordinary(text)
    codec.encode("x" * 10_000 + " word")
    assert " word" in codec.known and max(map(len, codec.known)) <= byte_bpe.LONGEST


def test_bundles_read_back_what_was_written(spark):
    page, short = "<p>é</p>" * 200, "<p>short</p>"
    rows = [(1, "http://a/\r\nX: y", page), (2, None, page), (3, "http://a/é", short), (4, "http://b/", short),
            (5, "http://c/", None), (None, "http://d/", page), (6, "http://e/", "x" * 3_000_000)]
    index = warc.write_bundles(spark.createDataFrame(rows, "page_id long, url string, html string").repartition(2))
    got = {r.page_id: tuple(r)[1:] for r in warc.read_bundles(index).collect()}
    for i, _, html in rows:
        data = (html or "").encode()
        refers = 2 if html == page and i != 2 else None
        assert got[i] == (len(data), hashlib.sha1(data).hexdigest(), "revisit" if refers else "response", refers)
    places = [r.asDict() for r in index.collect()]
    for place in places:
        assert next(warc.parse(warc.read_record(place)))["page_id"] == place["page_id"]
    store, path = warc.fs.FileSystem.from_uri(places[0]["bundle"])
    with store.open_input_file(path) as bundle:
        assert (places[0]["frame_at"], places[0]["frame_bytes"]) in warc.read_seek_table(bundle)
    assert warc.read_bundles(warc.write_bundles(spark.createDataFrame([], "page_id long, url string, html string"))).count() == 0
