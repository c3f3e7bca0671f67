"""Corpus operators against brute force. All rows are made up for the tests."""

from __future__ import annotations

import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tradeflow.llm import fertility, line_dedup, minhash, mixing, shard_shuffle, url_filter, vector_topk

PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
WORDS = [a + b for a in ("ka", "lo", "mi", "re", "su", "ta") for b in ("n", "r", "sta", "vel", "dor", "ming")]


def sentence(rng: random.Random, words: int) -> str:
    return " ".join(rng.choice(WORDS) for _ in range(words))


def components(ids, linked) -> dict:
    """The smallest id that each id reaches, by comparing all pairs."""
    root = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a in ids:
            for b in ids:
                if linked(a, b) and root[a] != root[b]:
                    root[a] = root[b] = min(root[a], root[b])
                    changed = True
    return root


def test_near_duplicates_equal_brute_force(spark):
    rng = random.Random(5)
    texts: dict[int, str | None] = {}
    for base in range(12):
        words = sentence(rng, rng.randint(4, 120)).split()
        for copy in range(5):
            changed = [rng.choice(WORDS) if rng.random() < 0.02 * copy else w for w in words]
            texts[10 * base + copy] = " ".join(changed).upper() if copy == 1 else "\n".join(changed)
    texts |= {200: "", 201: None, 202: " \t\n", 203: "one", 204: "One", 205: sentence(rng, 30_000)}
    sets = {}
    for i, text in texts.items():
        words = (text or "").lower().split()
        sets[i] = {tuple(words[at:at + 5]) for at in range(max(len(words) - 4, 1))} if words else set()
    want = components(list(texts), lambda a, b: sets[a] and sets[b] and (
        100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])))
    docs = spark.createDataFrame([*texts.items(), (None, "no id"), (203, "one")], "doc_id bigint, text string")
    found = minhash.near_duplicates(docs.withColumn("component_id", F.lit("clash"))).collect()
    assert len(found) == len(texts) + 2
    for row in found:
        if row.doc_id is None:
            assert row.kept and row.component_id is None
        else:
            assert (row.n_shingles, row.component_id) == (len(sets[row.doc_id]), want[row.doc_id])
            assert row.kept == (row.doc_id == want[row.doc_id])
    assert minhash.near_duplicates(docs.limit(0)).count() == 0


def test_a_large_family_of_near_copies_loses_no_link(spark):
    """Texts around one original, of which a part is linked only in steps or not at all."""
    rng = random.Random(11)
    base = sentence(rng, 150).split()
    texts = {}
    for i in range(400):
        rate = rng.choice([0.01, 0.03, 0.05, 0.06, 0.08])
        words = [rng.choice(WORDS) if rng.random() < rate else w for w in (texts[i - 1] if i % 7 == 1 else base)]
        texts[i] = words
    sets = {i: {tuple(w[at:at + 5]) for at in range(len(w) - 4)} for i, w in texts.items()}
    want = components(list(texts), lambda a, b: 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]))
    assert 20 < len(set(want.values())) < 380
    docs = spark.createDataFrame([(i, " ".join(w)) for i, w in texts.items()], "doc_id bigint, text string")
    assert {r.doc_id: r.component_id for r in minhash.near_duplicates(docs).collect()} == want


def edits(a: str, b: str) -> int:
    line = list(range(len(b) + 1))
    for i, x in enumerate(a):
        last, line[0] = line[0], i + 1
        for j, y in enumerate(b):
            last, line[j + 1] = line[j + 1], min(line[j + 1] + 1, line[j] + 1, last + (x != y))
    return line[-1]


def test_repeated_lines_equal_brute_force(spark):
    rng = random.Random(8)
    lines = []
    for _ in range(8):
        line = sentence(rng, rng.randint(14, 20))
        for changes in (0, 0, 1, 2, 2, 3, 4):
            copy = list(line)
            for _ in range(changes):
                at = rng.randrange(len(copy))
                copy[at:at + rng.randint(0, 1)] = rng.choice(["", "é", "x"])
            lines.append("".join(copy))
    rng.shuffle(lines)
    lines += ["short", "short", "", *["a line of five words"] * 3, "a line of five word", "only four words here",
              "only four words here", *["\u6bcf\u4e2a\u5b57\u7b97\u4e00\u4e2a\u8bcd"] * 2]
    docs = {i: "\n".join(lines[i::9]) for i in range(9)} | {20: None, 21: "", 22: lines[0] + "\n" + lines[0]}
    places = {(i, n): line for i, text in docs.items() if text is not None for n, line in enumerate(text.split("\n"))}
    long = sorted(p for p, line in places.items() if len(line) >= line_dedup.LEAST_CHARS)
    near = {(a, b) for a in long for b in long if edits(places[a], places[b]) <= line_dedup.MAX_EDITS}
    exact = sorted(p for p, line in places.items() if len(line) < line_dedup.LEAST_CHARS and (
        len(line.split()) >= 5 or "\u6bcf" in line))
    near |= {(a, b) for a in exact for b in exact if places[a] == places[b]}
    first = components(long + exact, lambda a, b: (a, b) in near)
    assert sum(first[p] != p for p in exact) == 3
    table = spark.createDataFrame([(i, t, "x") for i, t in docs.items()], "doc_id bigint, text string, n_lines string")
    found = {r.doc_id: r for r in line_dedup.drop_repeated_lines(table).collect()}
    for i, text in docs.items():
        kept = [line for (doc, n), line in places.items() if doc == i and first.get((doc, n), (doc, n)) == (doc, n)]
        assert found[i].text == (None if text is None else "\n".join(kept))
        assert found[i].n_repeated == (0 if text is None else text.count("\n") + 1 - len(kept))
    assert line_dedup.drop_repeated_lines(table.limit(0)).count() == 0


def test_top_k_equals_brute_force(spark):
    rng = np.random.default_rng(2)
    vectors = {i: rng.normal(0, 0.4, 8).tolist() for i in range(300)}
    vectors |= {i: vectors[7] for i in range(300, 320)}  # ties
    odd = [(400, None), (401, [1.0] * 7 + [None]), (402, [float("nan")] * 8), (403, []), (None, [1.0] * 8)]
    table = spark.createDataFrame([*vectors.items(), *odd], "vec_id bigint, embedding array<double>")
    found = defaultdict(list)
    for r in vector_topk.top_k(table, table.where("vec_id % 50 = 0"), 5).orderBy("query_id", "rank").collect():
        found[r.query_id].append((r.vec_id, r.score))
    whole = {i: np.floor(256 * np.array(v)).astype(int) for i, v in vectors.items()}
    for query in range(0, 320, 50):
        scores = sorted((-int(whole[query] @ v), i) for i, v in whole.items() if i != query)[:5]
        assert found[query] == [(i, -s) for s, i in scores]
    few = table.where("vec_id < 3")
    assert vector_topk.top_k(few, few.where("vec_id = 0"), 5).count() == 2
    assert vector_topk.top_k(table.limit(0), table.limit(0), 5).count() == 0


def test_repeated_vector_rows_count_once(spark):
    rng = np.random.default_rng(3)
    rows = [(i, rng.normal(0, 0.4, 8).tolist()) for i in range(40)]
    once = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    # The second row of id 1 has another, larger vector.
    again = spark.createDataFrame([*rows, *rows[:10] * 3, (1, [9.0] * 8)], once.schema)
    want = sorted(vector_topk.top_k(once, once.where("vec_id < 3"), 5).collect())
    assert len(want) == 15
    assert sorted(vector_topk.top_k(once, again.where("vec_id < 3"), 5).collect()) == want
    assert sorted(vector_topk.top_k(again, again.where("vec_id < 3"), 5).collect()) == want


def test_long_vectors_take_part(spark):
    vectors = {0: [1.0, 1.0], 1: [1e8, 0.0], 2: [1.0, -3e8], 3: [1e30, 1e30], 4: [-1e30, 1.0], 5: [2.0, 2.0], 6: [3e25, 0.0]}
    rows = spark.createDataFrame(list(vectors.items()), "vec_id bigint, embedding array<double>")
    found = {(r.query_id, r.vec_id): (r["rank"], r.score) for r in vector_topk.top_k(rows, rows, k=6).collect()}
    whole = {i: [int(256 * x) for x in v] for i, v in vectors.items()}
    limit = vector_topk.MOST_SCORE
    for query in vectors:
        scores = {i: max(-limit, min(limit, sum(a * b for a, b in zip(whole[query], whole[i])))) for i in vectors if i != query}
        best = sorted(scores, key=lambda i: (-scores[i], i))
        assert [found[query, i] for i in best] == [(rank, scores[i]) for rank, i in enumerate(best, 1)]


@pytest.mark.parametrize("rows", [0, 5, 1003])
def test_shards_have_exact_sizes_and_slots(spark, rows):
    table = spark.range(rows).withColumn("shard", F.lit("clash"))
    shards = defaultdict(list)
    for r in shard_shuffle.shuffle_into_shards(table, "id", 16).collect():
        shards[r.shard].append(r.slot)
    assert sum(map(len, shards.values())) == rows
    assert all(sorted(s) == list(range(len(s))) and len(s) in (rows // 16, rows // 16 + 1) for s in shards.values())


def test_hypergeometric_draws_have_the_right_frequencies():
    rng = np.random.default_rng(0)
    drawn = Counter(shard_shuffle.draw_hypergeometric(rng, 3, 5, 4) for _ in range(20_000))
    for hits, chance in enumerate((5, 30, 30, 5)):
        assert abs(drawn[hits] / 20_000 - chance / 70) < 0.015
    large = [shard_shuffle.draw_hypergeometric(rng, 10**10, 15 * 10**10, 10**6) for _ in range(200)]
    assert abs(np.mean(large) - 62_500) < 100


def test_mix_meets_its_limit_and_reads_everything(spark):
    sizes = {"big": 900, "mid": 300, "small": 30, None: 10}
    docs = spark.createDataFrame([(f"{s}{i}", s, "a b c d") for s, n in sizes.items() for i in range(n)],
                                 "doc_id string, source string, text string")
    found = mixing.mix_sources(docs, max_repeats=4.0).collect()
    times = Counter(r.doc_id for r in found)
    assert len(times) == sum(sizes.values()) and max(times.values()) == 4
    tokens = Counter()
    for r in found:
        tokens[r.source] += r.tokens
    exponent = 1 - np.log(4) / np.log(90)
    for source, size in sizes.items():
        assert tokens[source or ""] == pytest.approx(3600 * (size / 900) ** exponent, abs=5)
    half = mixing.mix_sources(docs, budget=2000).agg(F.sum("tokens")).first()[0]
    assert abs(half - 2000) < 20
    assert mixing.mix_sources(docs.limit(0)).count() == 0
    flat = mixing.mix_sources(docs, entropy=float(np.log(4)) - 1e-6, budget=2000).groupBy("source").agg(F.sum("tokens"))
    assert all(abs(r[1] - 500) < 20 for r in flat.collect())


def test_url_rules_and_held_out_accuracy(spark):
    known = url_filter.labelled_urls(spark)
    held_out = F.pmod(F.hash("name"), F.lit(5)) == 0  # no site is in both parts
    model = url_filter.train(known.where(~held_out))
    judged = url_filter.judge_urls(known.where(held_out), [], model)
    right = judged.groupBy("label").agg(F.avg(((F.col("verdict") == "block") == (F.col("label") == 1)).cast("int")))
    assert all(share > 0.9 for _, share in right.collect())
    rules = [("block", "net", "/"), ("allow", "example.net", "/en/")]
    urls = {"http://A.Example.NET/en/1?q#f": ("a.example.net", "/en/1", "example.net/en/", "allow"),
            "http://example.net/de": ("example.net", "/de", "net/", "block"), "http://net?x": ("net", "", None, None),
            "http://xnet/": ("xnet", "/", None, None), None: ("", "", None, "allow"), "no scheme": ("", "", None, "allow")}
    found = url_filter.judge_urls(spark.createDataFrame([(u,) for u in urls], "url string"), rules, model).collect()
    for r in found:
        host, path, rule, verdict = urls[r.url]
        assert (r.host, r.path, r.rule) == (host, path, rule) and verdict in (None, r.verdict)


def test_quality_counts_and_verdicts(spark):
    rng = random.Random(4)
    good = {i: sentence(rng, rng.randint(60, 300)) for i in range(80)}
    junk = {100: " ".join(w + "%%%" for w in good[3].split()), 101: "same three words " * 40, 102: "few words",
            103: None, 104: "", 105: " ".join(good[5].split()[:60]) + "\ndup line #\ndup line #"}
    docs = spark.createDataFrame([(i, t, "xx") for i, t in (good | junk).items()], "doc_id bigint, text string, lang string")
    found = {r.doc_id: r for r in fertility.judge_quality(docs, PIECES).collect()}
    assert all(found[i].kept for i in good)
    assert not any(found[i].kept for i in (100, 101, 102, 103, 104))
    assert found[101].n_repeat_words == 120 and found[101].base_failed
    assert (found[105].n_dup_lines, found[105].n_symbols, found[105].n_words) == (1, 2, 66)
    assert (found[102].word_chars, found[103].n_words) == (8, 0)
    assert fertility.judge_quality(docs.limit(0), PIECES).count() == 0


def test_copies_of_one_text_leave_the_quality_bands_alone(spark):
    rng = random.Random(6)
    texts = [sentence(rng, rng.randint(60, 300)) for _ in range(80)]
    docs = spark.createDataFrame([(i, t, "xx") for i, t in enumerate(texts + texts[:1] * 400)],
                                 "doc_id bigint, text string, lang string")
    assert fertility.judge_quality(docs, PIECES).where("not kept").count() == 0
