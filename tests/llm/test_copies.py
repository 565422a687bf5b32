"""Near-duplicates, benchmark passages and repeated strings against brute force."""

import random

import numpy as np
import pytest

from flotaspark.llm import decontaminate, near_dup, repeats, store

RNG = random.Random(8)
WORDS = ["".join(RNG.choice("abcdefghijkl") for _ in range(RNG.randint(2, 9))) for _ in range(900)]


def prose(n):
    return [RNG.choice(WORDS) for _ in range(n)]


def edited(words, n):
    words = list(words)
    for _ in range(n):
        words[RNG.randrange(len(words))] = RNG.choice(WORDS)
    return words


def corpus():
    rows = []
    for size in (4, 9, 40, 90, 300):
        for _ in range(4):
            base = prose(size)
            rows += [base] + [edited(base, RNG.randint(0, 1 + size // 30)) for _ in range(12)]
    passage = prose(60)
    rows += [prose(20) + passage + prose(30) for _ in range(50)]
    texts = [" ".join(r) for r in rows]
    return [*enumerate(texts, 10), (5, None), (6, ""), (7, " \n\t"), (8, "One"), (9, "oNE "),
            (2000, texts[0].upper()), (2001, "x" * 200_000)]


def brute_components(rows, n, percent):
    sets = {}
    for key, text in rows:
        words = (text or "").lower().split()
        sets[key] = {tuple(words[i:i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()
    parent = {k: k for k in sets}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x
    keys = sorted(sets)
    for i, a in enumerate(keys):
        for b in keys[i + 1:]:
            if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                x, y = sorted((find(a), find(b)))
                parent[y] = x
    return {k: (len(sets[k]), find(k)) for k in sets}


@pytest.mark.parametrize("words, percent, blocks", [(3, 85, False), (5, 80, True)])
def test_components_equal_brute_force(documents, monkeypatch, words, percent, blocks):
    if blocks:  # small blocks, so that lists and groups are cut
        monkeypatch.setattr(near_dup, "LIST_BLOCK", 10)
        monkeypatch.setattr(near_dup, "GROUP_BLOCK", 1500)
    rows = corpus()
    got = near_dup.near_duplicates(documents(rows), "doc_id", "text", words, percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == brute_components(rows, words, percent)
    assert len(got) == len(rows)


def test_near_duplicates_of_odd_tables(documents):
    got = near_dup.near_duplicates(documents([(None, "a b"), (1, "a b"), (1, "a b")]), "doc_id", "text")
    assert sorted(map(str, (tuple(r) for r in got.collect()))) == ["(1, 1, 1)", "(1, 1, 1)", "(None, 1, None)"]
    assert near_dup.near_duplicates(documents([]), "doc_id", "text").count() == 0


def test_long_chains_are_one_component(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(70, 80), (80, 70), (90, 90)],
                                  "a long, b long")
    got = {r.node: r.component for r in store.components(links).collect()}
    assert got == {i: 0 for i in range(61)} | {70: 70, 80: 70}


def test_benchmark_passages(spark, documents):
    items = [prose(n) for n in (3, 15, 40, 100)]
    table = spark.createDataFrame([*enumerate(" ".join(w) for w in items), (8, None), (9, "")],
                                  "item_id long, text string")
    rows = [(1, " ".join(prose(50) + items[1] + prose(9)).upper()), (2, "\n".join(items[2])),
            (3, " ".join(edited(items[3], 1) + prose(30))), (4, " ".join(prose(80))),
            (5, " ".join(items[2][:20] + prose(20))), (6, None), (7, ""), (8, " ".join(items[0])),
            (9, " ".join(prose(30_000) + items[1])), (None, " ".join(items[3])), (2, " ".join(items[2]))]
    got = decontaminate.benchmark_matches(documents(rows), "doc_id", "text", table, "item_id", "text")
    found = {(r.doc_id, r.item_id): r.start for r in got.collect()}
    assert found == {(1, 1): 50, (2, 2): 0, (3, 3): 0, (8, 0): 0, (9, 1): 30_000, (None, 3): 0}
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Pandas" not in plan
    for docs, wanted in ((documents([]), table), (documents(rows), table.limit(0))):
        assert decontaminate.benchmark_matches(docs, "doc_id", "text", wanted, "item_id", "text").count() == 0


def test_benchmark_passages_with_changed_edges_and_moved_halves(spark, documents):
    # The longest words stand at the edge or elsewhere; all texts are made up for the test.
    short, long = ["longestwordofall", *WORDS[:39]], WORDS[100:160]
    table = spark.createDataFrame([(1, " ".join(short)), (2, " ".join(long))], "item_id long, text string")
    around = WORDS[300:305]
    rows = [(1, around + ["longestwordofall.***"] + short[1:] + around),
            (2, around + long[30:] + long[:30] + around),
            (3, short[:-4])]  # ends before the item does
    got = decontaminate.benchmark_matches(documents([(i, " ".join(w)) for i, w in rows]),
                                          "doc_id", "text", table, "item_id", "text").collect()
    assert {(r.doc_id, r.item_id): (r.start, round(r.similarity, 3)) for r in got} == {
        (1, 1): (5, round(35 / 37, 3)), (2, 2): (5, round(52 / 60, 3)), (3, 1): (0, round(32 / 36, 3))}


def brute_kept(texts, length):
    places = {}
    for d, t in enumerate(texts):
        for i in range(len(t) - length + 1):
            places.setdefault(t[i:i + length], []).append((d, i))
    gone = [np.zeros(len(t), dtype=bool) for t in texts]
    for found in places.values():
        for d, i in found if len(found) > 1 else ():
            gone[d][i:i + length] = True
    return [bytes(b for b, g in zip(t, x) if not g) for t, x in zip(texts, gone)]


@pytest.mark.parametrize("group_rows", [20_000, 2])
def test_repeated_strings_equal_brute_force(documents, monkeypatch, group_rows):
    monkeypatch.setattr(repeats, "GROUP_ROWS", group_rows)
    passage, line = " ".join(prose(14)), "é same line\n"
    texts = [" ".join(prose(30)) + passage[i:] + " ".join(prose(20)) for i in range(0, 50, 3)]
    texts += [texts[0], texts[1][7:], line * 30, "a" * 400, None, "", "short", "ab" * 90,
              "x" + passage[:40], passage[:40] + "y"]
    got = repeats.remove_repeats(documents(enumerate(texts)).repartition(3), "doc_id", "text", length=40)
    found = {r.doc_id: r for r in got.collect()}
    data = [(t or "").encode() for t in texts]
    want = brute_kept(data, 40)
    assert [bytes(found[i].kept) for i in range(len(texts))] == want
    assert all(found[i].n_bytes - found[i].n_removed == len(want[i]) for i in found)


@pytest.mark.parametrize("hash_bits", [64, 3])
@pytest.mark.parametrize("length", [2, 9, 40])
def test_windows_that_occur_again_are_equal_on_their_bytes(monkeypatch, length, hash_bits):
    right = repeats.Hashes.of
    monkeypatch.setattr(repeats.Hashes, "of", lambda self, a, b: right(self, a, b) >> np.uint64(64 - hash_bits))
    passage = " ".join(prose(12))
    data = (passage + " ".join(prose(9)) + passage[5:] + "a" * 60 + "é").encode()
    at = np.arange(len(data) - length + 1)
    windows = [data[i:i + length] for i in at]
    assert repeats.occurs_again(data, at, length).tolist() == [windows.count(w) > 1 for w in windows]


def test_repeats_of_odd_tables(documents):
    text = " ".join(prose(30))
    rows = repeats.remove_repeats(documents([(None, text), (1, text), (1, text)]), "doc_id", "text", 50)
    assert [(r.n_removed, r.n_spans, bytes(r.kept)) for r in rows.collect()] == [(len(text), 1, b"")] * 3
    assert repeats.remove_repeats(documents([]), "doc_id", "text").count() == 0
