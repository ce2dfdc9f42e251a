"""Near-duplicates, repeated passages and benchmark leaks among made-up texts."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np

from pricelens.llm.components import connected_components
from pricelens.llm.decontamination import common_subsequence, find_benchmark_leaks
from pricelens.llm.line_dedup import remove_repeated_lines
from pricelens.llm.near_duplicates import keep_one_of_each_class, near_duplicate_classes, parities, signatures


def prose(rng, words):
    out = ["".join(rng.choice(["ka", "lo", "mi", "ne", "ru", "ta"]) for _ in range(rng.randint(1, 4)))
           for _ in range(words)]
    return " ".join(w + ("." if i % 9 == 8 else "") for i, w in enumerate(out))


def edited(rng, text, share):
    return " ".join(rng.choice(["xo", "zu"]) + w if rng.random() < share else w for w in text.split())


def test_classes_match_all_pairs(spark, odd, empty):
    rng = random.Random(4)
    base = [prose(rng, 120) for _ in range(25)]
    texts = base + [edited(rng, rng.choice(base), rng.choice([0.0, 0.01, 0.02, 0.3])) for _ in range(60)]
    sets = [{tuple(w[i:i + 5]) for i in range(len(w) - 4)} for w in (t.replace(".", "").split() for t in texts)]
    parent = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
            old, new = max(parent[a], parent[b]), min(parent[a], parent[b])
            parent = [new if p == old else p for p in parent]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id: r.class_id for r in near_duplicate_classes(df).collect()} == dict(enumerate(parent))
    assert sorted(r.doc_id for r in keep_one_of_each_class(df).collect()) == sorted(set(parent))

    got = {r.doc_id: r.class_id for r in near_duplicate_classes(odd).collect()}
    assert got == {0: 0, 1: 0, 10: 0, 2: 2, 3: 3, 4: 4, 5: 4, 6: 6, 7: 7, 8: 7, 9: 9, None: None}
    assert keep_one_of_each_class(odd).columns == odd.columns and near_duplicate_classes(empty).count() == 0


def test_copies_that_are_only_like_their_original_join_it(spark):
    rng = random.Random(13)
    original = [f"{w}{i}" for i, w in enumerate(prose(rng, 200).replace(".", "").split())]
    texts = [original]
    for i in range(400):
        copy = list(original)
        for at in rng.sample(range(0, 200, 5), 1 + i % 4):
            copy[at] = f"new{i}"
        texts.append(copy)
    # a chain, each text alike only to its neighbours
    texts += [[f"link{j}" for j in range(i * 12, i * 12 + 200)] for i in range(12)]
    df = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    classes = [r.class_id for r in near_duplicate_classes(df).orderBy("doc_id").collect()]
    assert classes == [0] * 401 + [401] * 12


def test_texts_around_one_passage_stay_apart_unless_alike(spark):
    rng = random.Random(14)
    passage = prose(rng, 60)
    # a passage of over half of each text brings them into common bands; some have a twin
    texts = [prose(rng, 25) + " " + passage + " " + prose(rng, 25) for _ in range(150)]
    twins = [t.replace("ka", "xo", 1) for t in texts[:20]]
    # texts that differ little from two neighbours, whose own difference is too large
    chain = [" ".join(f"w{j}" for j in range(i * 6, i * 6 + 100)) for i in range(30)]
    df = spark.createDataFrame(list(enumerate(texts + twins + chain)), "doc_id long, text string")
    classes = [r.class_id for r in near_duplicate_classes(df).orderBy("doc_id").collect()]
    assert classes == [*range(150), *range(20), *[170] * 30]


def test_signatures_estimate_probability_jaccard():
    rng = np.random.default_rng(2)
    keys = rng.integers(0, 2 ** 62, 300, dtype=np.uint64)
    a, b = rng.uniform(0.1, 3, 300), rng.uniform(0.1, 3, 300)
    s = signatures(np.tile(keys, 2), np.repeat([0, 1], 300), np.concatenate([a, b]), 2, 4096)
    exact = sum(1 / np.maximum(a / x, b / y).sum() for x, y in zip(a, b))
    assert abs((s[0] == s[1]).mean() - exact) < 0.03


def test_components(spark):
    links = [(i, i + 1) for i in range(0, 40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (None, 3), (200, 150)]
    got = dict(tuple(r) for r in connected_components(spark.createDataFrame(links, "x long, y long")).collect())
    assert got == {**dict.fromkeys(range(41), 0), **dict.fromkeys(range(100, 160), 100), 200: 100}


def test_repeated_passages_stay_once(spark, odd, empty):
    rng = random.Random(5)
    passage = prose(rng, 63)
    own = [prose(rng, 90) for _ in range(4)]
    inside = [own[0] + ". " + passage + " " + own[1], own[2] + "\n" + passage + "\n" + own[3], passage,
              prose(rng, 40) + ". Thanks for reading.", prose(rng, 40) + ". Thanks for reading."]
    df = spark.createDataFrame(list(enumerate(inside)), "doc_id long, text string")
    got = {r.doc_id: r for r in remove_repeated_lines(df).collect()}
    assert got[0].text == inside[0] and got[2].text == "" and got[2].removed_words == 63
    assert passage[60:-60] not in got[1].text and own[3][-300:] in got[1].text and own[2][:300] in got[1].text
    assert [got[i].text for i in (3, 4)] == inside[3:]   # a short phrase may repeat

    got = remove_repeated_lines(odd).collect()
    assert len(got) == odd.count() and {r.doc_id for r in got if r.removed_words} == {8}
    assert remove_repeated_lines(empty).count() == 0


def test_benchmark_leaks(spark, odd, empty):
    rng = random.Random(6)
    items = [prose(rng, n) for n in (16, 30, 55, 40)] + [None, "too short", ""]
    swapped = items[2].split()
    for i in range(3, 45, 6):
        swapped[i] = "other"
    docs = [prose(rng, 70) + " " + x + " " + prose(rng, 70) for x in (items[0], items[1].upper(), " ".join(swapped), "")]
    df = spark.createDataFrame(list(enumerate(docs)), "doc_id long, text string")
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    got = {r.doc_id: [x.item_id for x in r.leaks] for r in find_benchmark_leaks(df, benchmark).collect()}
    assert got == {0: [0], 1: [1], 2: [2], 3: []}
    found = find_benchmark_leaks(odd, benchmark)
    assert set(found.columns) == set(odd.columns) and found.where("size(leaks) > 0").count() == 0
    assert find_benchmark_leaks(empty, benchmark).count() == 0
    assert find_benchmark_leaks(odd, benchmark.limit(0)).count() == odd.count()


def test_short_items_are_found_word_for_word(spark):
    rng = random.Random(7)
    texts = [prose(rng, 40) + " Who wrote the Large Red-Book? " + prose(rng, 40), "the large book", "Book", None]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = [(5, "who wrote the large red book"), (6, "Book."), (7, "large book the"), (8, prose(rng, 20))]
    for chosen in (items, items[:3]):   # with and without an item that is long enough to be reworded
        benchmark = spark.createDataFrame(chosen, "item_id long, text string")
        got = {r.doc_id: sorted(x.item_id for x in r.leaks) for r in find_benchmark_leaks(df, benchmark).collect()}
        assert got == {0: [5, 6], 1: [6], 2: [6], 3: []}


def test_every_copy_of_a_large_benchmark_is_found(spark):
    rng = random.Random(11)
    items = [prose(rng, rng.randint(14, 59)) for _ in range(2000)]
    docs = [(i, prose(rng, 40) + " " + items[i] + " " + prose(rng, 40)) for i in range(0, 2000, 10)]
    found = find_benchmark_leaks(spark.createDataFrame(docs, "doc_id long, text string"),
                                 spark.createDataFrame(list(enumerate(items)), "item_id long, text string"))
    assert all(r.doc_id in [x.item_id for x in r.leaks] for r in found.collect())


def test_common_subsequence():
    rng = np.random.default_rng(1)
    for _ in range(50):
        a, b = rng.integers(0, 5, rng.integers(0, 12)), rng.integers(0, 5, rng.integers(0, 30))
        table = np.zeros((len(a) + 1, len(b) + 1), int)
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                table[i + 1, j + 1] = table[i, j] + 1 if x == y else max(table[i, j + 1], table[i + 1, j])
        assert common_subsequence(a, b) == table[-1, -1]


def test_parities_never_differ_more_than_the_texts():
    """The sketch may let a pair through, but never rules out one that is alike."""
    rng = np.random.default_rng(3)
    for size in (0, 1, 40, 900, 5000):
        shared = rng.integers(0, 1 << 42, size, np.uint64)
        sets = [np.unique(np.concatenate([shared, rng.integers(0, 1 << 42, n, np.uint64)])) for n in (size // 9, 3)]
        row = np.repeat([0, 1], [len(s) for s in sets])
        a, b = parities(np.concatenate(sets), row, 2).reshape(2, -1)
        apart = len(np.setxor1d(*sets))
        differ = int(np.bitwise_count(a ^ b).sum())
        assert differ <= apart and (apart > 100 or differ >= 0.8 * apart)
