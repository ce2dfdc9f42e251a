"""Periodic runs, exact copies and vector clusters against brute-force counterparts. All rows are made up."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from pricelens.llm import exact_copies
from pricelens.llm.centroid_clusters import cluster_vectors
from pricelens.llm.exact_copies import mark_exact_copies
from pricelens.llm.jobs import periodic_runs
from pricelens.llm.periodic_runs import find_periodic_runs


def all_runs(words):
    """Every period tried at every place; of equal stretches the smallest period counts."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        i = 0
        while i + period < len(words):
            j = i
            while j + period < len(words) and words[j] == words[j + period]:
                j += 1
            if j + period - i >= max(12, 2 * period):
                found.setdefault((i, j + period), period)
            i = max(j, i + 1)
    return sorted((a, b - a, p) for (a, b), p in found.items())


def repetitive_words(rng):
    """Random words, powers of short words that break off or change phase, and strings known to be rich in runs."""
    n, kind = rng.randint(0, 120), rng.randrange(5)
    if kind == 0:
        return [rng.choice("ab") for _ in range(n)]
    if kind == 1:
        root = [rng.choice("ab") for _ in range(rng.randint(1, 5))]
        turn = rng.randint(0, len(root))
        return (root * rng.randint(3, 12) + (root[turn:] + root[:turn]) * rng.randint(3, 12)) * rng.randint(1, 3)
    if kind == 2:
        word = "a"
        while len(word) < n:
            word += word.translate(str.maketrans("ab", "ba"))
        return list(word)
    if kind == 3:
        a, b = "b", "a"
        while len(b) < n:
            a, b = b, b + a
        return list(b)
    return [rng.choice("abcdefgh") for _ in range(20)] + [rng.choice("abcdefgh") for _ in range(rng.randint(1, 40))] * 5


def test_periodic_runs_equal_a_full_search(spark, odd, empty):
    rng = random.Random(11)
    texts = [repetitive_words(rng) for _ in range(600)]
    # other white space than ASCII's belongs to words
    rows = [(i, rng.choice(" \t\n\r\x0b\x0c").join(w if w != "h" else "h h" for w in words)) for i, words in enumerate(texts)]
    got = {r.doc_id: r for r in find_periodic_runs(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    digests = {r.doc_id: r for r in periodic_runs(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    for i, words in enumerate(texts):
        words = [w if w != "h" else "h h" for w in words]
        runs, found = all_runs(words), got[i].repetition
        assert [(r.start, r.length, r.period) for r in found.runs] == runs and found.n_words == len(words)
        dropped = {k for start, length, period in runs for k in range(start + period, start + length)}
        assert found.collapsed == " ".join(w for k, w in enumerate(words) if k not in dropped)
        row = digests[i]
        best = min(((-length, start, period) for start, length, period in runs), default=None)
        assert (row.n_runs, row.start, row.length, row.period, row.exponent_milli) == (
            (len(runs), best[1], -best[0], best[2], 1000 * -best[0] // best[2]) if best else (0, None, None, None, None))
        assert row.runs_sha256 == hashlib.sha256("".join(f"{a},{n},{p}\n" for a, n, p in runs).encode()).hexdigest()
        assert row.collapsed_sha256 == hashlib.sha256(found.collapsed.encode()).hexdigest()
    seen = find_periodic_runs(odd).collect()
    assert len(seen) == odd.count() and all(r.repetition.runs == [] for r in seen)
    assert find_periodic_runs(empty).count() == 0 and periodic_runs(empty).count() == 0


def test_very_long_run(spark):
    words = [f"w{i}" for i in range(3000)] * 40 + ["end"]
    found = find_periodic_runs(spark.createDataFrame([(1, " ".join(words))], "doc_id long, text string")).first()
    assert [tuple(r) for r in found.repetition.runs] == [(0, 120_000, 3000)]
    assert found.repetition.collapsed.split() == [*words[:3000], "end"]


@pytest.mark.parametrize("slice_blocks", [16384, 1])
def test_exact_copies(spark, odd, empty, monkeypatch, slice_blocks):
    rng = random.Random(12)
    monkeypatch.setattr(exact_copies, "SLICE_BLOCKS", slice_blocks)
    texts = [rng.choice(["Straße", "STRASSE", "strasse", "É", "é", None, "", " ", "Ab" * 500, "aB" * 500]) for _ in range(300)]
    texts += [f"text {i} {rng.random()}" for i in range(6000)] + ["hot Text"] * 2000
    rows = [(i, t, i % 7) for i, t in enumerate(texts)]
    rng.shuffle(rows)
    groups = defaultdict(list)
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    for i, text, _ in rows:
        groups[(text or "").translate(lower)].append(i)
    # a column of the result's own name is replaced
    df = spark.createDataFrame(rows, "doc_id long, text string, kept int").repartition(5)
    got = mark_exact_copies(df, keep=["doc_id", "kept"]).collect()
    assert len(got) == len(rows)
    expected = {i: (max(ids), len(ids), i == max(ids), hashlib.sha256(text.encode()).hexdigest())
                for text, ids in groups.items() for i in ids}
    assert {r.doc_id: (r.keep_id, r.group_size, r.kept, r.text_sha256) for r in got} == expected

    seen = mark_exact_copies(odd).collect()
    assert len(seen) == odd.count() and sum(r.kept for r in seen) == len({r.text_sha256 for r in seen}) == 9
    assert mark_exact_copies(empty).count() == 0


def plain_clusters(rows, clusters, rounds):
    vectors = {i: [int(256 * x // 1) for x in v] for i, v in rows}
    order = sorted(vectors, key=lambda i: hashlib.sha256(f"2:{i}".encode()).hexdigest())
    centroids = [vectors[i] for i in order[:clusters]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), k) for k, c in enumerate(centroids))
    for _ in range(rounds):
        members = defaultdict(list)
        for v in vectors.values():
            members[nearest(v)[1]].append(v)
        centroids = [[sum(part) // len(members[k]) for part in zip(*members[k])] if k in members else c
                     for k, c in enumerate(centroids)]
    return {i: nearest(v) for i, v in vectors.items()}, centroids


def test_clusters_equal_plain_ones(spark):
    rng = random.Random(13)
    # coarse steps make many vectors equally near to several centroids
    rows = [(i, [rng.choice([-1.5, -0.25, 0.0, 0.25, 0.3, 2.0]) for _ in range(4)]) for i in range(400)]
    bad = [(1000, None), (1001, [1.0] * 3), (1002, [1.0, None, 1.0, 1.0]), (1003, [float("nan")] * 4),
           (1004, [float("inf"), 0.0, 0.0, 0.0]), (1005, [1e300] * 4), (1006, []), (None, [0.0] * 4)]
    df = spark.createDataFrame(rows + bad, "vec_id long, embedding array<double>").repartition(3)
    got = {r.vec_id: r for r in cluster_vectors(df, clusters=9, rounds=3, length=4).collect()}
    nearest, centroids = plain_clusters(rows, 9, 3)
    assert {i: (r.distance, r.cluster) for i, r in got.items()} == nearest
    inertia = defaultdict(int)
    for distance, k in nearest.values():
        inertia[k] += distance
    for r in got.values():
        assert (r.cluster_inertia, r.inertia) == (inertia[r.cluster], sum(inertia.values()))
        assert r.centroid_sha256 == hashlib.sha256(",".join(map(str, centroids[r.cluster])).encode()).hexdigest()
    few = cluster_vectors(df.where("vec_id in (1, 2, 1003)"), length=4).collect()
    assert len(few) == 2 and all(r.distance == 0 for r in few)
    assert cluster_vectors(df.where("vec_id > 1000"), length=4).count() == 0
