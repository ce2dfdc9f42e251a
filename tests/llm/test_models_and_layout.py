"""Classifiers on held-out rows; shards, sequences and searches against plain counterparts. All texts are made up."""

from __future__ import annotations

import gc
import random
import weakref
import zlib

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from pricelens.llm.languages import fit_languages, identify_languages
from pricelens.llm import vector_search
from pricelens.llm.packing import (
    ChunkTokenizer, best_pattern, cut_document, default_tokenizer, pack_documents, plan_patterns)
from pricelens.llm.sharding import difference, shard_by_bytes
from pricelens.llm.toxicity import fit, fit_toxicity, score_toxicity, text_scorer
from pricelens.llm.vector_search import largest_products

SYLLABLES = {"en": ["th", "ing", "er", "ou", "st"], "de": ["sch", "ung", "ei", "ber", "zu"],
             "fr": ["eau", "oi", "que", "lle", "ment"], "es": ["ción", "ado", "ez", "ll", "os"]}


def prose(rng, lang, words):
    return " ".join("".join(rng.choice(SYLLABLES[lang]) for _ in range(rng.randint(1, 3))) for _ in range(words))


def test_toxicity_finds_insults_with_inserted_letters(spark, odd, empty):
    rng = random.Random(8)
    insults = ["gravlok", "pimdrax", "wobzik"]

    def text(toxic, change=lambda w: w):
        words = prose(rng, "en", 60).split()
        return " ".join([*words[:30], *([change(rng.choice(insults))] if toxic else []), *words[30:]])

    toxic = np.arange(600) % 4 == 0
    score = text_scorer(fit(pa.array([text(t) for t in toxic]), toxic))
    for change in (lambda w: w, str.upper, "-".join, lambda w: w[:3] + "x" + w[3:]):
        assert (score(pa.array([text(True, change) for _ in range(50)])) >= 0.5).mean() > 0.9
    assert (score(pa.array([text(False) for _ in range(200)])) >= 0.5).mean() < 0.02

    model = fit_toxicity(odd, spark.createDataFrame([(4, 1), (9, 0), (None, 1), (3, None)], "doc_id long, toxic int"))
    scored = score_toxicity(odd, model).collect()
    assert len(scored) == odd.count() and all(0 <= r.toxicity <= 1 for r in scored)
    assert score_toxicity(empty, model).count() == 0


def test_languages_within_families(spark, odd, empty):
    rng = random.Random(9)
    rows = [(i, prose(rng, lang, rng.randint(5, 60)), lang) for i, lang in enumerate(list(SYLLABLES) * 60)]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = fit_languages(df.where("doc_id % 5 > 0"))
    got = identify_languages(df.where("doc_id % 5 = 0"), model).collect()
    assert sum(r.guess.language == r.lang for r in got) >= 0.95 * len(got)
    unknown = {r.doc_id for r in identify_languages(odd, model).where("guess.language = 'und'").collect()}
    assert unknown == {0, 1, 2, 3, 10} and identify_languages(empty, model).count() == 0
    assert fit_languages(empty) is None
    nothing = identify_languages(odd, None)
    assert nothing.where("guess.language = 'und' and guess.score = 0").count() == odd.count()


def test_shards_are_even_and_keep_copies_together(spark, odd, empty):
    rng = random.Random(10)
    texts = [prose(rng, "en", rng.randint(1, 80)) for _ in range(400)]
    rows = list(enumerate([*texts, *texts[:50], *[texts[0]] * 20]))
    got = shard_by_bytes(spark.createDataFrame(rows, "doc_id long, text string")).toPandas()
    sums = got.groupby("shard")["size"].sum()
    assert len(sums) == 8 and sums.max() - sums.min() <= 20
    where = {}
    for r in got.itertuples():
        assert where.setdefault(rows[r.doc_id][1], r.shard) == r.shard
        assert r.text_crc32 == zlib.crc32(rows[r.doc_id][1].encode())
    assert all(sorted(s) == list(range(len(s))) for _, s in got.groupby("shard")["slot"])
    assert shard_by_bytes(odd).count() == odd.count() and shard_by_bytes(empty).count() == 0
    assert difference([[8, 0], [7, 0], [6, 0], [5, 0], [4, 0]])[:, 0].tolist() in ([0, 1, 1, 0, 0], [1, 0, 0, 1, 1],
                                                                                  [0, 1, 0, 1, 0], [1, 0, 1, 0, 1],
                                                                                  [1, 0, 1, 0, 0], [0, 1, 0, 1, 1],
                                                                                  [1, 0, 0, 1, 0], [0, 1, 1, 0, 1])


def test_packing_round_trip(spark, odd, empty):
    tokenizer = Tokenizer.from_file(default_tokenizer())
    texts = {r.doc_id: r.text for r in odd.collect()}
    got = pack_documents(odd.where("doc_id is not null").dropDuplicates(["doc_id"]), default_tokenizer()).toPandas()
    for doc, pieces in got.sort_values("start").groupby("doc_id"):
        ids = np.array([*tokenizer.encode(texts[doc] or "", add_special_tokens=False).ids, 2], "<u4")
        assert pieces.length.sum() == len(ids) == pieces.doc_tokens.iloc[0]
        assert all(zlib.crc32(ids[r.start:r.start + r.length].tobytes()) == r.ids_crc32 for r in pieces.itertuples())
    assert got.doc_id.nunique() == len(texts) - 1
    for _, pieces in got.sort_values("offset").groupby("sequence_id"):
        assert pieces.offset.tolist() == [0, *pieces.length.cumsum()[:-1]] and pieces.length.sum() <= 4096
    assert pack_documents(odd, default_tokenizer()).count() == len(got) + sum(
        len(cut_document(len(tokenizer.encode(t).ids) + 1)) for t in ("word", "no id here"))
    assert pack_documents(empty, default_tokenizer()).count() == 0


def test_long_texts_without_white_space_are_tokenised_whole():
    rng = random.Random(12)
    texts = ["a b", "".join(rng.choice("abcdefgh") for _ in range(300_000)), "漢字かな" * 25_000, "c", "", "漢" * 90_000]
    data = np.frombuffer("".join(texts).encode(), np.uint8)
    bounds = np.cumsum([0, *[len(t.encode()) for t in texts]])
    with open(default_tokenizer(), encoding="utf-8") as file:
        definition = file.read()
    tokens, first = ChunkTokenizer(definition).encode(data, bounds)
    for i, text in enumerate(texts):
        expected = Tokenizer.from_str(definition).encode(text, add_special_tokens=False).ids
        assert tokens[first[i]:first[i + 1]].tolist() == expected


def test_patterns_place_every_piece_with_little_padding():
    rng = np.random.default_rng(3)
    lengths = np.unique(rng.integers(1, 100, 30))
    counts = rng.integers(1, 500, len(lengths))
    plan = plan_patterns(lengths, counts, 100)
    assert (sum(p * n for p, n in plan) == counts).all() and all(p @ lengths <= 100 for p, _ in plan)
    # each length adds at most about one sequence of padding
    assert sum(n for _, n in plan) <= (lengths * counts).sum() / 100 * 1.1 + len(lengths)
    assert best_pattern(np.array([3, 5]), np.array([3.0, 5.5]), 11).tolist() == [2, 1]


def test_largest_products_are_exact(spark):
    rng = np.random.default_rng(4)
    vectors = rng.normal(0, 0.3, (700, 12)).tolist()
    vectors[5:40] = [vectors[5]] * 35   # ties
    vectors[41], vectors[42], vectors[43], vectors[44] = None, [float("nan")] * 12, [None] * 12, [1e7] * 12
    df = spark.createDataFrame([*enumerate(vectors), (3, vectors[3])], "vec_id long, embedding array<double>")
    got = largest_products(df, df.where("vec_id % 50 = 0 or vec_id between 40 and 45")).collect()
    whole = {i: [int(np.floor(256 * x)) for x in v] for i, v in enumerate(vectors)
             if v is not None and None not in v and np.isfinite(v).all()}
    expected = []
    for q in [i for i in whole if i % 50 == 0 or 40 <= i <= 45]:
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)[:5]
        expected += [(q, rank, i, -s) for rank, (s, i) in enumerate(scores, 1)]
    assert sorted(map(tuple, got)) == sorted(expected)
    assert largest_products(df.limit(0), df.limit(0)).count() == 0


def test_repeated_vectors_leave_room_for_others(spark):
    vectors = [[1.0, 0.0], *[[0.9 - i / 100, 0.1] for i in range(12)]]
    rows = [*enumerate(vectors), *[(1, vectors[1])] * 9, *[(2, vectors[2])] * 9]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>").coalesce(1)
    got = largest_products(df, df.where("vec_id = 0")).collect()
    assert sorted((r["rank"], r.vec_id) for r in got) == [(i, i) for i in range(1, 6)]


def test_one_block_of_queries_is_held_at_a_time(spark, monkeypatch):
    earlier, held, read = [], [], vector_search.whole_vectors

    class Watched:
        def __call__(self, column):
            gc.collect()
            held.append(sum(block() is not None for block in earlier))
            rows, vectors = read(column)
            earlier.extend(weakref.ref(v) for v in vectors.values())
            return rows, vectors

        def __reduce__(self):   # tasks get the plain function
            return getattr, (vector_search, "whole_vectors")

    df = spark.createDataFrame([(i, [i / 50, 1 - i / 50]) for i in range(50)], "vec_id long, embedding array<double>")
    expected = sorted(map(tuple, largest_products(df, df).collect()))
    monkeypatch.setattr(vector_search, "QUERY_ROWS", 15)
    monkeypatch.setattr(vector_search, "whole_vectors", Watched())
    assert sorted(map(tuple, largest_products(df, df).collect())) == expected
    assert held == [0] * 4
