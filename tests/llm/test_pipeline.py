"""The whole pipeline over a small made-up data folder with odd rows."""

from __future__ import annotations

import random

import corpus_pipeline
from test_deduplication import prose


def test_every_stage_has_its_effect(spark, tmp_path):
    rng = random.Random(12)
    texts = [prose(rng, 80) + (" gravlok" if i % 5 == 0 else "") for i in range(200)]
    item = prose(rng, 30)
    texts += [None, "", "word", texts[1], texts[2].replace("ka", "ko", 1), texts[3] + " " + item]
    rows = [(i, t, "en", None, len(t or "")) for i, t in enumerate(texts)]
    tables = {"documents": spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long"),
              "labels": spark.createDataFrame([(i, 1, int(i % 5 == 0)) for i in range(150)],
                                              "doc_id long, quality int, toxic int"),
              "benchmark": spark.createDataFrame([(0, item)], "item_id long, text string")}
    for name, df in tables.items():
        df.write.parquet(f"{tmp_path}/{name}.parquet")
    docs, kept = tables["documents"], {}
    for i, (name, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        path = f"{tmp_path}/stage{i}"
        stage(spark, docs, str(tmp_path)).write.parquet(path)
        docs = spark.read.parquet(path)
        assert docs.columns == tables["documents"].columns
        kept[name] = {r.doc_id for r in docs.collect()}
    clean = {i for i in range(200) if i % 5}
    assert clean - {3} <= kept["benchmark decontamination"] and not any(i % 5 == 0 for i in kept["toxicity"] if i < 200)
    assert 203 in kept["toxicity"] and 203 not in kept["line dedup"]
    assert 205 in kept["near dedup"] and 205 not in kept["benchmark decontamination"]

    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} == kept["benchmark decontamination"]
