"""The corpus pipeline from end to end, over made-up documents with a reason to drop most of them."""

import numpy as np
import pytest

from learnlake.llm import bpe, queries

pipeline = pytest.importorskip("corpus_pipeline")


def test_every_stage_decides(spark, tmp_path):
    rng = np.random.default_rng(9)
    prose = [" ".join(f"word{i}" for i in rng.integers(0, 900, 120)) for _ in range(6)]
    item = " ".join(f"q{i}" for i in rng.integers(0, 500, 40))
    # Made up: an address, a digit run that is no address, and repeated ids.
    texts = {1: prose[0], 2: prose[1], 3: prose[1], 4: f"{prose[2]} {item}", 5: "again and again " * 60, 6: "short", 7: None,
             8: f"{prose[3]} mail me@home.example now", 9: prose[4] + " " + "0" * 5000 + "1.0.0.1"}
    rows = [(i, t, "en", "web", len(t or "")) for i, t in texts.items()] + [(1, prose[5], "en", None, None), (1, prose[0], "en", "web", 1)]
    kinds = "doc_id long, text string, lang string, source string, n_chars long"
    docs = spark.createDataFrame(rows, kinds)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    spec = queries.tokenizer_spec("word_bpe_49k.json")
    got = sorted((r.doc_id, bpe.load(spec).decode(bytes(r.ids))) for r in pipeline.run(spark, str(tmp_path)).collect())
    assert [i for i, _ in got] == [1, 1, 2, 8, 9]
    texts_left = dict(got)
    assert "home" not in texts_left[8] and "email" in texts_left[8]
    assert "[ ip </w>" in texts_left[9] or "ip" in texts_left[9].replace("</w>", "").split()
    stages = dict(pipeline.STAGES)
    assert all(stages[name](spark, docs, str(tmp_path)).columns == docs.columns for name in list(stages)[:-1])
    docs.where("false").write.parquet(f"{tmp_path}/none/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/none/benchmark.parquet")
    assert pipeline.run(spark, f"{tmp_path}/none").count() == 0
