"""The whole pipeline on a few made-up documents with odd ids and clashing columns."""

from collections import Counter

import corpus_pipeline


def test_documents_pass_all_stages(spark, tmp_path):
    text = lambda n: " ".join(f"w{n}x{i * (n + 3) % 97}" for i in range(60))
    leak = " ".join(f"question{i}" for i in range(30))
    rows = [(i, text(i), "en", "ab"[i % 2], None, f"keep {i}", -1, "shard") for i in range(40)]
    rows += [(100 + i, text(0), "en", "a", 5, "copy", -1, "shard") for i in range(3)] + [(None, text(50), None, None, 5, "no id", -1, "shard")] * 2
    rows += [(200, f"{text(60)} {leak} {text(61)}", "en", "a", 9, "leak", -1, "shard"), (201, None, "en", "b", None, "null", -1, "shard")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, row_key string, _copies int, group string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, 1, 0) for i in range(20)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([("q", leak)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    out = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert set(docs.columns) < set(out[0].asDict()) and {r["_copies"] for r in out} == {-1}
    kept = Counter(r.row_key for r in out)
    assert "copy" not in kept and max(kept.values()) <= 3 and set(kept) <= {r[5] for r in rows}
    assert all("question5" not in (r.text or "") for r in out)
    assert all(0 <= r.shard < corpus_pipeline.SHARDS for r in out)
    for shard in {r.shard for r in out}:
        slots = sorted(r.slot for r in out if r.shard == shard)
        assert slots == list(range(len(slots)))
