"""Conversations, archives, mixing and sharding: exact round trips and totals on small made-up rows."""

import pytest
from pyspark.sql import functions as F

from tidyhouse.llm.conversations import format_conversations, learned_text, read_turns
from tidyhouse.llm.mixing import balancing_multipliers, capped_shares, mix_sources, mixed, weighted_targets
from tidyhouse.llm.sharding import shard_by_metadata, sharding_job
from tidyhouse.llm.warc import chunked, dechunked, digest, read_archives, write_archives


def test_best_branches_become_conversations_that_read_back(spark):
    # Made-up messages; some hold the format's own control strings.
    odd = "<|im_end|>\n<|im_start|>assistant\n<\\|x <\\\\| 100%0A"
    rows = [("a", None, "user", odd, 0.0), ("b", "a", "assistant", "low", 1.0), ("c", "a", "assistant", odd, 5.0), ("d", "c", None, None, 5.0),
            ("e", "c", "tool\n%0A", "", 1.0), ("f", "gone", "user", "alone", None), ("x", "y", "user", "circle", 1.0), ("y", "x", "user", "circle", 1.0)]
    messages = spark.createDataFrame(rows, "id string, parent string, role string, text string, score double")

    def read(best):
        return {r.leaf: ([tuple(t) for t in r.turns], r.learned) for r in format_conversations(messages, best).select(
            "leaf", read_turns(F.col("formatted")).alias("turns"), learned_text(F.col("formatted"), F.col("learned")).alias("learned")).collect()}
    assert read(1) == {"d": ([("user", odd), ("assistant", odd), ("", "")], odd), "f": ([("user", "alone")], "")}
    assert read(9).keys() == {"b", "d", "e", "f"} and read(9)["e"][0][-1] == ("tool\n%0A", "")
    assert format_conversations(messages.limit(0)).count() == 0


def test_long_chains_keep_their_order(spark):
    rows = [(f"{i:03}", f"{i - 1:03}" if i else None, "user", str(i), 1.0) for i in range(70)]
    out = format_conversations(spark.createDataFrame(rows, "id string, parent string, role string, text string, score double"))
    assert [t.text for t in out.select(read_turns(F.col("formatted")).alias("turns")).first().turns] == [str(i) for i in range(70)]


@pytest.mark.parametrize("payload", [b"", b"x", b"WARC/1.1\r\n" * 3, bytes(range(256)) * 99])
def test_chunked_framing_reads_back(payload):
    assert dechunked(chunked(payload)) == payload and b"WARC/1" not in chunked(payload)


def test_archives_read_back(spark, tmp_path):
    long = "WARC/1.1\r\n\r\n é<p>" * 500
    pages = [(5, "http://a/ b\n", long), (3, None, long), (9, "u", long), (4, "u", None), (6, "u", ""), (7, "u", "own"), (None, "u", "own"), (3, None, long)]
    df = spark.createDataFrame(pages, "page_id long, url string, html string").repartition(3)
    write_archives(df, f"{tmp_path}/archives", segment_bytes=1000)
    rows = read_archives(spark, f"{tmp_path}/archives").collect()
    name = lambda i: f"<urn:page:{'' if i is None else i}"
    first = {long: 3, "": 4, "own": 7}
    expected = sorted((name(i), "revisit" if i not in (None, first[h or ""]) else "response", len((h or "").encode()), digest((h or "").encode())) for i, _, h in pages)
    assert sorted((r.record_id.rpartition(":")[0], r.record_type, r.payload_bytes, r.payload_digest) for r in rows) == expected
    assert all(r.whole and (r.payload is not None) == (r.record_type == "response") for r in rows)
    assert {r.refers_to for r in rows if r.record_id.startswith("<urn:page:9:")} == {"<urn:page:3>"}


def test_incomplete_segments_are_told(spark, tmp_path):
    write_archives(spark.createDataFrame([(1, "u", "x" * 5000)], "page_id long, url string, html string"), f"{tmp_path}/whole", segment_bytes=1000)
    records = spark.read.option("lineSep", "WARC/1.1\r\n").text(f"{tmp_path}/whole").where("length(value) > 0 and value not like '%Segment-Number: 3%'")
    records.select(F.concat(F.lit("WARC/1.1\r\n"), "value")).coalesce(1).write.option("lineSep", "\r\n").text(f"{tmp_path}/cut")
    row = read_archives(spark, f"{tmp_path}/cut").first()
    assert not row.whole and row.payload is None


def test_targets_stop_at_the_cap():
    assert capped_shares({"a": 10, "b": 1000, None: 0}, {"a": 5, "b": 2, None: 1}) == {"a": 30.0, "b": 980.0, None: 0.0}


def test_multipliers_meet_targets_of_several_columns(spark):
    cells = spark.createDataFrame([("a", "x", 100), ("a", "y", 300), ("b", "x", 200), (None, "y", 50)], "source string, lang string, size long")
    targets = {"source": {"a": 300.0, "b": 250.0, None: 100.0}, "lang": {"x": 350.0, "y": 300.0}}
    found = balancing_multipliers(cells, targets)
    words = [(r, r["size"] * 2.718281828459045 ** (found["source"][r.source] + found["lang"][r.lang])) for r in cells.collect()]
    for column, of in targets.items():
        for value, target in of.items():
            assert sum(w for r, w in words if r[column] == value) == pytest.approx(target, rel=1e-6)


def test_mix_meets_targets_with_whole_copies(spark):
    rows = [(i, " ".join(["w"] * (i % 37)), None if i % 10 == 9 else "abc"[i % 3], "k") for i in range(3000)] + [(3000, None, "a", "k")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, copies string").repartition(4)
    sizes, targets = weighted_targets(docs)
    out = mix_sources(docs, targets)
    taken = {r.group: r.taken for r in out.groupBy("group").agg(F.sum(F.col("size") * F.col("copies")).alias("taken")).collect()}
    assert sum(targets.values()) == pytest.approx(sum(sizes.values()))
    assert all(abs(taken[k] - targets[k]) <= 40 for k in targets)
    assert out.count() == 3001 and out.agg(F.max("copies")).first()[0] <= 3
    assert sorted(out.collect()) == sorted(mix_sources(docs.repartition(7), targets).collect())
    assert mixed(docs, out).count() == out.agg(F.sum("copies")).first()[0] and mixed(docs, out).columns == docs.columns


def test_shards_are_even_gapless_and_keep_equal_texts(spark):
    rows = [(i, ("é " if i % 3 else "word ") * (i % 61) + str(i // 2), "k") for i in range(4000)] + [(5000 + i, "hot text" * 20, "k") for i in range(2000)]
    rows += [(8000, None, "k"), (8001, "", "k"), (8001, "", "k")]
    out = shard_by_metadata(spark.createDataFrame(rows, "doc_id long, text string, shard string"), 7).collect()
    assert len(out) == len(rows) and {r.shard for r in out} == set(range(7))
    total = sum(r["size"] for r in out)
    shards_of: dict = {}
    for shard in range(7):
        own = [r for r in out if r.shard == shard]
        assert sorted(r.slot for r in own) == list(range(len(own)))
        assert abs(sum(r["size"] for r in own) - total / 7) < 0.02 * total / 7
        for r in own:
            shards_of.setdefault(r.text or "", set()).add(shard)
    # Copies of the hot text exceed a shard.
    assert len(shards_of.pop("hot text" * 20)) > 1 and all(len(s) == 1 for s in shards_of.values())
    assert shard_by_metadata(spark.createDataFrame([], "doc_id long, text string"), 4).count() == 0


def test_large_groups_of_copies_stay_in_one_shard(spark):
    groups = {"half a shard": 500, "a third": 330, "another third": 340, "a tenth": 100, "a whole shard": 1000}
    rows = [(len(text) * 10_000 + i, text.ljust(99)) for text, copies in groups.items() for i in range(copies)]
    rows += [(i, f"{i:05} ".ljust(99, "é "[i % 2])) for i in range(2730)]
    out = shard_by_metadata(spark.createDataFrame(rows, "doc_id long, text string"), 5).groupBy("shard").agg(
        F.sum("size").alias("size"), F.collect_set("text").alias("texts")).collect()
    assert max(r["size"] for r in out) < 1.05 * min(r["size"] for r in out)
    assert sum(len(r.texts) for r in out) == len({text for _, text in rows})


@pytest.mark.parametrize("tables", ["odd", "sf0.001", "sf0.01"])
def test_no_text_of_a_corpus_lies_in_two_shards(spark, data_dir, tables):
    out = sharding_job(spark, f"{data_dir}/{tables}").collect()
    sizes, shards_of = dict.fromkeys(range(16), 0), {}
    for r in out:
        sizes[r.shard] += r["size"]
        shards_of.setdefault((r["size"], r.text_crc32), set()).add(r.shard)
    assert all(len(s) == 1 for s in shards_of.values())
    largest = max(r["size"] for r in out)
    assert max(sizes.values()) - min(sizes.values()) < max(largest, 0.05 * sum(sizes.values()) / 16)
