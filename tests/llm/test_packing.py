"""Packing against all subsets, and an exact way back from the pieces to each document's ids."""

import itertools
import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tidyhouse.llm.packing import SHORTEST_CUT, Packer, closest_fill, pack_documents, packing_job, token_ids


@pytest.fixture(scope="module")
def tokenizer_path():
    return f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"


def ids_of(tokenizer, text):
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


def test_fill_comes_as_close_as_the_best_subset():
    chance = random.Random(4)
    for _ in range(200):
        lengths = [chance.randint(1, 40) for _ in range(chance.randint(0, 9))]
        capacity = chance.randint(0, 90)
        stock = np.bincount(lengths, minlength=100)
        taken = closest_fill(stock, capacity)
        best = max(s for k in range(len(lengths) + 1) for c in itertools.combinations(lengths, k) if (s := sum(c)) <= capacity)
        assert sum(n * count for n, count in taken.items()) == best
        assert all(count <= stock[n] for n, count in taken.items())


def test_only_the_last_sequence_is_padded_when_no_items_fit_together():
    packer = Packer(7, window=100)
    rows = [row for doc in range(50) for row in packer.add(doc, np.full(60, doc, np.uint32))] + list(packer.pack())
    filled = defaultdict(int)
    for _, _, length, _, _, sequence, _ in rows:
        filled[sequence] += length
    assert sum(filled.values()) == 3000 and set(filled) == set(range(7, 37)) and set(filled.values()) == {100}


def test_pieces_join_to_the_ids_of_each_document(spark, tokenizer_path):
    chance = random.Random(5)
    words = ["the", "don't", "ΑΣ", "é", "x1y22", "<|endoftext|>", "\x1f", "日本語", "¶¶", "naïve"]
    texts = [None, "", " \n\t ", "a " * 6000, *(" ".join(chance.choices(words, k=chance.randint(1, 900))) for _ in range(300))]
    rows = [(None if i == 5 else i, text, "clash", 1) for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start string, ids int").repartition(3)
    pieces = pack_documents(docs, tokenizer_path).collect()
    tokenizer = Tokenizer.from_file(tokenizer_path)
    tokenizer.encode_special_tokens = True
    of_doc, of_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        of_doc[p.doc_id].append(p)
        of_sequence[p.sequence_id].append(p)
    assert set(of_doc) == {r[0] for r in rows}
    for doc_id, text, *_ in rows:
        found = sorted(of_doc[doc_id], key=lambda p: p.start)
        assert np.frombuffer(b"".join(p.ids for p in found), "<u4").tolist() == ids_of(tokenizer, text)
        assert [p.start for p in found] == list(np.cumsum([0] + [p.length for p in found])[:-1])
        assert {p.doc_tokens for p in found} == {sum(p.length for p in found)}
    lengths = []
    for parts in of_sequence.values():
        parts.sort(key=lambda p: p.offset)
        assert [p.offset for p in parts] == list(np.cumsum([0] + [p.length for p in parts])[:-1])
        lengths.append(sum(p.length for p in parts))
    assert max(lengths) <= 2048 and sum(n <= 2048 - SHORTEST_CUT for n in lengths) <= 3  # one for each task
    assert pack_documents(docs.limit(0), tokenizer_path).count() == 0


def test_texts_may_hold_the_mark_between_words(tokenizer_path):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    tokenizer.encode_special_tokens = True
    for texts in (["a \0 b", "\0", None, "c\0d e", ""], ["x y"] * 3, [], [""], [f"w{i}" for i in range(250)]):
        ids, bounds = token_ids(pa.array(texts, pa.string()), tokenizer)
        assert [ids[a:b].tolist() + [1] for a, b in zip(bounds, bounds[1:])] == [ids_of(tokenizer, t) for t in texts]


def test_packed_corpus_has_the_checksum_of_every_document(spark, data_dir, tokenizer_path):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    tokenizer.encode_special_tokens = True
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").collect()}
    pieces = packing_job(spark, f"{data_dir}/sf0.001").collect()
    assert {p.doc_id for p in pieces} == set(texts)
    for p in pieces:
        ids = ids_of(tokenizer, texts[p.doc_id])
        assert len(ids) == p.doc_tokens
        assert p.ids_crc32 == zlib.crc32(np.array(ids[p.start:p.start + p.length], "<u4").tobytes())
