"""Packed sequences give back every document's ids; texts are made up at random."""

from __future__ import annotations

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from touchline.llm import sequence_packing
from touchline.llm.word_tokens import WordTokens

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
DOCS = "doc_id long, text string, ids string, start string"  # two columns that the operator uses inside


def vocabulary():
    with open(PATH, encoding="utf-8") as file:
        return file.read()


def random_text(rng, n):
    return "".join(rng.choice(" \n\t 'sabre12.é  ll漢\x1c<") for _ in range(n))


def test_ids_equal_the_tokenizer():
    rng, encoder, tokenizer = random.Random(1), WordTokens(vocabulary()), Tokenizer.from_file(PATH)
    texts = [random_text(rng, rng.choice([0, 1, 2, 5, 40, 300])) for _ in range(3000)]
    texts += ["one two", "one<|endoftext|> two", "<|endoftext|>", " a", "a ", "a  b", "word " * 2000 + "end", "x" * 5000]
    for chosen in (texts, texts[:1], []):
        ids, starts = encoder.encode(pa.array([*chosen, None], pa.string()))
        found = [ids[a:b].tolist() for a, b in zip(starts[:-1], starts[1:])]
        assert found == [e.ids for e in tokenizer.encode_batch(chosen, add_special_tokens=False)] + [[]]


@pytest.mark.parametrize("shard", [4_000_000, 700])
def test_sequences_hold_every_id_once(spark, monkeypatch, shard):
    monkeypatch.setattr(sequence_packing, "SHARD_TOKENS", shard)
    rng = random.Random(2)
    texts = {i: " ".join(rng.choice(["tree", "house", "river", "stone"]) for _ in range(rng.choice([1, 9, 60, 900])))
             for i in range(120)}
    texts |= {500: None, 501: "", None: "no id"}
    rows = [(i, t, "x", None) for i, t in texts.items()]
    docs = spark.createDataFrame(rows + rows[:1], DOCS).repartition(3)
    found = sequence_packing.pack_sequences(docs, vocabulary(), window=256).collect()

    documents, sequences = defaultdict(dict), defaultdict(dict)
    for row in found:
        ids = np.frombuffer(row.ids, "<u4").tolist()
        assert len(ids) == row.length > 0
        documents[row.doc_id].setdefault(row.start, []).append((ids, row.doc_tokens))
        assert row.offset not in sequences[row.sequence_id]
        sequences[row.sequence_id][row.offset] = row.length
    tokenizer = Tokenizer.from_file(PATH)
    for doc_id, text in texts.items():
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        if doc_id == 0:  # stored twice
            assert sum(len(p) for own in documents[0].values() for p, _ in own) == 2 * len(ids)
            continue
        assert [x for _, own in sorted(documents[doc_id].items()) for x in own[0][0]] == ids
        assert {total for own in documents[doc_id].values() for _, total in own} == {len(ids)}
    for pieces in sequences.values():
        size = 0
        for offset, length in sorted(pieces.items()):
            assert offset == size
            size += length
        assert size == 256 or size & (size - 1) == 0
    short = [s for s in sequences.values() if sum(s.values()) < 256]
    assert len(short) <= 3 * 8


def test_neighbours_share_terms():
    rng = random.Random(3)
    documents = [np.array([rng.randrange(k % 4 * 100, k % 4 * 100 + 100) for _ in range(50)]) for k in range(40)]
    windows = list(sequence_packing.neighbour_windows(documents, 250))
    alike = [len({d % 4 for d, _, _ in pieces}) for pieces in windows]
    assert alike.count(1) >= 6
    index = sequence_packing.LexicalIndex(documents)
    scores = index.scores(0)
    assert all(scores[d] == 0 for d in range(40) if d % 4) and min(scores[::4]) > 0


def test_no_documents(spark):
    assert sequence_packing.pack_sequences(spark.createDataFrame([], DOCS), vocabulary()).count() == 0


def test_checksums(spark, tmp_path):
    spark.createDataFrame([(1, "some words")], "doc_id int, text string").write.parquet(f"{tmp_path}/documents.parquet")
    rows = sequence_packing.packed_documents(spark, str(tmp_path)).collect()
    ids = [*Tokenizer.from_file(PATH).encode("some words").ids, 1]
    assert [(r.start, r.length, r.ids_crc32) for r in sorted(rows, key=lambda r: r.start)] == [
        (0, 2, zlib.crc32(np.array(ids[:2], "<u4").tobytes())), (2, 1, zlib.crc32(np.array(ids[2:], "<u4").tobytes()))]
