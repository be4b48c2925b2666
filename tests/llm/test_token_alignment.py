"""Links between two vocabularies against a plain count; texts are made up at random."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from touchline.llm import token_alignment
from touchline.llm.word_tokens import byte_letters

FOLDER = os.environ["TOKENIZER_DIR"]
JSON, MODEL = os.path.join(FOLDER, "byte_bpe_50k.json"), os.path.join(FOLDER, "piece_bpe_32k.model")
DOCS = "doc_id long, text string, run string, part string"  # two columns that the operator uses inside


def plain_groups(texts):
    """Groups of each text as (ids of the first, ids of the second vocabulary), text by text and byte by byte."""
    first, second, letters = Tokenizer.from_file(JSON), sentencepiece.SentencePieceProcessor(model_file=MODEL), byte_letters()
    first.encode_special_tokens = True
    for text in texts:
        a = first.encode(" " + (text or ""), add_special_tokens=False).ids
        b = second.encode(text or "")
        bytes_a = [bytes(letters[c] for c in first.id_to_token(i)) for i in a]
        bytes_b = [bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode()
                   for i in b for p in [second.id_to_piece(i)]]
        if not text or {b"".join(bytes_a), b"".join(bytes_b)} != {(" " + text).encode()}:
            yield []
            continue
        ends_a, ends_b = ({len(b"".join(parts[:i + 1])): i + 1 for i in range(len(parts))} for parts in (bytes_a, bytes_b))
        cuts = [(0, 0)] + [(ends_a[e], ends_b[e]) for e in sorted(ends_a.keys() & ends_b.keys())]
        yield [(a[i:k], b[j:m]) for (i, j), (k, m) in zip(cuts, cuts[1:])]


@pytest.mark.parametrize("merged", [64, 2])
def test_links_equal_a_plain_count(spark, monkeypatch, merged):
    monkeypatch.setattr(token_alignment, "MERGED_RUNS", merged)
    monkeypatch.setattr(token_alignment, "ALIGNED_WORDS", merged)
    rng = random.Random(1)
    words = ["sabre", "the", "The", "house", "Häuser", "12.5", "l'eau", "unbelievable", "xqzt", "漢字", "end.\nNext", "a\tb"]
    texts = [" ".join(rng.choice(words) for _ in range(rng.choice([1, 5, 60]))) for _ in range(80)]
    texts += ["a  b", " a", "a ", "\n x", "mark ▁ here", "<s> <|endoftext|>", "<0x41>", "", None, "x" * 3000, texts[0]]
    docs = spark.createDataFrame([(i, t, "x", None) for i, t in enumerate(texts)], DOCS).repartition(6)
    with open(JSON, encoding="utf-8") as vocabulary, open(MODEL, "rb") as model:
        documents, pairs = token_alignment.link_tokens(docs, vocabulary.read(), model.read())
    found = {r.doc_id: r for r in documents.collect()}

    groups = list(plain_groups(texts))
    links = [[(b[-1], a[-1]) for a, b in own] for own in groups]
    total, most = Counter(link for own in links for link in own), Counter()
    for (b, _), n in total.items():
        most[b] = max(most[b], n)
    assert len(found) == len(texts) and groups[80] and not groups[84]
    for i, own in enumerate(groups):
        written = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in own)
        assert tuple(found[i])[1:] == (
            sum(len(a) for a, _ in own), sum(len(b) for _, b in own), len(own), len(own),
            sum(total[x] == most[x[0]] for x in links[i]), sum(total[x] for x in links[i]),
            hashlib.sha256(written.encode()).hexdigest() if own else "")
    assert {(r.b_id, r.a_id): (r.links, r.best) for r in pairs.collect()} == {
        x: (n, n == most[x[0]]) for x, n in total.items()}


def test_no_documents(spark):
    with open(JSON, encoding="utf-8") as vocabulary, open(MODEL, "rb") as model:
        documents, pairs = token_alignment.link_tokens(spark.createDataFrame([], DOCS), vocabulary.read(), model.read())
    assert documents.count() == pairs.count() == 0
