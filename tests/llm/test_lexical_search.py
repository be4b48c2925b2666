"""Ranked search against scores of all documents; texts are made up at random."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from touchline.llm import lexical_search

DOCS = "doc_id long, text string, terms string, score string"  # two columns that the operator uses inside
TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]


def plain_search(texts, items, most):
    counts = [(doc_id, Counter(terms(text))) for doc_id, text in texts]
    found_in = Counter(t for _, own in counts for t in own)
    n, words = sum(bool(own) for _, own in counts), sum(sum(own.values()) for _, own in counts)
    weight = {t: math.floor(1000 * math.log((2 * n + 2) / (2 * df + 1))) for t, df in found_in.items()}
    for item_id, text in items:
        scores = []
        for doc_id, own in counts:
            m = 100 - 25 + 25 * sum(own.values()) * n // words
            score = sum(weight[t] * (10 ** 9 * own[t] // (1000 * own[t] + 12 * m)) for t in terms(text) if t in own)
            if score > 0:
                scores.append((-score, math.inf if doc_id is None else doc_id))
        for rank, (score, doc_id) in enumerate(sorted(scores)[:most], 1):
            yield item_id, rank, None if doc_id == math.inf else doc_id, -score


@pytest.mark.parametrize("sizes", [{}, {"STEP": 7, "SHORT_SHARE": 3, "SHARD_BYTES": 4000, "QUERY_CHARS": 300}])
def test_search_equals_scores_of_all_documents(spark, monkeypatch, sizes):
    for name, value in sizes.items():
        monkeypatch.setattr(lexical_search, name, value)
    rng = random.Random(1)
    words = [f"W{int(rng.paretovariate(0.6)) % 300}" for _ in range(4000)] + ["Äpfel", "äpfel", "c++", "naïve", "don't"]

    def text(*lengths):
        return rng.choice([" ", ", ", "\n"]).join(rng.choice(words) for _ in range(rng.choice(lengths)))

    texts = [(i, text(0, 1, 3, 20, 80, 400)) for i in range(400)]
    texts += [(900, None), (None, texts[3][1]), (None, "w1 w1"), texts[7], (901, texts[7][1]), (902, "?!"), (903, "w1 " * 3000)]
    items = [(i, text(1, 4, 12, 40)) for i in range(30)] + [(40, None), (41, ""), (42, "unknown words"), (None, "w1 w1 w2")]
    docs = spark.createDataFrame([(*row, "x", None) for row in texts], DOCS).repartition(3)
    queries = spark.createDataFrame(items + items[:1], "item_id int, text string")
    found = lexical_search.search(docs, queries, 9).collect()
    assert sorted(map(tuple, found), key=str) == sorted(plain_search(texts, items, 9), key=str)


def test_empty_tables(spark):
    docs, none = spark.createDataFrame([(1, "a", "", "")], DOCS), spark.createDataFrame([], "item_id int, text string")
    item = spark.createDataFrame([(1, "a")], "item_id int, text string")
    assert lexical_search.search(docs, none).count() == lexical_search.search(docs.where("false"), item).count() == 0
