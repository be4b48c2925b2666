"""Token counts after edits equal full counts; texts and edits are made up at random."""

from __future__ import annotations

import os
import random

from touchline.llm.token_counts import PieceTree, TokenCounter, apply_edit, count_tokens, recount_edits


def ranks():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")) as file:
        return file.read()


def test_edits_equal_full_counts():
    rng, counter, letters = random.Random(6), TokenCounter(ranks()), " \n\t'sabre12.é  ll"

    def text(*sizes):
        return "".join(rng.choice(letters) for _ in range(rng.choice(sizes)))

    for _ in range(1500):
        now = text(0, 3, 40, 400)
        tree = PieceTree(*counter.text_leaves(now))
        for _ in range(3):
            start = rng.randint(-1, len(now) + 2)
            tree, now, _ = apply_edit(counter, tree, now, start, start + rng.choice([0, 1, 50]), text(0, 1, 10, 3000))
            assert (tree.tokens, tree.sums[0][1]) == (len(counter.encoding.encode_ordinary(now)), len(now))


def test_recount_table(spark):
    docs = spark.createDataFrame([(1, "one two", [(0, 3, "three")], "x"), (2, None, None, None), (None, "", [], "x")],
                                 "doc_id long, text string, edits array<struct<start:long,end:long,insert:string>>, _tree string")
    found = {r.doc_id: r for r in recount_edits(count_tokens(docs, ranks()), ranks()).collect()}
    assert found[1].text == "three two" and found[2].tokens_after == 0 and found[None].n_edits == 0
