"""The corpus pipeline from end to end, on a small corpus made up at random."""

from __future__ import annotations

import random

import corpus_pipeline


def prose(rng, lines, kinds=4000):
    return "\n".join(" ".join(f"word{rng.randrange(kinds)}" for _ in range(15)) + "." for _ in range(lines))


def test_each_stage_drops_what_it_should(spark, tmp_path):
    rng = random.Random(1)
    texts = {i: prose(rng, 8) for i in range(120)}
    texts |= {i: "\n".join(f"#$%& *** W{rng.randrange(9)} !! " * 5 for _ in range(12)) for i in range(120, 170)}  # junk
    words = texts[3].split(" ")
    words[20] = "other"
    near_copy, passage, item = 200, 201, " ".join(f"item{i}" for i in range(40))
    texts[near_copy] = " ".join(words)
    shared = prose(rng, 5)
    texts |= {passage: prose(rng, 6) + "\n" + shared, 202: prose(rng, 6) + "\n" + shared, 203: texts[5] + " " + item, 204: "too short"}
    rows = [(i, t, "en", f"s{i % 2}", len(t)) for i, t in texts.items()] + [(None, None, None, None, None), (300, "", "en", None, 0)]
    folder = str(tmp_path)
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, int(i < 120), 0) for i in range(170) if i % 3], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")

    docs, kept, columns = spark.read.parquet(f"{folder}/documents.parquet"), {}, None
    for name, stage in corpus_pipeline.STAGES[:-1]:
        columns = columns or docs.columns
        docs = stage(spark, docs, folder)
        assert docs.columns == columns
        kept[name] = {r.doc_id: r.text for r in docs.collect()}
        docs = spark.createDataFrame(docs.collect(), docs.schema)

    clean = set(range(120)) - {3, 5}
    assert all(clean <= found.keys() for found in kept.values())
    assert not kept["quality rules"].keys() & {*range(120, 170), 204, 300}
    assert shared in kept["line dedup"][passage] and shared not in kept["line dedup"][202]
    assert 203 in kept["near duplicates"] and 203 not in kept["benchmark decontamination"]

    blocks = corpus_pipeline.run(spark, folder).collect()
    used = {doc_id for block in blocks for doc_id in block.doc_ids}
    assert used <= kept["benchmark decontamination"].keys() and len(used) > 60
    assert all("item0 item1" not in block.text for block in blocks)
