"""The pipeline from end to end over made-up documents."""

from __future__ import annotations

import random

from vitrine.llm import jobs

import corpus_pipeline


def prose(rng, n):
    return " ".join(rng.choice(["the", "river", "went", "slowly", "by", "an", "old", "house", "where", "we", "had", "lived"]) + str(rng.randrange(900))
                    for _ in range(n)) + "."


def test_no_text_is_lost_or_doubled(spark, scratch, monkeypatch):
    rng = random.Random(1)
    texts = [prose(rng, 300) for _ in range(40)]
    near = texts[7].replace(" ", "  ", 3).replace("house", "home", 1)
    rows = [(k, t, "en", f"s{k % 3}", 0) for k, t in enumerate(texts)]
    rows += rows[:5]  # repeated rows
    rows += [(None, texts[3], "en", "s1", 0), (None, prose(rng, 200), None, None, None), (9, prose(rng, 200), "en", "s1", 0)]  # no id; an id used twice
    rows += [(100, texts[5].replace(" ", "\n"), "en", "s2", 0), (101, near, "en", "s0", 0), (None, None, "en", "s0", 0), (102, "", "en", "s0", 0)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").repartition(6).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(k, int(k % 9 > 0)) for k in range(40)], "doc_id long, quality int").write.parquet(f"{scratch}/labels.parquet")
    monkeypatch.setattr(jobs, "GOOD_ENOUGH", -1)  # whatever the tiny model says, all go on
    found = corpus_pipeline.run(spark, scratch).collect()
    assert all(r.decodes for r in found)
    assert sorted((r.doc_id is None, r.doc_id or 0) for r in found) == sorted([(False, k) for k in [*range(40), 9, 102]] + [(True, 0)])
    assert len({r.mix_order for r in found}) == len(found)
    assert [name for name, _ in corpus_pipeline.STAGES] == ["quality classifier", "exact dedup", "near dedup", "source mixing", "byte-level BPE"]
