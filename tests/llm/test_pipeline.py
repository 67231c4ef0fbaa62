"""What each stage of the corpus pipeline keeps, row by row, on made-up documents."""

from __future__ import annotations

import random
from collections import Counter

import corpus_pipeline


def test_each_stage_keeps_the_right_rows(spark, tmp_path):
    rng = random.Random(7)
    known = ["".join(rng.choices("abcdefghiklmnoprstu", k=rng.randint(3, 9))) for _ in range(500)]
    texts = [" \n".join(rng.choices(known, k=60)) for _ in range(240)]
    # "blarg grumf" stands for insults here.
    toxic = {i for i in range(240) if i % 4 == 0}
    texts = [f"{t} blarg grumf" if i in toxic else t for i, t in enumerate(texts)]
    texts += [f"{texts[i]} {end}".strip() for i in (1, 2, 3) for end in ("", "more")] + [None, "", "one"]
    rows = [(i, t, "en", "ab"[i % 2], len(t or "")) for i, t in enumerate(texts)]
    columns = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame(rows, columns).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(i, 1, int(i in toxic)) for i in range(200)], "doc_id long, quality int, toxic int").write.parquet(
        str(tmp_path / "labels.parquet"))
    stages, folder = dict(corpus_pipeline.STAGES), str(tmp_path)
    docs = spark.read.parquet(str(tmp_path / "documents.parquet"))

    clean = stages["toxicity"](spark, docs, folder)
    assert {r.doc_id for r in clean.collect()} == set(range(len(texts))) - toxic
    single = stages["near copies"](spark, clean, folder)
    kept = {r.doc_id: r for r in single.collect()}
    assert set(kept) == set(range(240)) - toxic | {246, 247, 248}
    mixed = stages["mixture"](spark, single, folder).collect()
    words = Counter()
    for r in mixed:
        assert r.text in kept[r.doc_id].text and r.text == r.text.rstrip() and r.source == kept[r.doc_id].source
        words[r.source] += len(r.text.split())
    sizes = Counter()
    for r in kept.values():
        sizes[r.source] += len((r.text or "").split())
    assert all(0 < words[s] <= 2 * sizes[s] for s in sizes)
    assert abs(sum(words.values()) - 1.5 * sum(sizes.values())) < 100
    packed = stages["packing"](spark, spark.createDataFrame(mixed, columns), folder).collect()
    assert Counter(r.doc_id for r in packed if r.piece == 0) == Counter(r.doc_id for r in mixed)
