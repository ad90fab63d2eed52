"""All stages of the corpus pipeline in turn, on a few made-up documents."""

import random

import corpus_pipeline
from starkeep.llm.common import save


def test_each_stage_removes_what_it_is_for(spark, scratch):
    rng = random.Random(11)
    some = lambda n: " ".join(f"{rng.choice('bdfgklmnprst')}{rng.choice('aeiou')}{rng.randrange(10**4)}" for _ in range(n))
    lines = [some(12) for _ in range(20)]
    long, item = some(12_000).split(), some(40)
    near = [*long]
    near[100], near[7000] = "other", "words"
    texts = {
        1: "\n".join(lines),
        2: some(10),  # too short
        3: "\n".join(lines),  # an exact copy
        4: f"{some(60)}\n{lines[3]}\n{some(60)}",  # shares one line
        5: " ".join(long),
        6: " ".join(near),  # a near copy
        7: f"{some(60)} {item.upper()} {some(60)}",  # holds a benchmark item
        8: None,
        9: "",
        10: "spam and eggs " * 200,
        11: some(80),
    }
    rows = [(doc_id, text, "en", "web", len(text or "")) for doc_id, text in texts.items()]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.repartition(3).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")

    left, kept = docs, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        left = save(stage(spark, left, scratch), "stage")
        assert left.columns == docs.columns
        kept.append({r.doc_id: r.text for r in left.collect()})
    quality, deduped, single, clean = kept
    assert set(quality) == {1, 3, 4, 5, 6, 7, 11} and all(quality[k] == texts[k] for k in quality)
    assert set(deduped) == {1, 4, 5, 6, 7, 11}
    assert deduped[4] == "\n".join(texts[4].split("\n")[::2]) and all(deduped[k] == texts[k] for k in (1, 5, 6, 7, 11))
    assert len({5, 6} & set(single)) == 1 and {1, 4, 7, 11} < set(single)
    assert set(clean) == set(single) - {7}

    pieces = corpus_pipeline.run(spark, scratch).collect()
    assert {p.doc_id for p in pieces} == set(clean)
    for doc_id in clean:
        mine = [p for p in pieces if p.doc_id == doc_id]
        assert sum(p.length for p in mine) == mine[0].doc_tokens > len(clean[doc_id].split())


def test_empty_tables(spark, scratch):
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame([], schema).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    assert corpus_pipeline.run(spark, scratch).count() == 0
