"""The corpus pipeline from documents to token files."""

import random

import corpus_pipeline
from rowtide.storage import write_table

SCHEMA = "doc_id long, text string, lang string, source string, place string, row string"


def story(seed, words=120):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(3, 9))) for _ in range(words))


def test_each_stage_works_on_what_the_one_before_kept(spark, tmp_path):
    """Made-up texts; two columns have names that the stages use themselves."""
    item = story(1000, 30)
    texts = {i: story(i) for i in range(40)}
    texts |= {40: texts[3], 41: None, 42: "", 43: "too short", 44: story(44) + " " + item, 45: "again and again " * 60}
    rows = [(i, t, "en", None if i % 7 == 0 else "ab"[i % 2], f"p{i}", None) for i, t in texts.items()]
    rows += [(None, story(50), None, "a", "p", "r"), (5, texts[5], "en", "b", "p5", None)]
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([("q1", item), (None, None)], "item_id string, text string").write.parquet(str(tmp_path / "benchmark.parquet"))

    docs = spark.read.parquet(str(tmp_path / "documents.parquet"))
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = write_table(spark, stage(spark, docs, str(tmp_path)), "stage")
        assert docs.columns == ["doc_id", "text", "lang", "source", "place", "row"]
        kept[name] = [r.doc_id for r in docs.collect()]
    clean = [None, *range(40)]
    by_id = lambda ids: sorted(ids, key=lambda i: -1 if i is None else i)
    assert by_id(kept["quality rules"]) == by_id([*clean, 5, 40, 44])
    assert by_id(kept["near copies"]) == by_id([*clean, 44])
    assert by_id(kept["benchmark decontamination"]) == by_id(clean)
    assert set(kept["source mixture"]) <= set(clean) and max(map(kept["source mixture"].count, clean)) <= 3

    out = corpus_pipeline.STAGES[-1][1](spark, docs, str(tmp_path)).orderBy("start").collect()
    assert [r.doc_id for r in out] == kept["source mixture"]
    assert [r.start for r in out] == [sum(r.n_tokens for r in out[:k]) for k in range(len(out))]


def test_no_documents(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([], "item_id string, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
