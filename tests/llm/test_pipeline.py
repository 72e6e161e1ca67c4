"""The corpus pipeline end to end on a small folder of tables."""

import os
import random

import corpus_pipeline


def test_pipeline(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    result = corpus_pipeline.run(spark, folder)
    assert result.columns == [*docs.columns, "shard", "slot"]
    rows = result.collect()
    assert rows and {r["doc_id"] for r in rows} <= {r["doc_id"] for r in docs.select("doc_id").collect()}


def test_stages_on_odd_rows(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    odd = spark.createDataFrame([(None, None, None), (1, "", "s"), (1, "", "s"), (2, "some words", None)],
                                "doc_id long, text string, source string").selectExpr("*", "1 as tokens", "2 as block", "3 as score")
    for docs in (odd, odd.limit(0)):
        for _, stage in corpus_pipeline.STAGES:
            result = stage(spark, docs, folder)
            assert set(docs.columns) <= set(result.columns)
            assert result.count() <= 2 * docs.count()


def test_exactly_the_clean_documents_stay(spark, tmp_path):
    """Made-up prose with planted junk, copies, edited copies and benchmark passages."""
    rng = random.Random(4)
    vocabulary = ["".join(rng.choice("abcdefghijklmnoprstuvw") for _ in range(rng.randrange(2, 10))) for _ in range(4000)]
    prose = lambda n: ". ".join(" ".join(rng.choice(vocabulary) for _ in range(12)).capitalize() for _ in range(n)) + "."
    junk = lambda n: " ".join(rng.choice(["$$$", "CLICK", "!!!", "#1", "BUY", "|||", "0000", "<<>>"]) for _ in range(12 * n))
    clean = [prose(rng.randrange(8, 30)) for _ in range(150)]
    items = [prose(2) for _ in range(5)]
    edited = [t.replace(t.split()[20], "changed", 1) for t in clean[10:20]]
    passages = [f"{prose(6)} {rng.choice(items)} {prose(6)}" for _ in range(10)]
    bad = [junk(rng.randrange(8, 30)) for _ in range(100)]
    texts = clean + clean[:10] + edited + passages + bad
    rows = [(k, t, "en", "web" if k % 3 else "books", len(t)) for k, t in enumerate(texts)]
    labels = [(k, int(k < 150), 0) for k in [*range(0, 150, 2), *range(180, 280, 2)]]
    for name, data, schema in (("documents", rows, "doc_id long, text string, lang string, source string, n_chars long"),
                               ("labels", labels, "doc_id long, quality int, toxic int"),
                               ("benchmark", list(enumerate(items)), "item_id long, text string")):
        spark.createDataFrame(data, schema).write.parquet(f"{tmp_path}/{name}.parquet")
    result = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r["doc_id"] for r in result} == set(range(150))
    assert len({(r["shard"], r["slot"]) for r in result}) == len(result)
