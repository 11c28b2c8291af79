from corpus_pipeline import STAGES, drop_leaks, run


def test_stages_on_small_tables(spark, sf0001):
    before = spark.read.parquet(f"{sf0001}/documents.parquet")
    after = run(spark, sf0001)
    kept = after.count()
    assert 0.5 * before.count() < kept < before.count()
    assert after.columns == [*before.columns, "tokens"] and after.select("doc_id").distinct().count() == kept


def test_odd_rows_pass_every_stage(spark, sf0001):
    # documents made up for this test, with nulls, a repeated row and an extra column
    passage = " ".join(f"w{i}" for i in range(40))
    leak = spark.read.parquet(f"{sf0001}/benchmark.parquet").first()["text"]
    rows = [(None, None, None, None), (None, "", "en", 0), (5, "a b c d e f", "en", 11), (5, "a b c d e f", "en", 11),
            (6, "one " * 3 + passage, "en", 5), (7, f"{passage} two three four five " + "x y z " * 30, None, 5), (8, f"so {leak} then", "fr", 1)]
    docs = spark.createDataFrame([(*r, "row") for r in rows], "doc_id long, text string, lang string, n_chars long, row string")
    for name, stage in STAGES[:-1]:
        out = stage(spark, docs, sf0001)
        assert out.schema.names == docs.schema.names, name
        assert stage(spark, docs.limit(0), sf0001).collect() == [], name
        docs = spark.createDataFrame(out.collect(), docs.schema)
    left = {(r["doc_id"], r["text"]) for r in docs.collect()}
    assert left == {(None, None), (None, ""), (5, "a b c d e f"), (6, "one one one"), (7, "two three four five")}
    tokens = STAGES[-1][1](spark, docs, sf0001).collect()
    assert all((len(r["tokens"]) > 0) == bool(r["text"]) for r in tokens) and drop_leaks(spark, docs, sf0001).count() == 5
