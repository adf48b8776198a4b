import corpus_pipeline


def test_every_stage_keeps_columns_and_clean_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    columns, counts = docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.stored(stage(spark, docs, sf001), "pipeline-test")
        assert docs.columns == columns + ["shard"] * (name == "sharding")
        counts.append(docs.count())
    assert counts[0] > counts[1] > counts[2] >= counts[3] > 0.5 * counts[0]
    assert counts[4] == counts[5]


def test_odd_rows_and_clashing_names(spark, sf001):
    names = "doc_id long, text string, lang string, source string, row long, key string, measures int, copies int, shard int"
    text = " ".join(f"w{i}" for i in range(80))
    rows = [(None, text, None, None, 1, "k", 1, 1, 1)] * 3 + [(2, None, "en", "s", 1, None, 1, 1, 1), (3, "", "en", "s", 1, "k", 1, 1, 1)]
    for docs in (spark.createDataFrame(rows, names), spark.createDataFrame([], names)):
        for _, stage in corpus_pipeline.STAGES:
            docs = corpus_pipeline.stored(stage(spark, docs, sf001), "pipeline-test")
        assert docs.columns == [n.split()[0] for n in names.split(", ")]
        assert docs.count() in (0, 1, 2)
