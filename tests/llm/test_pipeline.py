"""The corpus pipeline on small tables."""

import corpus_pipeline as C


def test_stages_keep_columns_and_take_effect(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet")
    for name, stage in C.STAGES[:-1]:
        kept = stage(spark, docs, small)
        assert kept.dtypes == docs.dtypes
        assert 0.5 * docs.count() < kept.count() <= docs.count()
        docs = C.stored(kept, name.replace(" ", "_"))
    pieces = C.run(spark, small)
    assert {r.doc_id for r in pieces.select("doc_id").distinct().collect()} == {
        r.doc_id for r in docs.select("doc_id").collect()}


def test_stages_take_odd_rows(spark, small):
    schema = spark.read.parquet(f"{small}/documents.parquet").schema
    rows = [(None, None, None, None, None), (1, "", None, None, 0), (1, "", None, None, 0),
            (2, "plain words here", None, "s", 16)]
    for table in (rows, []):
        docs = spark.createDataFrame(table, schema)
        for _, stage in C.STAGES[:-1]:
            docs = stage(spark, docs, small)
            assert docs.count() == len(table)
        assert C.STAGES[-1][1](spark, docs, small).count() >= len(table)
