import os

from corpus_pipeline import STAGES, run

from saldo.session import materialize


def test_stages_keep_the_columns_and_only_drop_rows(spark, data_root):
    folder = os.path.join(data_root, "odd")
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    columns, before = docs.columns, docs.count()
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, folder))
        assert docs.columns[: len(columns)] == columns and 0 < docs.count() <= before
        before = docs.count()
    assert sorted(r.doc_id for r in run(spark, folder).select("doc_id").collect()) == sorted(r.doc_id for r in docs.select("doc_id").collect())
    empty = spark.read.parquet(os.path.join(folder, "documents.parquet")).limit(0)
    assert all(stage(spark, empty, folder).count() == 0 for _, stage in STAGES)
