from saldo.session import number_rows


def test_rows_of_a_stored_table_keep_their_numbers(spark, tmp_path):
    path = str(tmp_path / "table")
    spark.range(1000).selectExpr("id % 10 as k", "cast(id as string) as text").repartition(7).write.parquet(path)
    rows = number_rows(spark.read.parquet(path), stored=True)
    first = {r["row"]: (r["k"], r["text"]) for r in rows.select("row", "doc.*").collect()}
    assert len(first) == 1000 and {t for _, t in first.values()} == {str(i) for i in range(1000)}
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1k")  # other tasks, same numbers
    try:
        again = {r["row"]: r["text"] for r in rows.where("doc.k = 3").select("row", "doc.text").collect()}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert again == {row: text for row, (k, text) in first.items() if k == 3}
