"""The stages of the corpus preparation on rows without an id and on repeated rows."""

from corpus_pipeline import drop_copies, drop_leaks

SCHEMA = "doc_id long, text string"


def test_copies_of_odd_rows(spark):
    long = " ".join(f"w{k}" for k in range(100))
    rows = [(None, "alone without an id at all"), (None, long), (7, long), (8, long + " x"), (None, None)]
    rows += [(9, "this row was delivered two times")] * 2 + [(None, "and this one too without id")] * 2
    got = drop_copies(spark, spark.createDataFrame(rows, SCHEMA), "").collect()
    want = [rows[0], rows[2], rows[4], rows[5], rows[7]]
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, want))


def test_leaks_in_rows_without_id(spark, tmp_path):
    item = " ".join(f"q{k}" for k in range(30))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = [(None, f"a {item}"), (None, "clean"), (3, item), (4, None)]
    got = drop_leaks(spark, spark.createDataFrame(rows, SCHEMA), str(tmp_path)).collect()
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, [rows[1], rows[3]]))
