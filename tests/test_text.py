"""Line parsing rules on made-up lines, including odd ones."""

from mixwell.sources import point_text as PT


def test_line_rules(spark):
    cat = spark.createDataFrame([(1, 3, ","), (2, 2, " ")], "dataset_id long, dim int, delimiter string")
    # made-up file lines covering each rule
    lines = [
        (1, 1, "1.5, -2e3 ,+.25", "ok"),
        (2, 1, "   \t\r", "blank"),
        (3, 1, "1,2,3,", "wrong_count"),
        (4, 1, "x1,x2,x3", "bad_token"),
        (5, 1, "1d,2,3", "bad_token"),
        (6, 1, "nan,1,2", "bad_token"),
        (7, 1, "1e999,1,2", "non_finite"),
        (8, 1, "﻿1,2,3", "bad_token"),
        (9, 1, "1,−2,3", "bad_token"),
        (10, 2, "3.0\t\t4.", "ok"),
        (11, 2, " 1  2 \r", "ok"),
        (12, 9, "1,2,3", "unknown_dataset"),
        (13, 1, "0x1A,1,2", "bad_token"),
    ]
    df = spark.createDataFrame(
        [(i, d, "f", i, v, None) for i, d, v, _ in lines],
        "line_id long, dataset_id long, file_name string, line_no long, value string, loaded_at timestamp",
    )
    got = {r["line_id"]: (r["reason"], r["features"]) for r in PT.classify(df, cat).collect()}
    for i, _, _, want in lines:
        reason, feats = got[i]
        assert (reason or "ok") == want, (i, reason, want)
        assert (feats is None) == (want != "ok")
    assert got[1][1] == [1.5, -2000.0, 0.25]
    assert got[10][1] == [3.0, 4.0]
