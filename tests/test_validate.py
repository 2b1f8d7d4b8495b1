"""Model validation rules, one made-up model per status."""

import datetime

from mixwell.operators.models import validate_models

NOW = datetime.datetime(2026, 1, 1)
I2 = [[1.0, 0.0], [0.0, 1.0]]


def test_each_rule_gives_its_status(spark):
    cat = spark.createDataFrame([(1, 2)], "dataset_id long, dim int")
    # made-up stored models: (model_id, component, dataset_id, weight, mean, cov_type, cov, variances)
    rows = [
        (1, 0, 1, 0.5, [0.0, 0.0], "full", I2, None),
        (1, 1, 1, 0.5, [1.0, 1.0], "full", [[2.0, 99.0], [0.5, 1.0]], None),   # upper triangle ignored
        (2, 0, 9, 1.0, [0.0, 0.0], "full", I2, None),                          # unknown dataset
        (3, 0, 1, 0.5, [0.0, 0.0], "full", I2, None),
        (3, 0, 1, 0.5, [1.0, 0.0], "full", I2, None),                          # differing rows, one component
        (4, 0, 1, 0.5, [0.0, 0.0], "full", I2, None),
        (4, 2, 1, 0.5, [0.0, 0.0], "full", I2, None),                          # components 0, 2
        (5, 0, 1, 0.4, [0.0, 0.0], "full", I2, None),
        (5, 1, 1, 0.4, [0.0, 0.0], "full", I2, None),                          # weights sum to 0.8
        (6, 0, 1, 1.0, [0.0], "full", I2, None),                               # mean of wrong length
        (7, 0, 1, 1.0, [0.0, 0.0], "full", [[1.0, 0.0]], None),               # not square
        (8, 0, 1, 1.0, [0.0, 0.0], "full", [[1.0, 0.0], [float("nan"), 1.0]], None),
        (9, 0, 1, 1.0, [0.0, 0.0], "full", [[0.0, 0.0], [0.0, 0.0]], None),
        (10, 0, 1, 1.0, [0.0, 0.0], "full", [[1.0, 0.0], [0.0, -1.0]], None),
        (11, 0, 1, 0.0, [0.0, 0.0], "diag", None, [1.0, 2.0]),
        (11, 1, 1, 1.0, [0.0, 0.0], "spherical", None, [3.0]),                 # mixed cov types
        (12, 0, 1, 0.0, [0.0, 0.0], "diag", None, [1.0, 2.0]),
        (12, 1, 1, 1.0, [1.0, 0.0], "diag", None, [3.0, 0.0]),                 # singular, zero weight: ok
        (13, 0, 1, 1.0, [0.0, 0.0], "spherical", None, [2.0]),
        (13, 0, 1, 1.0, [0.0, 0.0], "spherical", None, [2.0]),                 # exact copy counts once
        (14, 0, 1, 1.0, [0.0, 0.0], "diag", None, [1.0]),                      # diag of wrong length
    ]
    models = spark.createDataFrame(
        [r + (NOW,) for r in rows],
        "model_id long, component int, dataset_id long, weight double, mean array<double>, cov_type string, "
        "cov array<array<double>>, variances array<double>, created_at timestamp",
    )
    got = {r["model_id"]: (r["status"], r["n_components"]) for r in validate_models(models, cat).collect()}
    assert got == {
        1: ("ok", 2),
        2: ("unknown_dataset", 1),
        3: ("duplicate_component", 2),
        4: ("bad_numbering", 2),
        5: ("bad_weights", 2),
        6: ("bad_mean", 1),
        7: ("bad_shape", 1),
        8: ("non_finite", 1),
        9: ("zero_covariance", 1),
        10: ("not_psd", 1),
        11: ("unknown_dataset", 2),
        12: ("ok", 2),
        13: ("ok", 1),
        14: ("bad_shape", 1),
    }
