"""Models: the split never leaks, preprocessing follows its rules, least squares equals the minimum-norm answer."""

from threading import Barrier

import numpy as np
import pytest
from pyspark.sql import functions as F

from paddock.operators import models as m


@pytest.fixture(scope="module")
def rows(spark):
    # Made up for the test: 8 rounds of 10 drivers in 3 teams, points falling with the qualifying slot.
    rng = np.random.default_rng(5)
    data = []
    for rnd in range(1, 9):
        for d in range(10):
            q = float(d + 1)
            pts = max(0.0, 26 - 2.5 * q + rng.normal(0, 1))
            data.append((2026, rnd, f"Driver {d}", f"D{d}", f"T{d % 3}", "True" if rnd % 2 else "False", q,
                         None if rnd == 1 else float(rng.normal()), float(rng.normal()), float(rng.random()),
                         float(30 + rnd), None, float(rng.normal()), float(300 + d), pts))
    cols = ("year int, round int, driver string, driver_code string, team string, is_street string, "
            "quali_position double, driver_form double, team_pace_prev double, team_dnf_prev double, "
            "track_temp_avg double, corner_deficit double, straight_deficit double, straight_top_speed double, "
            "points double")
    return spark.createDataFrame(data, cols)


def test_split_holds_out_the_last_rounds(rows):
    s = m.temporal_split(rows, 3)
    test_rounds = {r["round"] for r in s.filter("split = 'test'").select("round").distinct().collect()}
    assert test_rounds == {6, 7, 8}
    assert s.filter("split = 'train' AND round >= 6").count() == 0


def test_split_with_over_a_thousand_rounds_a_season(spark):
    rounds = [(2025, 999), (2025, 1500), (2026, 1), (2026, 2)]
    s = m.temporal_split(spark.createDataFrame(rounds, "year smallint, round smallint"), 2)
    assert sorted((r["year"], r["round"]) for r in s.where("split = 'test'").collect()) == rounds[2:]


def test_preprocessing_rules(rows):
    train = m.temporal_split(rows, 3).filter("split = 'train'")
    design = m.fit_design(train)
    pdf = train.toPandas()
    med = pdf["driver_form"].median()
    imputed = pdf["driver_form"].fillna(med)
    assert design.means["driver_form"] == pytest.approx(imputed.mean())
    assert design.scales["driver_form"] == pytest.approx(imputed.std(ddof=0))
    assert design.scales["corner_deficit"] == 1.0
    assert design.levels["team"] == ["T0", "T1", "T2"]


def test_linear_is_minimum_norm_least_squares(rows):
    split = m.temporal_split(rows, 3)
    train, test = split.filter("split = 'train'"), split.filter("split = 'test'")
    design = m.fit_design(train)
    got = m.fit_and_predict("linear", train, test, design).orderBy("round", "driver").toPandas()
    keep = [*m.KEY, m.TARGET]
    xtr = np.array([r["design"] for r in design.transform(train, keep).collect()])
    ytr = np.array([r[m.TARGET] for r in design.transform(train, keep).collect()])
    xte = np.array([r["design"] for r in design.transform(test, keep).orderBy("round", "driver").collect()])
    mx, my = xtr.mean(0), ytr.mean()
    beta = np.linalg.lstsq(xtr - mx, ytr - my, rcond=None)[0]
    assert np.allclose(got["prediction"], my + (xte - mx) @ beta, atol=1e-6)


def test_forest_beats_the_mean(rows):
    split = m.temporal_split(rows, 3)
    train, test = split.filter("split = 'train'"), split.filter("split = 'test'")
    pred = m.fit_and_predict("forest", train, test, m.fit_design(train), trees=50)
    base = test.withColumn("prediction", F.lit(train.agg(F.avg("points")).first()[0]))
    assert m.r2_of(pred) > m.r2_of(base)


def test_folds_number_all_rows_in_order(spark, rows):
    order = ["driver", "year", "round"]
    plain = sorted(tuple(r) for r in rows.select(order).collect())
    numbered = m.with_position(rows.repartition(5), *order).select("position", *order).collect()
    assert sorted(map(tuple, numbered)) == [(k, *r) for k, r in enumerate(plain)]
    folds = {tuple(r)[:3]: r["fold"] for r in m.ordered_folds(rows, 3).select(*order, "fold").collect()}
    assert [folds[r] for r in plain] == [k * 3 // len(plain) for k in range(len(plain))]
    dealt = [r["n"] for r in m.shuffled_folds(rows, 5).groupBy("fold").agg(F.count("*").alias("n")).collect()]
    assert dealt == [16] * 5
    assert m.with_position(rows.limit(0), *order).count() == 0


def test_scores_by_hand(spark):
    given = spark.createDataFrame([("a", 1.0, 2.0), ("a", 2.0, 2.0), ("a", 6.0, 5.0), ("b", 4.0, 1.0), ("b", 4.0, 4.0)], "model string, points double, prediction double")
    got = {r["model"]: tuple(r)[1:] for r in m.scores(given).collect()}
    assert got["a"] == pytest.approx((3, 1 - 2 / 14, (2 / 3) ** 0.5, 2 / 3))
    assert got["b"][1] is None and got["b"][2:] == pytest.approx((4.5 ** 0.5, 1.5))


def test_cross_validation_scores_folds_side_by_side(rows, monkeypatch):
    together = Barrier(4, timeout=60)

    def predict(kind, train, test, design):
        together.wait()
        return test.select(*m.KEY, m.TARGET, F.col(m.TARGET).alias("prediction"))

    monkeypatch.setattr(m, "fit_and_predict", predict)
    assert m.cross_val_r2(m.shuffled_folds(rows, 4), 4) == [(k, 20, 1.0) for k in range(4)]


def test_grid_search_scores_folds_side_by_side(rows, monkeypatch):
    together, score = Barrier(3, timeout=60), m.grid_scores

    def scored(*args):
        together.wait()
        return score(*args)

    monkeypatch.setattr(m, "grid_scores", scored)
    monkeypatch.setattr(m, "GRID_TREES", (2, 5))
    split = m.temporal_split(rows, 3)
    table, best, _, _ = m.grid_search(split.where("split = 'train'"), split.where("split = 'test'"))
    assert best and len(table) == 24 and all(row[3] is not None for row in table)
