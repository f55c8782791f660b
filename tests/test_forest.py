"""Forests: splits by hand, and one forest answers for all smaller and shallower ones."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from paddock.operators import forest as f
from paddock.operators import models as m


def test_tree_by_hand():
    bins = np.array([[0, 1], [1, 0], [2, 1], [3, 0], [1, 1]], np.uint8)
    means, (feature, cut, left, value, gain) = f.grow_tree(bins, [4, 2], np.array([0.0, 0.0, 6.0, 12.0, 99.0]), np.array([1.0, 1.0, 1.0, 1.0, 0.0]), 1, [0, 1, 30])
    assert [list(x) for x in means] == [[4.5] * 5, [0, 0, 9, 9, 0], [0, 0, 6, 12, 0]]
    assert list(feature) == [0, -1, 0, -1, -1] and list(cut[[0, 2]]) == [1, 2] and list(left) == [1, -1, 3, -1, -1]
    assert list(value) == [4.5, 0, 9, 6, 12] and gain == pytest.approx([81, 0, 18, 0, 0])


def test_smaller_forests_are_part_of_the_largest(spark):
    # Made up for the test: points fall with the first design column, the second is noise.
    rng = np.random.default_rng(3)
    data = [(2026, k, f"Driver {k}", [float(k % 20), float(rng.normal())], float(40 - 2 * (k % 20))) for k in range(120)]
    rows = spark.createDataFrame(data, "year int, round int, driver string, design array<double>, points double")
    fit, held = rows.filter("round < 90"), rows.filter("round >= 90")
    large = f.grown(fit, held, 2, m.KEY, m.TARGET, 12, (1, 4), (3, 30)).filter("tree < 6")
    small = f.grown(fit.repartition(7), held, 2, m.KEY, m.TARGET, 6, (4,), (3,))
    of = lambda df: {(r["round"], r["tree"]): r["p4_3"] for r in df.collect()}
    assert of(large) == pytest.approx(of(small)) and len(of(small)) == 180
    got = m.forest_predictions(fit, held, 2, trees=50)
    assert got.count() == 30 and m.r2_of(got) > 0.95
    each = f.grown(fit, held, 2, m.KEY, m.TARGET, 12, keep_nodes=True).cache()
    shares = f.Forest(each.filter(F.col("row").isNull()), 2).importances()
    assert shares.sum() == pytest.approx(1) and shares[0] > 0.9
