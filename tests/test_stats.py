"""Tests and statistics: known answers of the tail functions and Spark results against brute force."""

import numpy as np
import pandas as pd
import pytest
from paddock.operators import stats


def test_mann_whitney_known_answer(spark):
    # Made up for the test: 11 tied temperature groups of 22 rows with the stated retirements per group.
    dnfs = [5, 3, 3, 2, 3, 4, 7, 3, 4, 7, 3]
    rows = [(float(20 + g), i < d) for g, d in enumerate(dnfs) for i in range(22)]
    df = spark.createDataFrame(rows, "track_temp_avg double, dnf boolean")
    r = stats.mann_whitney(df).first()
    assert r["u"] == pytest.approx(4686)
    assert r["p_value"] == pytest.approx(0.21542, abs=1e-5)


def _mid_rank(v):
    return pd.Series(v).rank(method="average").to_numpy()


def test_spearman_against_brute_force(spark):
    rng = np.random.default_rng(0)
    q = rng.integers(1, 21, 120)
    f = np.clip(q + rng.integers(-5, 6, 120), 1, 22)
    street = rng.random(120) < 0.3
    df = spark.createDataFrame([(int(a), int(b), bool(s)) for a, b, s in zip(q, f, street)],
                               "quali_position int, finish_position int, is_street boolean")
    got = {r["grp"]: r for r in stats.spearman(df).collect()}
    for grp, mask in (("all", np.ones(120, bool)), ("street", street), ("non-street", ~street)):
        rho = np.corrcoef(_mid_rank(q[mask]), _mid_rank(f[mask]))[0, 1]
        assert got[grp]["rho"] == pytest.approx(rho, abs=1e-12)
        assert got[grp]["n"] == mask.sum()


def test_correlation_matrix_pairwise_complete(spark):
    rng = np.random.default_rng(1)
    data = rng.normal(size=(60, 8))
    data[rng.random((60, 8)) < 0.1] = np.nan
    cols = list(stats.CORRELATION_COLUMNS)
    pdf = pd.DataFrame(data, columns=cols)
    df = spark.createDataFrame([tuple(None if np.isnan(v) else float(v) for v in row) for row in data],
                               ", ".join(f"{c} double" for c in cols))
    got = {(r["col_a"], r["col_b"]): r["r"] for r in stats.correlation_matrix(df).collect()}
    expect = pdf.corr()
    for a in cols:
        for b in cols:
            assert got[(a, b)] == pytest.approx(expect.loc[a, b], abs=1e-9)


def test_kernel_density_integrates_to_group_share(spark):
    rng = np.random.default_rng(2)
    rows = [(2025, float(v)) for v in rng.normal(1, 0.5, 80)] + [(2026, float(v)) for v in rng.normal(2, 1, 40)]
    df = spark.createDataFrame(rows, "year int, pace_gap_pct double")
    d = stats.kernel_density(df).toPandas()
    for year, share in ((2025, 80 / 120), (2026, 40 / 120)):
        g = d[d["year"] == year].sort_values("point")
        assert np.trapezoid(g["density"], g["x"]) == pytest.approx(share, rel=0.01)


def test_histogram_densities_sum_to_one(spark):
    df = spark.createDataFrame([(float(v),) for v in range(1, 101)], "pace_gap_pct double")
    h = stats.histogram_density(df, bins=40).toPandas()
    assert len(h) == 40 and h["count"].sum() == 100
    assert (h["density"] * (h["bin_end"] - h["bin_start"])).sum() == pytest.approx(1.0)


def _entries(spark, rows):
    return spark.createDataFrame(rows, "track_temp_avg double, dnf boolean, quali_position int, finish_position int, is_street boolean")


def test_permutation_rate_without_cold_races(spark):
    out = stats.permutation_rate(_entries(spark, [(30.0, k % 3 == 0, k, k, True) for k in range(12)])).first()
    assert out["observed"] is None and out["p_value"] is None and out["ci_low"] is None


def test_permutation_correlation_ignores_partitions(spark):
    rows = _entries(spark, [(30.0, False, k % 17, k * 7 % 19, k % 3 == 0) for k in range(300)])
    assert len({stats.permutation_correlation(rows.repartition(n), replicates=500).first()["p_value"] for n in (1, 4, 13)}) == 1


def test_mann_whitney_on_many_rows(spark):
    out = stats.mann_whitney(_entries(spark, [(k + 0.5, k % 5 == 0, 1, 1, True) for k in range(5000)])).first()
    assert 0 < out["p_value"] < 1


def test_bootstrap_interval_of_a_large_team(spark):
    # Made up: the interval of a mean over many rows is close to the normal one, and no partitioning changes it
    rng = np.random.default_rng(2)
    rows = [("big", k, float(v)) for k, v in enumerate(rng.normal(0.5, 1, 20_000))] + [("one", 1, 3.0)]
    pairs = spark.createDataFrame(rows, "team string, round int, diff double")
    first, again = ({r["team"]: r for r in stats.bootstrap_mean(pairs.repartition(n), replicates=400).collect()} for n in (2, 7))
    big = first["big"]
    assert (big["ci_low"], big["ci_high"]) == (again["big"]["ci_low"], again["big"]["ci_high"])
    half = 1.96 * np.std([r[2] for r in rows[:-1]]) / 20_000 ** 0.5
    assert abs(big["ci_low"] - (big["mean_diff"] - half)) < half / 4 and abs(big["ci_high"] - (big["mean_diff"] + half)) < half / 4
    assert tuple(first["one"])[1:] == (1, 3.0, 3.0, 3.0, True)
