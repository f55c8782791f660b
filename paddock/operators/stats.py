"""Hypothesis tests, correlations and descriptive statistics over the driver-by-race table.

Counting, ranking and aggregation run on Spark.  Ranks are mid-ranks built
from value counts (one row per distinct value and group), so no window ever
holds a whole table.  Only the last step, statistic to p-value, is scalar
(``paddock.functions.distributions``), on one aggregated row per group.
Resampling tests draw their replicates from the sufficient counts of the
data with a generator seeded by the replicate's group, so results do not
depend on partitioning.
"""

from __future__ import annotations

import hashlib
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paddock.functions import distributions as dist
from paddock.functions.numeric import median


# ---------------------------------------------------------------------------
# Shared building blocks


def mid_ranks(df: DataFrame, value: str, by: list[str], out: str = "_rank") -> DataFrame:
    """Average ranks of ``value`` within ``by`` groups (ties share the mean of their positions).

    Ranks come from the counts of each distinct value: a window over the
    distinct values of a group, never over its rows.
    """
    counts = df.groupBy(*by, value).agg(F.count(F.lit(1)).alias("_c"))
    before = Window.partitionBy(*by).orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.withColumn("_before", F.coalesce(F.sum("_c").over(before), F.lit(0)))
    counts = counts.select(*by, value, (F.col("_before") + (F.col("_c") + 1) / 2.0).alias(out),
                           F.col("_c").alias(f"{out}_ties"))
    return df.join(counts, [*by, value])


def _tie_term(df: DataFrame, value: str, by: list[str]) -> DataFrame:
    """Sum of t^3 - t over the tie groups of ``value`` within each group."""
    c = df.groupBy(*by, value).agg(F.count(F.lit(1)).cast("double").alias("_t"))
    return c.groupBy(*by).agg(F.sum(F.pow("_t", 3) - F.col("_t")).alias("_ties"))


def pearson(x: str, y: str) -> Column:
    """Pearson correlation of the rows where both are present; null when either is constant."""
    return F.try_divide(F.regr_sxy(y, x), F.sqrt(F.regr_sxx(y, x) * F.regr_syy(y, x)))


def heat_split(races: DataFrame) -> DataFrame:
    """Race rows with a temperature, flagged hot at or above their median track temperature.

    The median is a scalar subquery: computed once, then compared in the scan.
    """
    r = races.filter(F.col("track_temp_avg").isNotNull()).withColumn("_temp", F.col("track_temp_avg").cast("double"))
    med = r.agg(median(F.col("_temp"))).scalar()
    return r.withColumn("median_temp", med).withColumn("hot", F.col("_temp") >= F.col("median_temp"))


def _cells(split: DataFrame) -> DataFrame:
    return split.agg(
        F.first("median_temp").alias("median_temp"),
        F.count_if(F.col("hot") & F.col("dnf")).alias("hot_dnf"),
        F.count_if(F.col("hot") & ~F.col("dnf")).alias("hot_ok"),
        F.count_if(~F.col("hot") & F.col("dnf")).alias("cold_dnf"),
        F.count_if(~F.col("hot") & ~F.col("dnf")).alias("cold_ok"))


# ---------------------------------------------------------------------------
# Retirement and heat


def chi_square_split(races: DataFrame) -> DataFrame:
    """Chi-square test of retirements against the median temperature split, with Yates' correction."""
    c = _cells(heat_split(races))
    a, b, cc, d = (F.col(x).cast("double") for x in ("hot_dnf", "hot_ok", "cold_dnf", "cold_ok"))
    n = a + b + cc + d
    r1, r2, c1, c2 = a + b, cc + d, a + cc, b + d
    chi2 = None
    for o, e in ((a, r1 * c1 / n), (b, r1 * c2 / n), (cc, r2 * c1 / n), (d, r2 * c2 / n)):
        moved = F.abs(o - e) - F.least(F.lit(0.5), F.abs(o - e))
        term = F.try_divide(moved * moved, e)
        chi2 = term if chi2 is None else chi2 + term
    out = c.withColumn("chi2", chi2)
    return out.select(F.col("median_temp").cast("double").alias("median_temp"), "hot_dnf", "hot_ok", "cold_dnf",
                      "cold_ok", "chi2", dist.chi2_sf_1df_col(F.col("chi2")).alias("p_value"))


def _fisher(cells: DataFrame) -> DataFrame:
    a, b, c, d = (F.col(x) for x in ("hot_dnf", "hot_ok", "cold_dnf", "cold_ok"))
    odds = F.when(b * c != 0, (a * d).cast("double") / (b * c).cast("double"))
    p = dist.hypergeom_sf_col(a, a + b, a + c, a + b + c + d)
    return cells.withColumn("odds_ratio", odds).withColumn("p_value", p)


def fisher_exact(races: DataFrame) -> DataFrame:
    """One-sided Fisher exact test that hot races have more retirements."""
    return _fisher(_cells(heat_split(races))).select("hot_dnf", "hot_ok", "cold_dnf", "cold_ok", "odds_ratio",
                                                     "p_value")


def stratum_fisher(races: DataFrame) -> DataFrame:
    """The Fisher test on non-street circuits only, the median recomputed there."""
    r = races.filter(F.col("is_street") == F.lit(False))
    f = _fisher(_cells(heat_split(r)))
    return f.select(F.col("median_temp").cast("double").alias("median_temp"), "hot_dnf", "hot_ok", "cold_dnf",
                    "cold_ok", "odds_ratio", "p_value")


def mann_whitney(races: DataFrame) -> DataFrame:
    """Rank-sum test that retired entries raced hotter than the rest (alternative 'greater')."""
    r = races.filter(F.col("track_temp_avg").isNotNull()).select(
        F.lit(1).alias("_g"), F.col("track_temp_avg").cast("double").alias("_v"), "dnf")
    ranked = mid_ranks(r, "_v", ["_g"])
    s = ranked.groupBy("_g").agg(
        F.count_if(F.col("dnf")).alias("n_dnf"), F.count_if(~F.col("dnf")).alias("n_other"),
        F.sum(F.when(F.col("dnf"), F.col("_rank"))).alias("_r1"),
        F.max("_rank_ties").alias("_max_tie"))
    s = s.join(_tie_term(r, "_v", ["_g"]), "_g")
    n1, n2 = F.col("n_dnf").cast("double"), F.col("n_other").cast("double")
    n = n1 + n2
    u = F.coalesce(F.col("_r1"), F.lit(0.0)) - n1 * (n1 + 1) / 2
    sd = F.sqrt(n1 * n2 / 12 * ((n + 1) - F.try_divide(F.col("_ties"), n * (n - 1))))
    z = F.try_divide(u - n1 * n2 / 2 - 0.5, sd)
    use_normal = (F.col("_max_tie") > 1) | (F.col("n_dnf") > 8) | (F.col("n_other") > 8)
    s = s.withColumn("u", u).withColumn("_z", z)
    p = F.when(use_normal, dist.normal_sf_col(F.col("_z"))).otherwise(
        # both branches run for every row, so the exact count gets nothing where it doesn't apply
        dist.rank_sum_sf_col(F.when(~use_normal, F.col("u")), F.col("n_dnf"), F.col("n_other")))
    return s.select("n_dnf", "n_other", "u", p.alias("p_value"))


def _replicate_seed(seed: int, *keys) -> np.random.Generator:
    h = np.frombuffer(hashlib.sha256(repr((seed, *keys)).encode()).digest()[:8], dtype=np.uint64)[0]
    return np.random.default_rng(int(h))


def permutation_rate(races: DataFrame, replicates: int = 10_000, seed: int = 42) -> DataFrame:
    """Permutation test of the hot-minus-cold retirement rate.

    Shuffling the retirement labels over the rows with the hot flag fixed
    leaves the number of retirements landing on hot rows hypergeometric, so
    each replicate draws that count from the table's margins; the data
    reduce to four counts before any replicate is made.  If all races are on
    one side of the median there is no difference: it, its p-value and its
    interval are null.
    """
    cells = _cells(heat_split(races)).select("hot_dnf", "hot_ok", "cold_dnf", "cold_ok")

    def draw(it):
        for pdf in it:
            rows = []
            for _, c in pdf.iterrows():
                a, b, cc, d = (int(c[k]) for k in ("hot_dnf", "hot_ok", "cold_dnf", "cold_ok"))
                n_hot, n_cold, k = a + b, cc + d, a + cc
                rng = _replicate_seed(seed, "permutation_rate")
                x = rng.hypergeometric(k, n_hot + n_cold - k, n_hot, size=replicates) if n_hot and n_cold \
                    else np.zeros(replicates, dtype=int)
                diffs = x / n_hot - (k - x) / n_cold if n_hot and n_cold else np.full(replicates, np.nan)
                rows.append(pd.DataFrame({"replicate": np.arange(replicates), "hot_dnf_draw": x, "diff": diffs}))
            yield pd.concat(rows) if rows else pd.DataFrame({"replicate": [], "hot_dnf_draw": [], "diff": []})

    reps = cells.mapInPandas(draw, "replicate long, hot_dnf_draw long, diff double")
    observed = cells.select(
        (F.try_divide(F.col("hot_dnf"), F.col("hot_dnf") + F.col("hot_ok"))
         - F.try_divide(F.col("cold_dnf"), F.col("cold_dnf") + F.col("cold_ok"))).alias("observed"),
        F.col("hot_dnf").alias("_a"))
    reps = reps.withColumn("diff", F.nanvl("diff", F.lit(None)))
    # Differences are compared through integer counts: the rate difference rises with the hot count.
    return reps.agg(observed.select("observed").scalar().alias("observed"),
                    F.count(F.lit(1)).alias("replicates"),
                    F.avg(F.when(F.col("diff").isNotNull(), F.col("hot_dnf_draw") >= observed.select("_a").scalar())
                          .cast("double")).alias("p_value"),
                    F.percentile("diff", 0.025).alias("ci_low"), F.percentile("diff", 0.975).alias("ci_high"))


# ---------------------------------------------------------------------------
# Teammate comparisons


def paired_t(pairs: DataFrame) -> DataFrame:
    """Paired t-test per team that the first driver's gap is smaller (alternative 'less')."""
    s = pairs.groupBy("team", "driver_a", "driver_b").agg(
        F.count(F.lit(1)).alias("n"), F.avg("diff").alias("mean_diff"), F.stddev_samp("diff").alias("_sd"))
    ok = (F.col("n") >= 2) & (F.col("_sd") > 0)
    t = F.when(ok, F.col("mean_diff") / (F.col("_sd") / F.sqrt(F.col("n").cast("double"))))
    s = s.withColumn("t", t).withColumn("df", (F.col("n") - 1).cast("int"))
    return s.select("team", F.concat_ws(" - ", "driver_a", "driver_b").alias("pair"), "n", "mean_diff", "t", "df",
                    F.when(ok, dist.t_cdf_col(F.col("t"), F.col("df"))).alias("p_value"))


def signed_rank(pairs: DataFrame, alternative: str = "less") -> DataFrame:
    """Wilcoxon signed-rank test per team on non-zero differences.

    Exact null distribution for up to 50 untied pairs, otherwise the normal
    approximation with tie-corrected variance and no continuity correction.
    """
    nz = pairs.filter(F.col("diff") != 0).withColumn("_abs", F.abs(F.col("diff")))
    keys = ["team", "driver_a", "driver_b"]
    ranked = mid_ranks(nz, "_abs", keys)
    s = ranked.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.when(F.col("diff") > 0, F.col("_rank")).otherwise(0.0)).alias("w_plus"),
        F.sum(F.when(F.col("diff") < 0, F.col("_rank")).otherwise(0.0)).alias("w_minus"),
        F.max("_rank_ties").alias("_max_tie"))
    s = s.join(_tie_term(nz, "_abs", keys), keys)
    n = F.col("n").cast("double")
    mean = n * (n + 1) / 4
    var = n * (n + 1) * (2 * n + 1) / 24 - F.col("_ties") / 48
    z = F.try_divide(F.col("w_plus") - mean, F.sqrt(var))
    exact = (F.col("n") <= 50) & (F.col("_max_tie") <= 1)
    w_exact = F.when(exact, F.col("w_plus"))  # both branches run for every row
    lower_exact = dist.signed_rank_cdf_col(w_exact, F.col("n"))
    upper_exact = 1 - dist.signed_rank_cdf_col(w_exact - 1, F.col("n"))
    lower_norm = dist.normal_cdf_col(F.col("_z"))
    s = s.withColumn("_z", z)
    lower = F.when(exact, lower_exact).otherwise(lower_norm)
    if alternative == "less":
        stat, p = F.col("w_plus"), lower
    elif alternative == "two-sided":
        upper = F.when(exact, upper_exact).otherwise(1 - lower_norm)
        stat, p = F.least("w_plus", "w_minus"), F.least(F.lit(1.0), 2 * F.least(lower, upper))
    else:
        raise ValueError(f"unknown alternative {alternative!r}")
    teams = pairs.select(*keys).distinct()
    out = teams.join(s.select(*keys, "n", stat.alias("statistic"), p.alias("p_value")), keys, "left")
    return out.select("team", F.concat_ws(" - ", "driver_a", "driver_b").alias("pair"),
                      F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"), "statistic", "p_value")


# Resampling counts that a task holds at once.
CHUNK = 1 << 21


def bootstrap_mean(pairs: DataFrame, replicates: int = 10_000, seed: int = 42, blocks: int = 20) -> DataFrame:
    """Percentile bootstrap interval of each team's mean difference.

    Replicate means are drawn as multinomial resampling counts over a team's
    differences.  The replicates of a team are dealt to ``blocks`` tasks, each
    with a generator of its own seed, so the result does not depend on
    partitioning; a task holds about CHUNK counts at once.  Spark takes the
    percentiles of the replicate means.
    """
    def resample(key, pdf):
        team, block = key[0], int(key[1])
        v = np.sort(pdf["diff"].to_numpy(dtype=float))
        n, many = len(v), len(range(block, replicates, blocks))
        rng, size = _replicate_seed(seed, "bootstrap_mean", team, block), max(1, CHUNK // len(v))
        means = [rng.multinomial(n, np.full(n, 1.0 / n), size=min(size, many - at)) @ v / n for at in range(0, many, size)]
        return pd.DataFrame({"team": team, "mean": np.concatenate(means) if means else []})

    reps = (pairs.select("team", "diff", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))
            .groupBy("team", "block").applyInPandas(resample, "team string, mean double"))
    ci = reps.groupBy("team").agg(F.percentile("mean", 0.025).alias("ci_low"),
                                  F.percentile("mean", 0.975).alias("ci_high"))
    s = pairs.groupBy("team").agg(F.count(F.lit(1)).alias("n"), F.avg("diff").alias("mean_diff"))
    return (s.join(ci, "team")
             .select("team", "n", "mean_diff", "ci_low", "ci_high",
                     ((F.col("ci_high") < 0) | (F.col("ci_low") > 0)).alias("excludes_zero")))


def teammate_significance(pairs: DataFrame, min_rounds: int = 5, alpha: float = 0.05) -> DataFrame:
    """Two-driver teams with enough shared rounds: mean difference and a two-sided signed-rank verdict."""
    s = pairs.groupBy("team", "driver_a", "driver_b").agg(F.count(F.lit(1)).alias("rounds"),
                                                         F.avg("diff").alias("_mean"))
    s = s.filter(F.col("rounds") >= min_rounds)
    w = signed_rank(pairs, "two-sided").select("team", "n", F.col("p_value").alias("_p"))
    j = s.join(w, "team", "left")
    p = F.when(F.col("n") > 0, F.bround(F.col("_p"), 4))
    return j.select("team", F.concat_ws(" - ", "driver_a", "driver_b").alias("pair"),
                    F.bround("_mean", 3).alias("mean_diff"), "rounds", p.alias("p_value"),
                    F.when(p.isNotNull(), p < alpha).alias("significant"))


# ---------------------------------------------------------------------------
# Qualifying against finish

GROUPS = ("all", "street", "non-street")


def _grouped_positions(races: DataFrame) -> DataFrame:
    r = races.filter(F.col("quali_position").isNotNull() & F.col("finish_position").isNotNull()).select(
        F.col("quali_position").cast("double").alias("q"), F.col("finish_position").cast("double").alias("f"),
        "is_street")
    grp = F.explode(F.array(F.lit("all"), F.when(F.col("is_street"), F.lit("street"))
                            .when(~F.col("is_street"), F.lit("non-street"))))
    return r.select("q", "f", grp.alias("grp")).filter(F.col("grp").isNotNull())


def spearman(races: DataFrame) -> DataFrame:
    """Rank correlation of qualifying and finishing positions per circuit group, two-sided p-values."""
    g = _grouped_positions(races)
    ranked = mid_ranks(mid_ranks(g, "q", ["grp"], "_rq"), "f", ["grp"], "_rf")
    s = ranked.groupBy("grp").agg(F.count(F.lit(1)).alias("n"), pearson("_rq", "_rf").alias("rho"))
    n = F.col("n").cast("double")
    t = F.try_divide(F.col("rho") * F.sqrt(n - 2), F.sqrt(1 - F.col("rho") * F.col("rho")))
    p = (F.when((F.col("n") < 3) | F.col("rho").isNull(), F.lit(None).cast("double"))
          .when(F.abs(F.col("rho")) >= 1, F.lit(0.0))
          .otherwise(dist.t_two_sided_col(t, n - 2)))
    groups = races.sparkSession.createDataFrame([(x,) for x in GROUPS], "grp string")
    return groups.join(s, "grp").select("grp", "n", "rho", p.alias("p_value"))


def _rho_from_counts(cells: np.ndarray, qv: np.ndarray, fv: np.ndarray, q_idx, f_idx) -> np.ndarray:
    """Spearman rho of each replicate's group from its (q, f) cell counts (replicates x cells)."""
    nq, nf = len(qv), len(fv)
    cq = np.zeros((cells.shape[0], nq))
    cf = np.zeros((cells.shape[0], nf))
    np.add.at(cq.T, q_idx, cells.T)
    np.add.at(cf.T, f_idx, cells.T)
    rq = np.cumsum(cq, axis=1) - cq + (cq + 1) / 2
    rf = np.cumsum(cf, axis=1) - cf + (cf + 1) / 2
    n = cells.sum(axis=1)
    sq, sf = (cq * rq).sum(1), (cf * rf).sum(1)
    sqq, sff = (cq * rq * rq).sum(1), (cf * rf * rf).sum(1)
    sqf = (cells * rq[:, q_idx] * rf[:, f_idx]).sum(1)
    with np.errstate(invalid="ignore", divide="ignore"):
        cov = sqf - sq * sf / n
        return cov / np.sqrt((sqq - sq * sq / n) * (sff - sf * sf / n))


def permutation_correlation(races: DataFrame, replicates: int = 10_000, seed: int = 42,
                            alternative: str = "two-sided") -> DataFrame:
    """Permutation test of rho(street) - rho(non-street) under shuffled circuit labels.

    Ranks depend on the rows only through the counts of each (qualifying,
    finish) pair, so Spark reduces the rows to those counts; each replicate
    deals the street labels over the pairs as a multivariate hypergeometric
    draw and re-ranks both groups from the dealt counts.
    """
    r = races.filter(F.col("quali_position").isNotNull() & F.col("finish_position").isNotNull()
                     & F.col("is_street").isNotNull())
    cells = r.groupBy(F.col("quali_position").cast("double").alias("q"),
                      F.col("finish_position").cast("double").alias("f")).agg(
        F.count(F.lit(1)).alias("c"), F.count_if(F.col("is_street")).alias("s"))
    packed = cells.groupBy(F.lit(1).alias("_g")).agg(F.sort_array(F.collect_list(F.struct("q", "f", "c", "s"))).alias("cells"))

    def draw(key, pdf):
        cl = pdf["cells"].iloc[0]
        q = np.array([x["q"] for x in cl]); f = np.array([x["f"] for x in cl])
        c = np.array([x["c"] for x in cl], dtype=np.int64); s = np.array([x["s"] for x in cl], dtype=np.int64)
        qv, q_idx = np.unique(q, return_inverse=True)
        fv, f_idx = np.unique(f, return_inverse=True)
        rng = _replicate_seed(seed, "permutation_correlation")
        street = rng.multivariate_hypergeometric(c, int(s.sum()), size=replicates)
        diffs = (_rho_from_counts(street, qv, fv, q_idx, f_idx)
                 - _rho_from_counts(c[None, :] - street, qv, fv, q_idx, f_idx))
        return pd.DataFrame({"replicate": np.arange(replicates), "diff": diffs})

    reps = packed.groupBy("_g").applyInPandas(draw, "replicate long, diff double")
    obs = spearman(r).groupBy().agg(
        (F.max(F.when(F.col("grp") == "street", F.col("rho")))
         - F.max(F.when(F.col("grp") == "non-street", F.col("rho")))).alias("observed"))
    observed = obs.select("observed").scalar()
    j = reps.withColumn("observed", observed)
    if alternative == "two-sided":
        hit = F.abs(F.col("diff")) >= F.abs(F.col("observed")) - 1e-12
    elif alternative == "greater":
        hit = F.col("diff") >= F.col("observed") - 1e-12
    else:
        hit = F.col("diff") <= F.col("observed") + 1e-12
    return j.agg(F.first("observed").alias("observed"), F.count(F.lit(1)).alias("replicates"),
                 F.avg(F.when(F.col("observed").isNotNull(), F.coalesce(hit, F.lit(False))).cast("double")).alias("p_value"))


def linear_trend(races: DataFrame) -> DataFrame:
    """Least-squares line of finishing on qualifying position per circuit group."""
    g = _grouped_positions(races)
    s = g.groupBy("grp").agg(F.count(F.lit(1)).alias("n"), F.try_divide(F.regr_sxy("f", "q"), F.regr_sxx("f", "q"))
                             .alias("slope"), F.avg("q").alias("_mx"), F.avg("f").alias("_my"))
    s = s.withColumn("slope", F.when(F.col("slope").isNotNull() & (F.col("n") > 1), F.col("slope")))
    groups = races.sparkSession.createDataFrame([(x,) for x in GROUPS], "grp string")
    return groups.join(s, "grp").select("grp", "n", "slope",
                                        (F.col("_my") - F.col("slope") * F.col("_mx")).alias("intercept"))


# ---------------------------------------------------------------------------
# Descriptive statistics

CORRELATION_COLUMNS = ("quali_position", "finish_position", "points", "pace_gap_pct", "pit_stops", "overtakes_made",
                       "track_temp_avg", "clean_laps")


def correlation_matrix(df: DataFrame, cols=CORRELATION_COLUMNS) -> DataFrame:
    """Pearson matrix of all ordered pairs, each pair over the rows where both are present."""
    d = df.select(*[F.col(c).cast("double").alias(c) for c in cols])
    aggs = []
    for a in cols:
        for b in cols:
            aggs += [F.regr_count(b, a).alias(f"n|{a}|{b}"), pearson(a, b).alias(f"r|{a}|{b}")]
    one = d.agg(*aggs)
    pairs = F.explode(F.array(*[F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"),
                                         F.col(f"`n|{a}|{b}`").alias("n"), F.col(f"`r|{a}|{b}`").alias("r"))
                                for a in cols for b in cols]))
    out = one.select(pairs.alias("p")).select("p.*")
    return out.select("col_a", "col_b", "n", F.when(F.col("n") >= 2, F.col("r")).alias("r"))


DESCRIBED_COLUMNS = ("quali_position", "finish_position", "points", "number_of_laps", "total_laps", "clean_laps",
                     "median_clean_lap_s", "best_lap_s", "gap_to_leader_s", "laps_down", "pit_stops",
                     "overtakes_made", "track_temp_avg", "track_temp_max", "air_temp_avg", "humidity_avg", "pace_gap",
                     "pace_gap_pct")


def describe_columns(df: DataFrame, cols=DESCRIBED_COLUMNS, by: str = "year") -> DataFrame:
    """Count, mean, sample deviation, extremes and exact quartiles per group and column."""
    long = df.select(by, F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"),
                                                      F.col(c).cast("double").alias("v")) for c in cols]))
                     .alias("_p")).select(by, "_p.*").filter(F.col("v").isNotNull())
    q = F.percentile("v", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)))
    s = long.groupBy(by, "column_name").agg(
        F.count(F.lit(1)).alias("count"), F.avg("v").alias("mean"), F.stddev_samp("v").alias("std"),
        F.min("v").alias("min"), q.alias("_q"), F.max("v").alias("max"))
    return s.select(by, "column_name", "count", "mean", F.when(F.col("count") >= 2, F.col("std")).alias("std"),
                    "min", F.col("_q")[0].alias("p25"), F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p75"),
                    "max")


def box_stats(values: DataFrame, value: str = "pace_gap_pct", by: str = "team") -> DataFrame:
    """Box-plot figures per group: quartiles, whiskers within 1.5 IQR and outlier count."""
    v = values.select(by, F.col(value).cast("double").alias("_v"))
    q = v.groupBy(by).agg(F.count(F.lit(1)).alias("n"),
                          F.percentile("_v", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).alias("_q"))
    q = q.select(by, "n", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3"))
    q = q.withColumn("iqr", F.col("q3") - F.col("q1"))
    j = v.join(q.select(by, "q1", "q3", "iqr"), by)
    lo, hi = F.col("q1") - 1.5 * F.col("iqr"), F.col("q3") + 1.5 * F.col("iqr")
    w = j.groupBy(by).agg(F.min(F.when(F.col("_v") >= lo, F.col("_v"))).alias("whisker_low"),
                          F.max(F.when(F.col("_v") <= hi, F.col("_v"))).alias("whisker_high"))
    out = q.join(w, by)
    outl = (j.join(w, by).groupBy(by)
             .agg(F.count_if((F.col("_v") < F.col("whisker_low")) | (F.col("_v") > F.col("whisker_high")))
                  .alias("outliers")))
    out = out.join(outl, by)
    rank = F.row_number().over(Window.orderBy("median", by)).cast("int")
    return out.select(by, "n", "q1", "median", "q3", "iqr", "whisker_low", "whisker_high", "outliers",
                      rank.alias("rank"))


def histogram_density(values: DataFrame, value: str = "pace_gap_pct", bins: int = 40) -> DataFrame:
    """Equal-width density histogram; the maximum falls in the last bin, empty bins are listed."""
    v = values.select(F.col(value).cast("double").alias("_v"))
    s = v.agg(F.min("_v").alias("lo"), F.max("_v").alias("hi"), F.count(F.lit(1)).alias("n"))
    flat = F.col("hi") == F.col("lo")
    s = s.withColumn("_bins", F.when(flat, F.lit(1)).otherwise(F.lit(bins))) \
         .withColumn("_lo", F.when(flat, F.col("lo") - 0.5).otherwise(F.col("lo"))) \
         .withColumn("_width", F.when(flat, F.lit(1.0)).otherwise((F.col("hi") - F.col("lo")) / bins))
    grid = s.filter(F.col("n") > 0).select("_lo", "_width", "n", F.explode(F.sequence(F.lit(0), F.col("_bins") - 1))
                                           .alias("bin"))
    b = F.least(F.floor((F.col("_v") - F.col("_lo")) / F.col("_width")).cast("int"), F.col("_bins") - 1)
    counts = v.select(*[s.select(c).scalar().alias(c) for c in ("_lo", "_width", "_bins")], "_v")
    counts = counts.select(b.alias("bin")).groupBy("bin").agg(F.count(F.lit(1)).alias("count"))
    out = grid.join(counts, "bin", "left")
    start = F.col("_lo") + F.col("bin") * F.col("_width")
    cnt = F.coalesce(F.col("count"), F.lit(0)).cast("bigint")
    return out.select(F.col("bin").cast("int").alias("bin"), start.alias("bin_start"),
                      (start + F.col("_width")).alias("bin_end"), cnt.alias("count"),
                      (cnt / (F.col("n") * F.col("_width"))).alias("density"))


def kernel_density(values: DataFrame, value: str = "pace_gap_pct", by: str = "year", points: int = 200) -> DataFrame:
    """Gaussian kernel density per group on a fixed grid, weighted by the group's share of all values.

    Each value adds its kernel to the ``points`` grid positions of its group:
    the work is values x grid points, linear in the data.
    """
    v = values.select(by, F.col(value).cast("double").alias("_v"))
    g = v.groupBy(by).agg(F.count(F.lit(1)).alias("_n"), F.stddev_samp("_v").alias("_s"), F.min("_v").alias("_lo"),
                          F.max("_v").alias("_hi"))
    g = g.withColumn("_total", v.agg(F.count(F.lit(1))).scalar())
    g = g.filter((F.col("_n") >= 2) & (F.col("_s") > 0)).withColumn("_h", F.col("_s") * F.pow(F.col("_n"), -0.2))
    g = g.withColumn("_x0", F.col("_lo") - 3 * F.col("_h")).withColumn("_x1", F.col("_hi") + 3 * F.col("_h"))
    j = v.join(g, by).withColumn("point", F.explode(F.sequence(F.lit(0), F.lit(points - 1))))
    x = F.col("_x0") + (F.col("_x1") - F.col("_x0")) * F.col("point") / F.lit(points - 1)
    z = (x - F.col("_v")) / F.col("_h")
    phi = F.exp(-0.5 * z * z) / F.lit(float(np.sqrt(2 * np.pi)))
    j = j.withColumn("x", x).withColumn("_phi", phi)
    d = j.groupBy(by, "point").agg(
        F.first("x").alias("x"),
        (F.sum("_phi") / (F.first("_total") * F.first("_h"))).alias("density"))
    return d.select(by, F.col("point").cast("int").alias("point"), "x", "density")


def union_labelled(frames: dict[str, DataFrame], label: str = "label") -> DataFrame:
    """Stack frames of the same columns with a label column naming their source."""
    return reduce(DataFrame.unionByName, [df.withColumn(label, F.lit(name)) for name, df in frames.items()])



# Reference SQL (DuckDB) of the correlation, trend and description tables over the latest season.
def _race_rows_sql(body: str) -> str:
    from paddock.operators.season import _season_sql
    return _season_sql(body)


CORRELATION_MATRIX_SQL = _race_rows_sql(
    "SELECT col_a, col_b, n, CASE WHEN n >= 2 THEN r END AS r FROM (\n"
    + "\nUNION ALL\n".join(
        f"SELECT '{a}' AS col_a, '{b}' AS col_b, regr_count(CAST({b} AS DOUBLE), CAST({a} AS DOUBLE)) AS n, "
        f"regr_sxy(CAST({b} AS DOUBLE), CAST({a} AS DOUBLE)) / nullif(sqrt(regr_sxx(CAST({b} AS DOUBLE), "
        f"CAST({a} AS DOUBLE)) * regr_syy(CAST({b} AS DOUBLE), CAST({a} AS DOUBLE))), 0) AS r "
        f"FROM pace WHERE year = (SELECT year FROM season)"
        for a in CORRELATION_COLUMNS for b in CORRELATION_COLUMNS)
    + ")")

LINEAR_TREND_SQL = _race_rows_sql(r"""
SELECT grp, n, slope, my - slope * mx AS intercept FROM (
  SELECT grp, count(*) AS n, CASE WHEN count(*) > 1 THEN regr_sxy(f, q) / nullif(regr_sxx(f, q), 0) END AS slope,
         avg(q) AS mx, avg(f) AS my
  FROM (SELECT CAST(quali_position AS DOUBLE) AS q, CAST(finish_position AS DOUBLE) AS f, g.grp
        FROM pace, (VALUES ('all'), ('street'), ('non-street')) g(grp)
        WHERE year = (SELECT year FROM season) AND quali_position IS NOT NULL AND finish_position IS NOT NULL
          AND (g.grp = 'all' OR (g.grp = 'street' AND is_street) OR (g.grp = 'non-street' AND NOT is_street)))
  GROUP BY grp)
""")

DESCRIBE_COLUMNS_SQL = _race_rows_sql(
    "SELECT year, column_name, count(v) AS count, avg(v) AS mean, "
    "CASE WHEN count(v) >= 2 THEN stddev_samp(v) END AS std, min(v) AS min, quantile_cont(v, 0.25) AS p25, "
    "quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75, max(v) AS max FROM (\n"
    + "\nUNION ALL\n".join(f"SELECT year, '{c}' AS column_name, CAST({c} AS DOUBLE) AS v FROM pace"
                           for c in DESCRIBED_COLUMNS)
    + ") WHERE v IS NOT NULL GROUP BY year, column_name")


_RELIABLE_GAPS = """
, v AS (SELECT team, CAST(pace_gap_pct AS DOUBLE) AS v FROM pace
        WHERE year = (SELECT year FROM season) AND pace_reliable AND pace_gap_pct IS NOT NULL)"""

BOX_STATS_SQL = _race_rows_sql(_RELIABLE_GAPS + r""",
q AS (SELECT team, count(*) AS n, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
             quantile_cont(v, 0.75) AS q3 FROM v GROUP BY team),
w AS (SELECT q.team, min(v.v) FILTER (WHERE v.v >= q.q1 - 1.5 * (q.q3 - q.q1)) AS whisker_low,
             max(v.v) FILTER (WHERE v.v <= q.q3 + 1.5 * (q.q3 - q.q1)) AS whisker_high
      FROM q JOIN v USING (team) GROUP BY q.team)
SELECT q.team, q.n, q.q1, q.median, q.q3, q.q3 - q.q1 AS iqr, w.whisker_low, w.whisker_high,
       (SELECT count(*) FROM v WHERE v.team = q.team AND (v.v < w.whisker_low OR v.v > w.whisker_high)) AS outliers,
       CAST(row_number() OVER (ORDER BY q.median, q.team) AS INTEGER) AS rank
FROM q JOIN w USING (team)
""")

HISTOGRAM_DENSITY_SQL = _race_rows_sql(_RELIABLE_GAPS + r""",
s AS (SELECT min(v) AS lo, max(v) AS hi, count(*) AS n FROM v),
g AS (SELECT CASE WHEN hi = lo THEN 1 ELSE 40 END AS bins, CASE WHEN hi = lo THEN lo - 0.5 ELSE lo END AS lo0,
             CASE WHEN hi = lo THEN 1.0 ELSE (hi - lo) / 40 END AS width, n FROM s WHERE n > 0),
c AS (SELECT least(CAST(floor((v.v - g.lo0) / g.width) AS INTEGER), g.bins - 1) AS bin, count(*) AS cnt
      FROM v, g GROUP BY 1)
SELECT CAST(b.bin AS INTEGER) AS bin, g.lo0 + b.bin * g.width AS bin_start, g.lo0 + b.bin * g.width + g.width AS bin_end,
       coalesce(c.cnt, 0) AS count, coalesce(c.cnt, 0) / (g.n * g.width) AS density
FROM g, range(0, g.bins) b(bin) LEFT JOIN c ON c.bin = b.bin
""")

KERNEL_DENSITY_SQL = _race_rows_sql(r"""
, v AS (SELECT year, CAST(pace_gap_pct AS DOUBLE) AS v FROM pace WHERE pace_reliable AND pace_gap_pct IS NOT NULL),
g AS (SELECT year, count(*) AS n, stddev_samp(v) AS s, min(v) AS lo, max(v) AS hi FROM v GROUP BY year),
h AS (SELECT year, s * pow(n, -0.2) AS h, lo - 3 * s * pow(n, -0.2) AS x0, hi + 3 * s * pow(n, -0.2) AS x1,
             (SELECT count(*) FROM v) AS big_n
      FROM g WHERE n >= 2 AND s > 0),
grid AS (SELECT h.*, p.point, x0 + (x1 - x0) * p.point / 199 AS x FROM h, range(0, 200) p(point))
SELECT grid.year, CAST(grid.point AS INTEGER) AS point, grid.x,
       sum(exp(-0.5 * ((grid.x - v.v) / grid.h) * ((grid.x - v.v) / grid.h)) / sqrt(2 * pi()))
         / (any_value(grid.big_n) * any_value(grid.h)) AS density
FROM grid JOIN v USING (year)
GROUP BY grid.year, grid.point, grid.x
""")
