"""Race-points models: feature table, time split, preprocessing, fits, tuning and scores.

Preprocessing is fitted with Spark aggregates over the training rows (exact
medians, means, population deviations, category levels) and applied as
column expressions.  The linear model solves the normal equations from a
Gram matrix that Spark accumulates; the tree models are MLlib estimators
with every parameter set explicitly.  Scores are grouped aggregates.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GBTRegressor, RandomForestRegressor
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paddock.functions.numeric import median
from paddock.operators.forest import MAX_ROWS, NODE_COLUMNS, Forest, grown
from paddock.plans.storage import ensure_checkpoint_dir

KEY = ["year", "round", "driver"]
BASE_FEATURES = ("quali_position", "driver_form", "team_pace_prev", "team_dnf_prev", "track_temp_avg")
TELEMETRY_FEATURES = ("corner_deficit", "straight_deficit", "straight_top_speed")
NUMERIC_FEATURES = BASE_FEATURES + TELEMETRY_FEATURES
CATEGORICAL_FEATURES = ("team", "is_street")
TARGET = "points"


def model_features(pace: DataFrame, telemetry: DataFrame, year: int | None = None) -> DataFrame:
    """Model rows: race entries with a qualifying slot, form features, race temperature and telemetry deficits.

    Telemetry is matched by the driver's full name, as people can share codes and teams."""
    r = pace if year is None else pace.filter(F.col("year") == year)
    earlier = Window.partitionBy("year", "driver").orderBy("round").rangeBetween(Window.unboundedPreceding, -1)
    r = r.withColumn("driver_form", F.avg(F.col("points").cast("double")).over(earlier))
    per = r.groupBy("year", "team", "round").agg(
        median(F.col("pace_gap_pct")).alias("_round_pace"),
        F.avg(F.col("dnf").cast("int").cast("double")).alias("_round_dnf"))
    team_earlier = Window.partitionBy("year", "team").orderBy("round").rangeBetween(Window.unboundedPreceding, -1)
    per = per.select("year", "team", "round", F.avg("_round_pace").over(team_earlier).alias("team_pace_prev"),
                     F.avg("_round_dnf").over(team_earlier).alias("team_dnf_prev"))
    tel = telemetry.select("year", "round", "driver", *TELEMETRY_FEATURES)
    j = (r.filter(F.col("quali_position").isNotNull())
          .join(per, ["year", "team", "round"], "left")
          .join(tel, ["year", "round", "driver"], "left"))
    street = F.when(F.col("is_street"), F.lit("True")).when(~F.col("is_street"), F.lit("False"))
    return j.select("year", "round", "driver", "driver_code", "team", street.alias("is_street"),
                    *[F.col(c).cast("double").alias(c) for c in NUMERIC_FEATURES],
                    F.col("points").cast("double").alias("points"))


def temporal_split(rows: DataFrame, holdout: int = 3) -> DataFrame:
    """Rows labelled 'test' for the last ``holdout`` observed (year, round) pairs, 'train' before them.

    The cut-off is one scalar: the (year, round) pair ``holdout`` places from
    the end, found over the distinct pairs only.
    """
    order = F.col("year") * 100_000 + F.col("round")
    pairs = rows.select("year", "round").distinct()
    w = Window.orderBy(F.col("year").desc(), F.col("round").desc())
    cut = pairs.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= holdout) \
        .agg(F.min(order)).scalar()
    return rows.withColumn("split", F.when(order >= cut, F.lit("test")).otherwise(F.lit("train")))


@dataclass
class Design:
    """A fitted preprocessing: imputation values, centring, scaling and category levels."""
    numeric: tuple[str, ...]
    medians: dict
    means: dict
    scales: dict
    levels: dict

    @property
    def names(self) -> list[str]:
        return [*self.numeric, *[f"{c}={v}" for c, vals in self.levels.items() for v in vals]]

    def columns(self) -> list[Column]:
        """Design columns in ``names`` order; an unseen category is all zeros."""
        out = []
        for c in self.numeric:
            imputed = F.coalesce(F.col(c), F.lit(self.medians[c]))
            out.append(((imputed - F.lit(self.means[c])) / F.lit(self.scales[c])).alias(c))
        for c, vals in self.levels.items():
            for v in vals:
                out.append(F.coalesce((F.col(c) == F.lit(v)).cast("double"), F.lit(0.0)).alias(f"{c}={v}"))
        return out

    def transform(self, rows: DataFrame, keep: list[str]) -> DataFrame:
        return rows.select(*keep, F.array(*self.columns()).alias("design"))


def fit_design(train: DataFrame, numeric=NUMERIC_FEATURES, categorical=CATEGORICAL_FEATURES) -> Design:
    """Fit imputation medians, means and population deviations and category levels on the training rows."""
    meds = train.agg(*[median(F.col(c)).alias(c) for c in numeric]).first().asDict()
    meds = {c: (float(v) if v is not None else 0.0) for c, v in meds.items()}
    imputed = train.select(*[F.coalesce(F.col(c), F.lit(meds[c])).alias(c) for c in numeric])
    stats = imputed.agg(*[F.avg(c).alias(f"m|{c}") for c in numeric],
                        *[F.stddev_pop(c).alias(f"s|{c}") for c in numeric]).first().asDict()
    means = {c: float(stats[f"m|{c}"] or 0.0) for c in numeric}
    scales = {c: (float(stats[f"s|{c}"]) if stats[f"s|{c}"] else 1.0) for c in numeric}
    lv = train.agg(*[F.array_sort(F.collect_set(c)).alias(c) for c in categorical]).first().asDict()
    return Design(tuple(numeric), meds, means, scales, {c: list(lv[c] or []) for c in categorical})


def preprocess_long(split_rows: DataFrame, design: Design) -> DataFrame:
    """The design in long form: one row per model row and design column."""
    wide = split_rows.select(*KEY, "split", *design.columns())
    names = design.names
    pairs = F.explode(F.array(*[F.struct(F.lit(n).alias("design_name"), F.col(f"`{n}`").alias("design_value"))
                                for n in names]))
    return wide.select(*KEY, "split", pairs.alias("_p")).select(*KEY, "split", "_p.design_name",
                                                                "_p.design_value")


def fit_least_squares(train: DataFrame, p: int) -> tuple[np.ndarray, float]:
    """Minimum-norm least-squares slopes and intercept from Spark-accumulated cross products.

    The design is centred (the intercept is not penalised by the norm), and
    the pseudo-inverse of the centred Gram matrix gives the minimum-norm
    solution even when one-hot columns make the design collinear.
    """
    x = [F.col("design")[i] for i in range(p)]
    y = F.col(TARGET)
    aggs = [F.count(F.lit(1)).alias("n"), F.sum(y).alias("sy")]
    aggs += [F.sum(x[i]).alias(f"sx{i}") for i in range(p)]
    aggs += [F.sum(x[i] * y).alias(f"sxy{i}") for i in range(p)]
    aggs += [F.sum(x[i] * x[j]).alias(f"sxx{i}_{j}") for i in range(p) for j in range(i, p)]
    a = train.agg(*aggs).first().asDict()
    n = float(a["n"])
    sx = np.array([a[f"sx{i}"] for i in range(p)], dtype=float)
    sxy = np.array([a[f"sxy{i}"] for i in range(p)], dtype=float)
    g = np.zeros((p, p))
    for i in range(p):
        for j in range(i, p):
            g[i, j] = g[j, i] = a[f"sxx{i}_{j}"]
    mx, my = sx / n, float(a["sy"]) / n
    gc = g - n * np.outer(mx, mx)
    cy = sxy - n * mx * my
    beta = np.linalg.pinv(gc, rcond=1e-10) @ cy
    return beta, my - float(mx @ beta)


def predict_linear(rows: DataFrame, beta: np.ndarray, intercept: float) -> DataFrame:
    pred = F.lit(float(intercept))
    for i, b in enumerate(beta):
        pred = pred + F.col("design")[i] * F.lit(float(b))
    return rows.withColumn("prediction", pred)


def forest(trees: int = 200, depth: int = 30, min_leaf: int = 1, seed: int = 42) -> RandomForestRegressor:
    """Regression forest on all features per split, bootstrap samples, as deep as allowed."""
    return RandomForestRegressor(featuresCol="features", labelCol=TARGET, numTrees=trees, maxDepth=depth,
                                 minInstancesPerNode=min_leaf, featureSubsetStrategy="all", bootstrap=True,
                                 subsamplingRate=1.0, seed=seed, maxBins=64)


def boosted(seed: int = 42) -> GBTRegressor:
    """Squared-error gradient boosting: 100 trees of depth 3, learning rate 0.1, no subsampling."""
    return GBTRegressor(featuresCol="features", labelCol=TARGET, maxIter=100, maxDepth=3, stepSize=0.1,
                        subsamplingRate=1.0, lossType="squared", seed=seed, maxBins=64)


def with_vector(df: DataFrame) -> DataFrame:
    return df.withColumn("features", array_to_vector("design"))


def fit_and_predict(model_kind: str, train: DataFrame, test: DataFrame, design: Design, **params) -> DataFrame:
    """Fit on the train rows, predict the test rows; both designed with the train-fitted ``design``."""
    keep = [*KEY, TARGET]
    tr = design.transform(train, keep)
    te = design.transform(test, keep)
    if tr.isEmpty():
        # Nothing to learn from (every observed round is held out): no prediction.
        return test.select(*keep, F.lit(None).cast("double").alias("prediction"))
    if model_kind == "linear":
        beta, b0 = fit_least_squares(tr, len(design.names))
        return predict_linear(te, beta, b0).select(*keep, "prediction")
    if model_kind == "forest" and tr.count() <= MAX_ROWS:
        return forest_predictions(tr, te, len(design.names), **params)
    est = forest(**params) if model_kind == "forest" else boosted(**params)
    model = est.fit(with_vector(tr))
    return model.transform(with_vector(te)).select(*keep, "prediction")


def forest_predictions(train: DataFrame, test: DataFrame, size: int, trees: int = 200, depth: int = 30, min_leaf: int = 1, seed: int = 42) -> DataFrame:
    """Mean prediction of a forest's trees for each test row."""
    each = grown(train, test, size, KEY, TARGET, trees, (min_leaf,), (depth,), seed)
    return each.groupBy("row", *KEY, F.col("_y").alias(TARGET)).agg(F.avg(f"p{min_leaf}_{depth}").alias("prediction")).drop("row")


def scores(predictions: DataFrame) -> DataFrame:
    """R-squared, RMSE and MAE per model; R-squared against the mean of the scored rows.

    All are sums and a variance, which combine before the shuffle."""
    y, p = F.col(TARGET), F.col("prediction")
    s = predictions.groupBy("model").agg(
        F.count(F.lit(1)).alias("n"), F.sum((y - p) * (y - p)).alias("_sse"),
        (F.var_pop(y) * F.count(y)).alias("_sst"), F.avg(F.abs(y - p)).alias("mae"))
    return s.select("model", "n", (1 - F.try_divide(F.col("_sse"), F.col("_sst"))).alias("r2"),
                    F.sqrt(F.col("_sse") / F.col("n")).alias("rmse"), "mae")


def r2_of(predictions: DataFrame) -> float | None:
    return scores(predictions.withColumn("model", F.lit("m"))).first()["r2"]


# Tuning grid: trees, depth (30 stands for unlimited), minimum leaf size.
GRID_TREES = (100, 200, 300)
GRID_DEPTHS = (3, 5, 8, 30)
GRID_LEAVES = (1, 2, 4)


def with_position(rows: DataFrame, *order) -> DataFrame:
    """``rows`` with their place (``position``, from 0) in the given order.

    Rows are sorted in ranges by many tasks; the number of rows in the ranges before gives each range its first place."""
    ensure_checkpoint_dir(rows.sparkSession)
    own = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    placed = (rows.repartitionByRange(*order).sortWithinPartitions(*order)
              .withColumn("_range", F.spark_partition_id()).withColumn("position", own).checkpoint())
    sizes = sorted(placed.groupBy("_range").count().collect())
    first, starts = 0, []
    for number, size in sizes:
        starts += [F.lit(number), F.lit(first).cast("bigint")]
        first += size
    if not starts:
        return placed.drop("_range")
    return placed.withColumn("position", F.col("position") + F.create_map(*starts)[F.col("_range")]).drop("_range")


def ordered_folds(train: DataFrame, folds: int = 3) -> DataFrame:
    """Consecutive, unshuffled folds over the rows sorted by driver, year and round."""
    n = train.count()
    return with_position(train, "driver", "year", "round").withColumn("fold", (F.col("position") * folds / F.lit(n)).cast("int")).drop("position")


def shuffled_folds(train: DataFrame, folds: int = 5, seed: int = 42) -> DataFrame:
    """Near-equal folds from a seeded shuffle: rows ordered by a keyed hash, then dealt in turn."""
    key = F.xxhash64(F.lit(seed), *[F.col(c) for c in KEY])
    return with_position(train, key, *KEY).withColumn("fold", (F.col("position") % folds).cast("int")).drop("position")


def cross_val_r2(folded: DataFrame, folds: int, numeric=NUMERIC_FEATURES, **params) -> list[tuple[int, int, float]]:
    """(fold, rows, R-squared) of a forest refitted, preprocessing included, without each fold.

    Folds are scored side by side, as most of their jobs are too small for all cores."""
    sizes = dict(folded.groupBy("fold").count().collect())

    def score(k: int) -> tuple[int, int, float | None]:
        n = sizes.get(k, 0)
        if n in (0, sum(sizes.values())):
            return k, n, None
        fit_rows, held = folded.filter(F.col("fold") != k), folded.filter(F.col("fold") == k)
        return k, n, r2_of(fit_and_predict("forest", fit_rows, held, fit_design(fit_rows, numeric), **params))

    with ThreadPoolExecutor(max_workers=folds) as pool:
        return list(pool.map(score, range(folds)))


def grid_scores(fit: DataFrame, held: DataFrame, size: int, settings: list[tuple[int, int, int]], seed: int) -> list[float | None]:
    """R-squared of every setting on the held rows.  One forest for each leaf size holds all smaller and shallower ones."""
    each = grown(fit, held, size, KEY, TARGET, max(GRID_TREES), GRID_LEAVES, GRID_DEPTHS, seed)
    means = each.groupBy("row", F.col("_y").alias(TARGET)).agg(*[
        F.avg(F.when(F.col("tree") < t, F.col(f"p{leaf}_{d}"))).alias(f"s{i}") for i, (t, d, leaf) in enumerate(settings)])
    y = F.col(TARGET)
    errors = means.agg((F.var_pop(y) * F.count(y)).alias("all"), *[F.sum((y - F.col(f"s{i}")) ** 2) for i in range(len(settings))]).first()
    return [1 - e / errors["all"] if errors["all"] and e is not None else None for e in errors[1:]]


def fit_scores(fit: DataFrame, held: DataFrame, settings: list[tuple[int, int, int]], seed: int, parallelism: int) -> list[float | None]:
    """As ``grid_scores`` for tables of any size: settings are trained concurrently, each with its nodes spread over tasks."""
    fit, held = with_vector(fit).cache(), with_vector(held).cache()
    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        found = list(pool.map(lambda s: r2_of(forest(*s, seed).fit(fit).transform(held)), settings))
    fit.unpersist()
    held.unpersist()
    return found


def grid_search(train: DataFrame, test: DataFrame, folds: int = 3, seed: int = 42, parallelism: int = 4):
    """Cross-validated R-squared of every grid setting; the best is refitted on all train rows.

    Returns the table's rows, the best setting, its design names' importances and its fitted model.
    Each fold's preprocessing is fitted once and shared by all settings.
    """
    settings = [(t, d, m) for t in GRID_TREES for d in GRID_DEPTHS for m in GRID_LEAVES]
    unscored = [(t, d, m, None, False, None) for t, d, m in settings], None, None, None
    n = train.count()
    if n < folds:
        # Too few training rows to cut folds: every setting is listed without a score.
        return unscored
    folded = ordered_folds(train, folds).cache()
    keep = [*KEY, TARGET]

    def score(k: int) -> list[float | None]:
        fit_rows, held = folded.filter(F.col("fold") != k), folded.filter(F.col("fold") == k)
        if fit_rows.isEmpty() or held.isEmpty():
            return [None] * len(settings)
        design = fit_design(fit_rows)
        fit_rows, held = design.transform(fit_rows, keep), design.transform(held, keep)
        return (grid_scores(fit_rows, held, len(design.names), settings, seed) if n <= MAX_ROWS
                else fit_scores(fit_rows, held, settings, seed, parallelism))

    # Folds of large tables fill all cores, and memory, on their own.
    with ThreadPoolExecutor(max_workers=folds if n <= MAX_ROWS else 1) as pool:
        by_fold = list(pool.map(score, range(folds)))
    folded.unpersist()
    found = [[r for r in of_setting if r is not None] for of_setting in zip(*by_fold)]
    results = [float(np.mean(r)) if r else None for r in found]
    if all(r is None for r in results):
        return unscored
    best_i = max(range(len(results)), key=lambda i: (results[i] if results[i] is not None else -np.inf, -i))
    t, d, m = settings[best_i]
    design = fit_design(train)
    fit_rows, held = design.transform(train, keep), design.transform(test, keep)
    if n <= MAX_ROWS:
        ensure_checkpoint_dir(train.sparkSession)
        each = grown(fit_rows, held, len(design.names), KEY, TARGET, t, (m,), (d,), seed, keep_nodes=True).checkpoint()
        model = Forest(each.filter(F.col("row").isNull()).select("tree", *NODE_COLUMNS), len(design.names))
        importances = model.importances()
        predicted = each.filter(F.col("row").isNotNull()).groupBy("row", F.col("_y").alias(TARGET)).agg(F.avg(f"p{m}_{d}").alias("prediction"))
    else:
        model = forest(t, d, m, seed).fit(with_vector(fit_rows))
        importances = model.featureImportances.toArray()
        predicted = model.transform(with_vector(held))
    test_r2 = r2_of(predicted)
    rows = [(*s, cv, i == best_i, test_r2 if i == best_i else None) for i, (s, cv) in enumerate(zip(settings, results))]
    return rows, (t, d, m), dict(zip(design.names, importances.tolist())), model
