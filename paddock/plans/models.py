"""The race-points modelling job: one model table, one split, and the fits that share them.

``ModelPlan`` materialises the model table once (it joins the race table to
the telemetry features, the most expensive input) and reuses it for the
split, the preprocessing, every fit and the tuning.
"""

from __future__ import annotations

from functools import cached_property

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.operators import models as m
from paddock.plans.storage import ensure_checkpoint_dir


class ModelPlan:
    def __init__(self, spark: SparkSession, pace: DataFrame, telemetry: DataFrame, year: int | None = None,
                 holdout: int = 3, seed: int = 42):
        self.spark = spark
        self.pace = pace
        self.telemetry = telemetry
        self.year = year
        self.holdout = holdout
        self.seed = seed

    @cached_property
    def rows(self) -> DataFrame:
        ensure_checkpoint_dir(self.spark)
        return m.model_features(self.pace, self.telemetry, self.year).checkpoint(eager=True)

    @cached_property
    def split(self) -> DataFrame:
        return m.temporal_split(self.rows, self.holdout)

    @cached_property
    def train(self) -> DataFrame:
        return self.split.filter(F.col("split") == "train")

    @cached_property
    def test(self) -> DataFrame:
        return self.split.filter(F.col("split") == "test")

    @cached_property
    def design(self) -> m.Design:
        return m.fit_design(self.train)

    def preprocessed(self) -> DataFrame:
        return m.preprocess_long(self.split, self.design)

    def predictions(self, kind: str, **params) -> DataFrame:
        return m.fit_and_predict(kind, self.train, self.test, self.design, **params)

    def metrics(self) -> DataFrame:
        preds = [self.predictions(k).withColumn("model", F.lit(k)) for k in ("linear", "forest", "boosted")]
        mean_train = self.train.agg(F.avg(m.TARGET)).scalar()
        base = self.test.select(*m.KEY, m.TARGET, mean_train.alias("prediction")).withColumn(
            "model", F.lit("mean_baseline"))
        allp = preds[0]
        for p in [*preds[1:], base]:
            allp = allp.unionByName(p)
        return m.scores(allp)

    @cached_property
    def tuned(self):
        return m.grid_search(self.train, self.test, seed=self.seed)

    def grid_table(self) -> DataFrame:
        rows, *_ = self.tuned
        return self.spark.createDataFrame(
            rows, "trees int, max_depth int, min_leaf int, cv_r2 double, is_best boolean, test_r2 double")

    def cross_validate(self, folds: int = 5) -> DataFrame:
        _, best, *_ = self.tuned
        t, d, leaf = best if best is not None else (200, 30, 1)
        folded = m.shuffled_folds(self.train, folds, self.seed).cache()
        res = m.cross_val_r2(folded, folds, trees=t, depth=d, min_leaf=leaf, seed=self.seed)
        folded.unpersist()
        r2 = [r for _, _, r in res if r is not None]
        out = [(k + 1, int(n), float(r) if r is not None else None, None) for k, n, r in res]
        out.append((0, int(sum(n for _, n, _ in res)), float(np.mean(r2)) if r2 else None,
                    float(np.std(r2)) if r2 else None))
        return self.spark.createDataFrame(out, "fold int, n bigint, r2 double, r2_std double")

    def importance(self, top: int = 12) -> DataFrame:
        _, _, importances, _ = self.tuned
        if importances is None:
            return self.spark.createDataFrame([], "rank int, design_name string, importance double")
        rows = sorted(importances.items(), key=lambda x: (-x[1], x[0]))[:top]
        return self.spark.createDataFrame([(i + 1, n, float(v)) for i, (n, v) in enumerate(rows)],
                                          "rank int, design_name string, importance double")

    def ablation(self, folds: int = 5) -> DataFrame:
        sets = {"base": m.BASE_FEATURES, "telemetry": m.TELEMETRY_FEATURES,
                "combined": m.BASE_FEATURES + m.TELEMETRY_FEATURES}
        folded = m.shuffled_folds(self.train, folds, self.seed).cache()
        out = []
        for name, numeric in sets.items():
            design = m.fit_design(self.train, numeric)
            pred = m.fit_and_predict("forest", self.train, self.test, design, seed=self.seed)
            sc = m.scores(pred.withColumn("model", F.lit(name))).first()
            cv = [r for _, _, r in m.cross_val_r2(folded, folds, numeric, seed=self.seed) if r is not None]
            out.append((name, _r(sc["r2"], 3), _r(sc["rmse"], 2), _r(sc["mae"], 2),
                        _r(float(np.mean(cv)), 3) if cv else None, _r(float(np.std(cv)), 3) if cv else None))
        folded.unpersist()
        return self.spark.createDataFrame(
            out, "feature_set string, r2 double, rmse double, mae double, cv_r2 double, cv_std double")


def _r(v, digits):
    return None if v is None else round(float(v), digits)
