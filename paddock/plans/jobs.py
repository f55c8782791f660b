"""Runnable jobs: each takes a SparkSession and the folder holding the raw feeds.

These are the entry points a scheduler calls.  Each builds its plan from the
raw feeds lazily and returns the result DataFrame; jobs that also write tables
do so under the session's shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from paddock.operators import dimensions as dims
from paddock.operators import cautions, facts, forecast, laps, marts, quality, season, stats
from paddock.plans import warehouse
from paddock.plans.models import ModelPlan
from paddock.plans.star import Star
from paddock.plans.storage import ensure_checkpoint_dir, mark_complete, new_run_dir, shared_dir
from paddock.plans.telemetry import TelemetryPlan, write_telemetry_run
from paddock.sources.feeds import RAW_FEEDS


_STARS: dict[tuple[int, str], Star] = {}


def _star(spark: SparkSession, root: str) -> Star:
    """The star of an archive, built once per session: its dimensions are materialised on first use."""
    key = (id(spark._jsparkSession), root)
    if key not in _STARS:
        _STARS[key] = Star.load(spark, root).prepare()
    return _STARS[key]


def _written(spark, df: DataFrame, name: str, report=None) -> DataFrame:
    """Writes a table as a fresh run in the shared folder and reads it back.

    ``report`` makes a small table from the written one, which is kept beside it as ``_report``."""
    run = new_run_dir(f"{shared_dir(spark)}/tables")
    warehouse.write_table(df, f"{run}/{name}", name)
    if report:
        report(spark.read.parquet(f"{run}/{name}")).write.parquet(f"{run}/_report")
    mark_complete(spark, run)
    return spark.read.parquet(f"{run}/{name}").select(*(F.col(f.name).cast(f.dataType).alias(f.name) for f in df.schema))


# star schema
def build_dim_session(spark, root) -> DataFrame:
    return _star(spark, root).dim_session


def build_dim_meeting(spark, root) -> DataFrame:
    return _star(spark, root).dim_meeting


def build_dim_circuit(spark, root, street_names=None) -> DataFrame:
    """The circuit table; its report lists the street names that match no circuit."""
    star = Star.load(spark, root, street_names)
    return _written(spark, star.dim_circuit, "dim_circuit", lambda circuits: dims.unmatched_street_names(circuits, star.raw["meetings"], street_names))


def build_dim_driver(spark, root) -> DataFrame:
    return _star(spark, root).dim_driver


def build_dim_team(spark, root) -> DataFrame:
    return _star(spark, root).dim_team


def build_entry_bridge(spark, root) -> DataFrame:
    return _star(spark, root).entry_bridge


def build_fact_result(spark, root) -> DataFrame:
    """The result table; its report counts the repeated lines dropped."""
    star, dropped = _star(spark, root), Observation()
    results = facts.fact_result(star.raw["session_results"], star.dim_session, star.entry_bridge, dropped)
    return _written(spark, results, "fact_result", lambda _: spark.createDataFrame([(dropped.get["repeated_dropped"],)], "repeated_dropped bigint"))


def build_fact_lap(spark, root) -> DataFrame:
    return _written(spark, _star(spark, root).fact_lap, "fact_lap")


def build_fact_lap_segment(spark, root) -> DataFrame:
    return _written(spark, _star(spark, root).fact_lap_segment, "fact_lap_segment")


def build_fact_stint(spark, root) -> DataFrame:
    return _written(spark, _star(spark, root).fact_stint, "fact_stint")


def build_fact_pit(spark, root) -> DataFrame:
    return _written(spark, _star(spark, root).fact_pit, "fact_pit")


def build_fact_race_control(spark, root) -> DataFrame:
    return _written(spark, _star(spark, root).fact_race_control, "fact_race_control")


def build_fact_weather(spark, root) -> DataFrame:
    return _written(spark, _star(spark, root).fact_weather, "fact_weather")


def build_fact_overtake(spark, root) -> DataFrame:
    return _written(spark, _star(spark, root).fact_overtake, "fact_overtake")


def build_fact_car_data(spark, root) -> DataFrame:
    return _written(spark, _star(spark, root).fact_car_data, "fact_car_data")


def build_fact_location(spark, root) -> DataFrame:
    return _written(spark, _star(spark, root).fact_location, "fact_location")


def load_warehouse(spark, root, out_dir=None) -> DataFrame:
    return warehouse.load_warehouse(spark, root, out_dir)


def load_landed_files(spark, root, out_dir=None) -> DataFrame:
    return warehouse.load_landed_files(spark, root, out_dir)


def load_race_export(spark, root, out_dir=None) -> DataFrame:
    return warehouse.load_race_export(spark, _race(spark, root), out_dir)


def export_csv_bundle(spark, root, out_dir=None) -> DataFrame:
    return warehouse.export_csv_bundle(spark, root, out_dir)


# cautions and laps
def safety_car_periods(spark, root) -> DataFrame:
    s = _star(spark, root)
    return cautions.safety_car_periods(s.fact_race_control, s.dim_session)


def yellow_periods(spark, root) -> DataFrame:
    s = _star(spark, root)
    return cautions.yellow_periods(s.fact_race_control, s.dim_session)


def caution_periods(spark, root) -> DataFrame:
    s = _star(spark, root)
    return cautions.caution_periods(s.fact_race_control, s.dim_session)


def lap_tyres(spark, root) -> DataFrame:
    s = _star(spark, root)
    return laps.lap_tyres(s.fact_lap, s.fact_stint).select(
        "session_key", "driver_id", "lap_number", "stint_number", "compound", "tyre_age")


def lap_pit_flag(spark, root) -> DataFrame:
    s = _star(spark, root)
    return laps.lap_pit_flag(s.fact_lap, s.fact_pit)


def lap_caution_flags(spark, root) -> DataFrame:
    s = _star(spark, root)
    return laps.lap_caution_flags(s.fact_lap, s.fact_race_control, s.dim_session)


def clean_laps(spark, root) -> DataFrame:
    return laps.clean_laps(_star(spark, root))


# marts
def clean_pace(spark, root) -> DataFrame:
    return marts.clean_pace(laps.clean_laps(_star(spark, root)))


def activity_counts(spark, root) -> DataFrame:
    s = _star(spark, root)
    return marts.activity_counts(laps.clean_laps(s), s.fact_pit, s.fact_overtake)


def compounds_used(spark, root) -> DataFrame:
    return marts.compounds_used(_star(spark, root).fact_stint)


def result_star(spark, root) -> DataFrame:
    return marts.result_star(_star(spark, root))


def session_weather(spark, root) -> DataFrame:
    return marts.session_weather(_star(spark, root).fact_weather)


def qualifying_position(spark, root) -> DataFrame:
    s = _star(spark, root)
    return marts.qualifying_position(s.fact_result, s.dim_session)


def race_analysis(spark, root) -> DataFrame:
    """The driver-by-race table, written to the shared folder."""
    return _written(spark, _race(spark, root), "race_analysis").orderBy("year", "round", F.col("finish_position").asc_nulls_last(), "driver")


def starter_weather(spark, root, year=None) -> DataFrame:
    return marts.starter_weather(_star(spark, root), year)


def meetings_with_session(spark, root, year=None, session_name="Qualifying") -> DataFrame:
    return marts.meetings_with_session(_star(spark, root), year, session_name)


# season analytics
_PERSISTED: dict[tuple, DataFrame] = {}


def _persisted(spark, key: tuple, build) -> DataFrame:
    """A table written once per session to the shared folder and reused by every later job."""
    full = (id(spark._jsparkSession), *key)
    if full not in _PERSISTED:
        ensure_checkpoint_dir(spark)
        _PERSISTED[full] = build().checkpoint(eager=True)
    return _PERSISTED[full]


def _race(spark, root) -> DataFrame:
    """The driver-by-race table, persisted for the statistics, forecast and model jobs."""
    return _persisted(spark, ("race", root), lambda: marts.race_analysis(_star(spark, root)))


def _pace(spark, root, min_laps=20) -> DataFrame:
    """Race rows with their pace gap columns, persisted once."""
    return _persisted(spark, ("pace", root, min_laps), lambda: season.with_pace_gap(_race(spark, root), min_laps))


def points_by_round(spark, root) -> DataFrame:
    return season.points_by_round(_star(spark, root))


def driver_standings(spark, root, year=None) -> DataFrame:
    return season.driver_standings(_star(spark, root), year)


def team_standings(spark, root, year=None) -> DataFrame:
    return season.team_standings(_race(spark, root), year)


def cumulative_points(spark, root, year=None) -> DataFrame:
    return season.cumulative_points(season.points_by_round(_star(spark, root)), year)


def pace_gap(spark, root, min_laps=20) -> DataFrame:
    return season.pace_gap(_race(spark, root), min_laps)


def qualifying_gap(spark, root) -> DataFrame:
    return season.qualifying_gap(marts.result_star(_star(spark, root)))


def team_pace(spark, root) -> DataFrame:
    s = _star(spark, root)
    return season.team_pace(season.pace_gap(marts.race_analysis(s)), season.qualifying_gap(marts.result_star(s)))


def pace_within_cutoff(spark, root, year=None, factor=1.07, team=None) -> DataFrame:
    return season.pace_within_cutoff(_star(spark, root), year, factor, team)


def dnf_rate(spark, root, year=None) -> DataFrame:
    return season.dnf_rate(_race(spark, root), year)


def teammate_pairs(spark, root, year=None) -> DataFrame:
    return season.teammate_pairs(season.pace_gap(_race(spark, root)), year)


def duel_summary(spark, root, year=None) -> DataFrame:
    return season.duel_summary(teammate_pairs(spark, root, year))


def variance_components(spark, root, year=None) -> DataFrame:
    return season.variance_components(season.pace_gap(_race(spark, root)), year)


def overtakes_per_race(spark, root, year=None) -> DataFrame:
    return season.overtakes_per_race(_race(spark, root), year)


def driver_form(spark, root, year=None) -> DataFrame:
    return season.driver_form(_race(spark, root), year)


def team_form(spark, root, year=None) -> DataFrame:
    return season.team_form(season.with_pace_gap(_race(spark, root)), year)


# data quality
def landing_inventory(spark, root) -> DataFrame:
    return quality.landing_inventory(_star(spark, root).raw, RAW_FEEDS)


def log_error_counts(spark, root) -> DataFrame:
    return quality.log_error_counts(spark.read.parquet(f"{root}/harvest_log.parquet"))


def frozen_channel_runs(spark, root) -> DataFrame:
    return quality.frozen_channel_runs(_star(spark, root).fact_car_data)


def race_lap_chart(spark, root) -> DataFrame:
    star = _star(spark, root)
    return laps.race_lap_chart(star.fact_lap, star.dim_session, star.dim_driver)


def season_standings_history(spark, root) -> DataFrame:
    star = _star(spark, root)
    return season.standings_history(season.points_by_round(star), marts.result_star(star))


def feed_coverage(spark, root, as_of=None) -> DataFrame:
    return quality.feed_coverage(_star(spark, root), as_of)


def race_completeness(spark, root, min_cars=15) -> DataFrame:
    return quality.race_completeness(_star(spark, root), min_cars)


def telemetry_integrity(spark, root) -> DataFrame:
    return quality.telemetry_integrity(_star(spark, root).raw["car_samples"])


def season_coverage(spark, root) -> DataFrame:
    return quality.season_coverage(_star(spark, root))


def number_reuse(spark, root, number=1) -> DataFrame:
    return quality.number_reuse(_star(spark, root), number)


def cancelled_audit(spark, root, year=None) -> DataFrame:
    return quality.cancelled_audit(_star(spark, root), year)


def field_population(spark, root, year=None) -> DataFrame:
    return quality.field_population(_star(spark, root), year)


def telemetry_audit(spark, root, session_key=None) -> DataFrame:
    return quality.telemetry_audit(_star(spark, root), session_key)


def table_profile(spark, root) -> DataFrame:
    return quality.table_profile(_race(spark, root))


def truncated_sessions(spark, root, year=None, tolerance_s=60.0) -> DataFrame:
    return quality.truncated_sessions(_star(spark, root), year, tolerance_s)


def coverage_windows(spark, root) -> DataFrame:
    return quality.coverage_windows(_star(spark, root).dim_session)


# telemetry
_TELEMETRY: dict[tuple, TelemetryPlan] = {}


def _telemetry(spark, root, session_name="Qualifying", limit=None, year=None) -> TelemetryPlan:
    """The telemetry stages of an archive; their checkpointed stages are reused by later jobs of the session."""
    key = (id(spark._jsparkSession), root, session_name, limit, year)
    if key not in _TELEMETRY:
        _TELEMETRY[key] = TelemetryPlan(_star(spark, root), session_name=session_name, limit=limit, year=year)
    return _TELEMETRY[key]


def fastest_laps(spark, root, session_name="Qualifying", limit=None) -> DataFrame:
    return _telemetry(spark, root, session_name, limit).fastest


def slice_laps(spark, root, min_samples=50) -> DataFrame:
    if min_samples == 50:
        return _telemetry(spark, root).sliced
    return TelemetryPlan(_star(spark, root), min_samples=min_samples).sliced


def align_channels(spark, root) -> DataFrame:
    return _telemetry(spark, root).aligned


def path_distance(spark, root) -> DataFrame:
    return _telemetry(spark, root).path


def usable_laps(spark, root) -> DataFrame:
    return _telemetry(spark, root).usable


def reference_lap(spark, root) -> DataFrame:
    return _telemetry(spark, root).reference


def resample_distance(spark, root) -> DataFrame:
    return _telemetry(spark, root)._grid_stage.select(
        "session_key", "driver_id", "lap_number", "idx", "distance", "x", "y", "speed", "throttle", "brake",
        "n_gear", "rpm", "valid")


def smoothed_curvature(spark, root) -> DataFrame:
    return _telemetry(spark, root)._grid_stage.select(
        "session_key", "driver_id", "lap_number", "idx", "x_s", "y_s", "curvature")


def detect_corners(spark, root) -> DataFrame:
    return _telemetry(spark, root).corners


def detect_straights(spark, root) -> DataFrame:
    return _telemetry(spark, root).straights


def match_to_reference(spark, root) -> DataFrame:
    return _telemetry(spark, root).matched


def corner_metrics(spark, root) -> DataFrame:
    return _telemetry(spark, root).corner_metrics


def straight_metrics(spark, root) -> DataFrame:
    return _telemetry(spark, root).straight_metrics


def straight_profile(spark, root) -> DataFrame:
    return _telemetry(spark, root).straight_profile


def track_summary(spark, root) -> DataFrame:
    return _telemetry(spark, root).track_summary


def speed_deficits(spark, root) -> DataFrame:
    return _telemetry(spark, root).speed_deficits


def team_loss_profile(spark, root) -> DataFrame:
    return _telemetry(spark, root).team_loss_profile


def apex_plausibility(spark, root) -> DataFrame:
    return _telemetry(spark, root).apex_plausibility


def telemetry_features(spark, root, year=None, out_dir=None) -> DataFrame:
    """Whole telemetry job; writes its catalogue, metrics, matched grid and features as a new run."""
    return write_telemetry_run(spark, _telemetry(spark, root, year=year), year, out_dir)


def feature_consistency(spark, root, year=None) -> DataFrame:
    star = _star(spark, root)
    feats = _telemetry(spark, root).features()
    return season.feature_consistency(feats, season.pace_gap(marts.race_analysis(star)), year)


# hypothesis tests and descriptive statistics
def _season_races(spark, root, year):
    races = _pace(spark, root)
    return season.for_season(races, year)


def _pairs(spark, root, year):
    return season.teammate_pairs(season.pace_gap(_pace(spark, root)), year)


def _reliable_gaps(spark, root, year):
    p = season.for_season(_pace(spark, root), year)
    return p.filter(F.col("pace_reliable") & F.col("pace_gap_pct").isNotNull())


def chi_square_split(spark, root, year=None) -> DataFrame:
    return stats.chi_square_split(_season_races(spark, root, year))


def fisher_exact(spark, root, year=None) -> DataFrame:
    return stats.fisher_exact(_season_races(spark, root, year))


def stratum_fisher(spark, root, year=None) -> DataFrame:
    return stats.stratum_fisher(_season_races(spark, root, year))


def mann_whitney(spark, root, year=None) -> DataFrame:
    return stats.mann_whitney(_season_races(spark, root, year))


def permutation_rate(spark, root, year=None, replicates=10_000, seed=42) -> DataFrame:
    return stats.permutation_rate(_season_races(spark, root, year), replicates, seed)


def paired_t(spark, root, year=None) -> DataFrame:
    return stats.paired_t(_pairs(spark, root, year))


def wilcoxon_signed_rank(spark, root, year=None, alternative="less") -> DataFrame:
    return stats.signed_rank(_pairs(spark, root, year), alternative)


def bootstrap_mean(spark, root, year=None, replicates=10_000, seed=42) -> DataFrame:
    return stats.bootstrap_mean(_pairs(spark, root, year), replicates, seed)


def teammate_significance(spark, root, year=None, min_rounds=5, alpha=0.05) -> DataFrame:
    return stats.teammate_significance(_pairs(spark, root, year), min_rounds, alpha)


def spearman_correlation(spark, root, year=None) -> DataFrame:
    return stats.spearman(_season_races(spark, root, year))


def permutation_correlation(spark, root, year=None, replicates=10_000, seed=42, alternative="two-sided") -> DataFrame:
    return stats.permutation_correlation(_season_races(spark, root, year), replicates, seed, alternative)


def correlation_matrix(spark, root, year=None) -> DataFrame:
    return stats.correlation_matrix(_season_races(spark, root, year))


def linear_trend(spark, root, year=None) -> DataFrame:
    return stats.linear_trend(_season_races(spark, root, year))


def describe_columns(spark, root) -> DataFrame:
    return stats.describe_columns(_pace(spark, root))


def box_stats(spark, root, year=None) -> DataFrame:
    return stats.box_stats(_reliable_gaps(spark, root, year))


def histogram_density(spark, root, year=None, bins=40) -> DataFrame:
    return stats.histogram_density(_reliable_gaps(spark, root, year), bins=bins)


def kernel_density(spark, root) -> DataFrame:
    p = _pace(spark, root).filter(F.col("pace_reliable") & F.col("pace_gap_pct").isNotNull())
    return stats.kernel_density(p)


# season forecast
def _forecast_inputs(spark, root, year, as_of):
    star = _star(spark, root)
    pace = _pace(spark, root)
    yr = year if year is not None else pace.agg(F.max("year")).first()[0]
    ratings = forecast.driver_ratings(pace, season.points_by_round(star), yr)
    when = F.lit(as_of).cast("timestamp") if as_of is not None else quality.latest_lap_start(star.raw["laps"])
    events = forecast.remaining_events(star.dim_session, yr, when)
    vc = season.variance_components(season.pace_gap(pace), yr)
    sig_t = F.coalesce(vc.select("sigma_team").scalar(), F.lit(0.0))
    sig_d = F.coalesce(vc.select("sigma_driver").scalar(), F.lit(0.0))
    return ratings, events, sig_t, sig_d


def driver_ratings(spark, root, year=None, k=5.0) -> DataFrame:
    star = _star(spark, root)
    return forecast.driver_ratings(_pace(spark, root), season.points_by_round(star), year, k)


def remaining_events(spark, root, year=None, as_of=None) -> DataFrame:
    star = _star(spark, root)
    yr = year if year is not None else _race(spark, root).agg(F.max("year")).first()[0]
    when = F.lit(as_of).cast("timestamp") if as_of is not None else quality.latest_lap_start(star.raw["laps"])
    return forecast.remaining_events(star.dim_session, yr, when)


def projected_totals(spark, root, year=None, as_of=None, trials=20_000, seed=42) -> DataFrame:
    ratings, events, sig_t, sig_d = _forecast_inputs(spark, root, year, as_of)
    return forecast.projected_totals(ratings, events, sig_t, sig_d, trials, seed)


def title_odds(spark, root, year=None, as_of=None, trials=20_000, seed=42) -> DataFrame:
    ratings, events, sig_t, sig_d = _forecast_inputs(spark, root, year, as_of)
    totals = forecast.projected_totals(ratings, events, sig_t, sig_d, trials, seed)
    return forecast.title_odds(totals, ratings, trials)


def points_outlook(spark, root, year=None, as_of=None, trials=20_000, seed=42) -> DataFrame:
    ratings, events, sig_t, sig_d = _forecast_inputs(spark, root, year, as_of)
    ensure_checkpoint_dir(spark)
    totals = forecast.projected_totals(ratings, events, sig_t, sig_d, trials, seed).checkpoint(eager=True)
    return forecast.points_outlook(totals, ratings, forecast.title_odds(totals, ratings, trials))


def scenario_odds(spark, root, year=None, as_of=None, trials=10_000, seed=7) -> DataFrame:
    ratings, events, sig_t, sig_d = _forecast_inputs(spark, root, year, as_of)
    return forecast.scenario_odds(ratings, events, sig_t, sig_d, trials, seed)


def forecast_backtest(spark, root) -> DataFrame:
    return forecast.forecast_backtest(spark.read.parquet(f"{root}/title_picks.parquet"), season_standings_history(spark, root))


# race-points models
_MODELS: dict[tuple, ModelPlan] = {}


def _models(spark, root, year=None, holdout=3) -> ModelPlan:
    """The modelling plan of an archive; its table, tuning and best model are shared by the model jobs."""
    key = (id(spark._jsparkSession), root, year, holdout)
    if key not in _MODELS:
        tel = _persisted(spark, ("telemetry_features", root), lambda: _telemetry(spark, root).features().join(
            _star(spark, root).dim_driver.select("driver_id", F.col("full_name").alias("driver")), "driver_id"))
        _MODELS[key] = ModelPlan(spark, _pace(spark, root), tel, year, holdout)
    return _MODELS[key]


def model_features(spark, root, year=None) -> DataFrame:
    return _models(spark, root, year).rows


def temporal_split(spark, root, year=None, holdout=3) -> DataFrame:
    return _models(spark, root, year, holdout).split.select("year", "round", "driver", "split")


def preprocess_features(spark, root, year=None, holdout=3) -> DataFrame:
    return _models(spark, root, year, holdout).preprocessed()


def fit_linear(spark, root, year=None) -> DataFrame:
    return _models(spark, root, year).predictions("linear")


def fit_forest(spark, root, year=None) -> DataFrame:
    return _models(spark, root, year).predictions("forest")


def fit_boosted(spark, root, year=None) -> DataFrame:
    return _models(spark, root, year).predictions("boosted")


def regression_metrics(spark, root, year=None) -> DataFrame:
    return _models(spark, root, year).metrics()


def grid_search(spark, root, year=None) -> DataFrame:
    return _models(spark, root, year).grid_table()


def cross_validate(spark, root, year=None) -> DataFrame:
    return _models(spark, root, year).cross_validate()


def feature_ablation(spark, root, year=None) -> DataFrame:
    return _models(spark, root, year).ablation()


def feature_importance(spark, root, year=None) -> DataFrame:
    return _models(spark, root, year).importance()


# incremental loading
def incremental_telemetry_ingest(spark, root, table_dir=None, files_per_batch=None) -> DataFrame:
    """Stream the car-sample landing files into the typed table; a rerun on the same folder resumes."""
    from paddock.plans.storage import new_run_dir, shared_dir
    from paddock.sources.feeds import feed_path
    from paddock.streaming.ingest import ingest_car_samples

    ensure_checkpoint_dir(spark)
    base = table_dir or new_run_dir(f"{shared_dir(spark)}/car_data_stream")
    star = _star(spark, root)
    return ingest_car_samples(spark, feed_path(root, "car_samples"), star.dim_session, star.entry_bridge,
                              f"{base}/table", f"{base}/_checkpoint", files_per_batch)


def backfill_telemetry(spark, root, table_dir=None) -> DataFrame:
    """Top up the typed car-data table with sample keys it does not hold yet."""
    from paddock.plans.storage import new_run_dir, shared_dir
    from paddock.streaming.ingest import backfill_car_samples

    ensure_checkpoint_dir(spark)
    base = table_dir or new_run_dir(f"{shared_dir(spark)}/car_data_backfill")
    return backfill_car_samples(spark, _star(spark, root).fact_car_data, f"{base}/table")
