"""Every season, quality, telemetry, statistics and forecast job runs on the tables with nulls and repeats."""

import pytest

from paddock.plans import jobs
from tests.conftest import data_dir

JOBS = [
    "driver_standings", "team_standings", "cumulative_points", "pace_gap", "qualifying_gap", "team_pace",
    "pace_within_cutoff", "dnf_rate", "teammate_pairs", "duel_summary", "variance_components", "overtakes_per_race",
    "driver_form", "team_form", "landing_inventory", "feed_coverage", "race_completeness", "telemetry_integrity",
    "season_coverage", "number_reuse", "cancelled_audit", "field_population", "telemetry_audit", "table_profile",
    "truncated_sessions", "coverage_windows", "fastest_laps", "slice_laps", "track_summary", "speed_deficits",
    "team_loss_profile", "apex_plausibility", "straight_profile", "chi_square_split", "fisher_exact",
    "stratum_fisher", "mann_whitney", "permutation_rate", "paired_t", "wilcoxon_signed_rank", "bootstrap_mean",
    "teammate_significance", "spearman_correlation", "permutation_correlation", "correlation_matrix",
    "linear_trend", "describe_columns", "box_stats", "histogram_density", "kernel_density", "driver_ratings",
    "remaining_events", "title_odds", "points_outlook", "forecast_backtest",
]


@pytest.mark.parametrize("name", JOBS)
def test_job_runs_on_odd_tables(spark, name):
    df = getattr(jobs, name)(spark, data_dir("odd"))
    assert df.count() >= 0
