"""Physical-plan properties of the main jobs."""

import re

import pytest

from panelkit.plans import linking, modelling, profiles, supplier
from panelkit.plans.league import clean_league
from panelkit.plans.provider import clean_provider
from panelkit.sources.tables import advanced_lines, league_lines, pergame_lines


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_cleaning_runs_without_python(spark, sf001):
    for df in (
        clean_league(league_lines(spark, sf001)),
        clean_provider(advanced_lines(spark, sf001), pergame_lines(spark, sf001)),
    ):
        text = plan_text(df)
        assert "EvalPython" not in text and "PythonUDF" not in text


def test_profile_scans_do_not_grow_with_columns(spark, sf001):
    text = plan_text(profiles.profile_league_by_split(spark, sf001))
    scans = len(re.findall(r"FileScan parquet", text))
    # The league table is scanned for its lines and for its file list, once per statistic
    # branch at most; never once per measure (there are 21).
    assert 0 < scans <= 8


def test_scan_prunes_columns(spark, sf001):
    text = plan_text(clean_provider(advanced_lines(spark, sf001), pergame_lines(spark, sf001)))
    pergame_scans = [line for line in text.splitlines() if "FileScan parquet" in line and "ref_pergame" in line]
    assert pergame_scans
    for line in pergame_scans:
        assert "fg_pct" not in line and "tov" not in line


@pytest.mark.parametrize(
    "job",
    [
        profiles.profile_provider_by_season,
        profiles.approx_median_by_league_season,
        profiles.profile_provider_exact_by_season,
        linking.provider_coverage,
        linking.unmatched_league_players,
        linking.unmatched_provider_players,
        linking.namesake_collisions,
        linking.cross_provider_disagreement,
        linking.team_code_crosswalk,
    ],
)
def test_reports_on_advanced_stats_leave_the_per_game_table_alone(spark, sf001, job):
    assert "ref_pergame" not in plan_text(job(spark, sf001))


def pushed(df):
    return re.findall(r"PushedFilters: \[([^\]]*)", plan_text(df))


def test_season_bounds_reach_the_scans(spark, sf001):
    frames = [
        profiles.profile_league_by_split(spark, sf001),
        modelling.linked_features_from_tables(spark, sf001, (2019, 2023)),
    ]
    for df in frames:
        filters = pushed(df)
        assert filters and all("GreaterThanOrEqual(season,2019)" in f and "LessThan(season,2024)" in f for f in filters)
    panel = supplier.supplier_year_panel(spark.read.parquet(f"{sf001}/lineitem.parquet"))
    assert "GreaterThanOrEqual(l_shipdate" in pushed(panel)[0]


def test_building_a_cleaning_plan_starts_no_job(spark, sf001):
    lines = league_lines(spark, sf001)
    tracker = spark.sparkContext.statusTracker()
    spark.sparkContext.setJobGroup("planning", "")
    clean_league(lines)
    assert list(tracker.getJobIdsForGroup("planning")) == []
    spark.sparkContext._jsc.clearJobGroup()
