"""Jobs give the same rows when their lookups are too large to broadcast and hot keys are salted."""

from datetime import timedelta
from functools import partial

from tallyhouse.catalog import all_jobs
from tallyhouse.operators.journeys import funnel
from tallyhouse.operators.skew import Lookup
from tallyhouse.plans.ingest.crawl import page_outcomes
from tallyhouse.session import run_concurrently
from tests.support import (
    assert_same_rows,
    get_physical_plan,
    run_sql,
    get_reference_sql,
)

JOBS_WITH_LOOKUPS = (
    "api_crawl_audit",
    "box_score_reconciliation",
    "game_fact_load",
    "game_lines_vs_season_average",
    "game_lines_with_team",
    "graph_edges_incremental_load",
    "graph_neighbour_report",
    "player_identity_load",
    "signup_funnel",
    "teammate_communities",
    "teammate_components",
    "teammates_two_hop_reach",
)


def test_salted_jobs_match_reference_sql(salting_spark, awkward_source):
    def check_job(job):
        _, expected = run_sql(awkward_source, get_reference_sql(job))
        assert_same_rows(job(salting_spark, awkward_source), expected)

    run_concurrently(
        salting_spark,
        *[partial(check_job, all_jobs()[name]) for name in JOBS_WITH_LOOKUPS]
    )


def test_page_outcomes_salts_skewed_url(salting_spark):
    status_expr = "if(id < 30, 500, 200) AS http_status"
    columns = ["id AS reply_id", "'/' AS url", status_expr, "'{}' AS body"]
    outcomes_df = page_outcomes(salting_spark.range(40).selectExpr(*columns))
    assert "_salt" in get_physical_plan(outcomes_df)
    assert_same_rows(outcomes_df, [("/", "fetched", None, 31)])


def test_funnel_salts_skewed_user(salting_spark, monkeypatch):
    original_stored, plans = Lookup.stored, []

    def capture_plan(df, *args):
        plans.append(get_physical_plan(df))
        return original_stored(df, *args)

    monkeypatch.setattr(Lookup, "stored", capture_plan)
    time_expr = "make_timestamp_ntz(2023, 1, 1, 0, id, 0) AS at"
    visits_df = salting_spark.range(40).selectExpr(
        "7 AS who", time_expr, "if(id = 0, 'a', 'b') AS url"
    )
    steps_df = funnel(visits_df, "who", "at", "url", ["a", "b"], timedelta(hours=1))
    assert_same_rows(
        steps_df.select("step_no", "users", "mean_seconds"), [(1, 1, 0.0), (2, 1, 60.0)]
    )
    assert "_salt" in plans[-1]
