import json
from datetime import date

import pytest

from tallyhouse.cli import build_parser, main
from tests.support import assert_same_rows


def test_job_parameters_become_typed_options():
    def parse_options(command):
        return vars(build_parser().parse_args([*command.split(), "--source", "in"]))

    activity_options = parse_options(
        "user_activity_flags --as-of 2023-01-05 --no-include-today"
    )
    assert (activity_options["as_of"], activity_options["include_today"]) == (
        date(2023, 1, 5),
        False,
    )
    vertex_options = parse_options(
        "graph_vertices_load --types game team --warehouse dw"
    )
    assert vertex_options["types"] == ["game", "team"]
    assert (
        parse_options("bucketed_game_join --buckets 4 --warehouse dw")["buckets"] == 4
    )
    days = parse_options(
        "daily_gap_repair --then 2023-01-02 2023-01-04 --warehouse dw"
    )["then"]
    assert days == [date(2023, 1, 2), date(2023, 1, 4)]
    for incomplete in (
        "load_seasons --first 2020",
        "game_fact_load",
        "stream_daily_active",
    ):
        with pytest.raises(SystemExit):
            parse_options(incomplete)


def test_job_writes_result_to_output_path(spark, small_source, tmp_path):
    output = str(tmp_path / "top")
    assert (
        main(
            [
                "user_skew_profile",
                "--source",
                small_source,
                "--top=2",
                "--output",
                output,
            ]
        )
        == 0
    )
    assert spark.read.parquet(output).count() == 2


def test_rejected_load_prints_error_and_exits_nonzero(
    spark, small_source, warehouse, capsys
):
    path_args = ["--source", small_source, "--warehouse", warehouse]
    assert main(["load_seasons", *path_args, "--first=2020", "--last=2020"]) == 1
    assert (
        "players has not been loaded for current_season=2019" in capsys.readouterr().err
    )


def test_query_reads_table_written_by_job(spark, awkward_source, warehouse, capsys):
    main(["graph_vertices_load", "--source", awkward_source, "--warehouse", warehouse])
    sql = "SELECT count(*) || ' teams' FROM vertices WHERE type = 'team'"

    assert main(["query", "--warehouse", warehouse, "--sql", sql]) == 0
    assert "4 teams|" in capsys.readouterr().out


def test_fetched_pages_can_be_flattened(spark, tmp_path, warehouse):
    for page in (1, 2):
        response = {"games": [{"game_id": page, "lines": [{"pts": 7}]}]}
        (tmp_path / f"{page}.json").write_text(json.dumps(response))
    fetch_args = [
        "fetch_pages",
        "--url",
        tmp_path.as_uri() + "/{page}.json",
        "--pages=2",
    ]

    main(
        [
            *fetch_args,
            "--warehouse",
            warehouse,
            "--output",
            f"{tmp_path}/api_responses.parquet",
        ]
    )
    path_args = ["--source", str(tmp_path), "--warehouse", warehouse]
    main(["api_box_scores_flatten", *path_args, "--output", f"{tmp_path}/lines"])

    box_scores_df = spark.read.parquet(f"{tmp_path}/lines")
    assert_same_rows(
        box_scores_df.select("response_id", "game_id", "pts"), [(1, 1, 7), (2, 2, 7)]
    )
