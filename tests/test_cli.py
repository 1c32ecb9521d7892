import inspect
import json
import shutil

import pytest

from fairweather import cli
from fairweather.queries.registry import discover_queries
from fairweather.sources.inputs import input_path
from tests.odd_inputs import CSV_HEADER


@pytest.fixture
def run(spark, capsys):
    def run_command(*args) -> str:
        cli.main([str(arg) for arg in args])
        return capsys.readouterr().out

    return run_command


def test_every_job_and_query_prints_help(capsys):
    parser = cli.build_parser()
    for command in [
        *([name] for name in cli.JOBS),
        *(["query", name] for name in discover_queries()),
    ]:
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([*command, "--help"])
        assert "PATH" in capsys.readouterr().out


def test_first_run_builds_star_schema_queryable_with_sql(run, small_tables, tmp_path):
    table_by_option = dict(
        catalogue="city_catalogue",
        gazetteer="gazetteer",
        hourly="weather_hourly",
        places="poi_places",
    )
    source_options = [
        f"--{option}={small_tables}/{table}.parquet"
        for option, table in table_by_option.items()
    ]
    options = [
        "--run-date=2027-01-05",
        "--backfill-end=2026-06-30",
        "--city-count=17",
        "--pack-documents",
    ]

    report = json.loads(
        run("first-run", "--warehouse", tmp_path, *source_options, *options)
    )
    assert report["gold/dim_city"] == 17 and report["gold/fact_weather_l3y_avg"] > 0
    assert "17|" in run("sql", "--warehouse", tmp_path, "SELECT count(*) FROM dim_city")


def test_all_jobs_run_sequentially_in_one_warehouse(run, odd_tables, tmp_path):
    (tmp_path / "hours").mkdir()
    (tmp_path / "cities.csv").write_text(f"{CSV_HEADER}\n1,Arden,48.2,16.37,,,,5\n")
    option_values = {
        "catalogue": tmp_path / "cities.csv",
        "deliveries": tmp_path / "cities.csv",
        "gazetteer": input_path(odd_tables, "gazetteer"),
        "hourly": shutil.copy(
            input_path(odd_tables, "weather_hourly"), tmp_path / "hours"
        ),
        "arriving_hours": tmp_path / "hours",
        "places": input_path(odd_tables, "poi_places"),
        "requests": input_path(odd_tables, "load_requests"),
        "start": "2024-01-01",
        "table_paths": "silver/cities,bronze/weather_units",
        **dict.fromkeys(["end", "backfill_end", "run_date", "as_of"], "2027-01-05"),
    }
    for name, job in cli.JOBS.items():
        accepted_options = option_values.keys() & inspect.signature(job).parameters
        options = [
            f"--{option.replace('_', '-')}={option_values[option]}"
            for option in accepted_options
        ]
        report = json.loads(run(name, "--warehouse", tmp_path / "warehouse", *options))
        assert any(report.values()) or name == "quarantine"


def test_revise_catalogue_upserts_csv_deliveries(run, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in/a.csv").write_text(
        f"{CSV_HEADER}\n1,Arden,,,,,,5\n1,Arden,,,,,,6\n,Bede,,,,,,\n"
    )
    report = json.loads(
        run(
            "revise-catalogue",
            "--warehouse",
            tmp_path / "out",
            "--deliveries",
            tmp_path / "in",
        )
    )
    assert report == {"reports/cities_without_id": 1, "silver/catalogue": 1}


def test_query_accepts_parameters_and_writes_output(spark, run, small_tables, tmp_path):
    run(
        "query",
        "cities_silver_top50",
        "--data-dir",
        small_tables,
        "--n=3",
        "--output",
        tmp_path / "top",
    )
    assert spark.read.parquet(str(tmp_path / "top")).count() == 3
