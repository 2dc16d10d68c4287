import importlib
import inspect
import pkgutil

import pytest

from shoptide import cli, plans
from shoptide.sinks.tables import Layout, Table


@pytest.fixture
def run(spark, monkeypatch, capsys):
    monkeypatch.setattr(cli, "build_session", lambda name: spark)

    def invoke_cli(*args):
        cli.main([str(arg) for arg in args])
        return capsys.readouterr().out.replace(" ", "")

    return invoke_cli


def test_runs_job_from_argument_file_and_shows_output_table(run, tmp_path):
    (tmp_path / "views.csv").write_text("1,7,1,pv,10\n2,7,1,pv,59\n")
    (tmp_path / "job.args").write_text(
        f"--output={tmp_path}/out\n--checkpoint={tmp_path}/state\n--size=60\n"
    )
    assert "|60000|2|" in run(
        "page-views", "--source", f"text:{tmp_path}/views.csv", f"@{tmp_path}/job.args"
    )
    assert "|60000|2|" in run("show", "--table", tmp_path / "out" / "counts")


def test_custom_pattern_updates_outcomes_on_late_events(run, tmp_path):
    def run_pattern(filename, lines):
        (tmp_path / "in").mkdir(exist_ok=True)
        (tmp_path / "in" / filename).write_text(lines)
        path_args = [
            "--source",
            f"text:{tmp_path}/in",
            "--output",
            tmp_path / "out",
            "--checkpoint",
            tmp_path / "state",
        ]
        step_args = [
            "--steps",
            "made=event_type = 'create'",
            "paid=event_type = 'pay'",
            "--strict",
            "paid",
        ]
        return run(
            "pattern",
            "--feed",
            "order",
            "--keys",
            "order_id",
            "--within",
            60,
            *step_args,
            *path_args,
        )

    first_output = run_pattern(
        "a.csv", "1,create,,10\n1,pay,t,69\n2,create,,10\n2,pay,u,70\n"
    )
    assert (
        "|matched|1|1|create||10|[1,2]|" in first_output
        and "|timeout|3|2|create||10|[3]|" in first_output
    )
    second_output = run_pattern("b.csv", "1,modify,,68\n")
    assert (
        "|broken|1|1|create||10|[1]|" in second_output
        and "|timeout|3|" in second_output
        and "matched" not in second_output
    )


def test_prints_all_rows_unless_preview_is_set(run, spark, tmp_path):
    Table(spark, str(tmp_path), Layout("things", "id bigint")).write(
        spark.range(100), 0
    )
    table_args = "--table", tmp_path / "things"
    assert sorted(run("follow", *table_args).splitlines()) == sorted(
        f"things>|{number}|" for number in range(100)
    )
    assert [
        len(run("show", *table_args, *extra_args).splitlines())
        for extra_args in ([], ["--preview", 3])
    ] == [101, 4]


def test_query_saves_result(run, spark, crowded, tmp_path):
    run(
        "query",
        "--name",
        "ad_fraud_impact",
        "--folder",
        crowded,
        "--save",
        tmp_path / "impact",
    )
    assert "blacklisted_users" in spark.read.parquet(str(tmp_path / "impact")).columns


def test_every_job_with_location_parameters_has_cli_command():
    for module_info in pkgutil.walk_packages(plans.__path__, f"{plans.__name__}."):
        for name, function in inspect.getmembers(
            importlib.import_module(module_info.name), inspect.isfunction
        ):
            parameters = inspect.signature(function).parameters
            if (
                name.endswith("_job")
                and "spark" in parameters
                and "folder" not in parameters
            ):
                assert function in cli.JOBS


def test_parses_named_sources():
    args = cli.build_parser().parse_args(
        "strict-validation --output o --sources login=text:a?b=c user=d".split()
    )
    assert args.sources == {"login": "text:a?b=c", "user": "d"}
