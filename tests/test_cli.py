"""End-to-end tests for the CLI, from argument parsing to exit code."""

import json
from pathlib import Path

import pytest

from crosswave.cli import COMMANDS, main
from tests.delivery import write_delivery
from tests.support import read_sheet_file

pytestmark = pytest.mark.usefixtures("spark")


def run(command, *args, **options):
    return main(
        [
            command,
            *args,
            *[f"--{name.replace('_', '-')}={value}" for name, value in options.items()],
        ]
    )


@pytest.mark.parametrize("command", [*COMMANDS, "query"])
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit) as exc_info:
        main([command, "--help"])
    assert exc_info.value.code == 0
    assert command in capsys.readouterr().out


def test_layer_commands_run_in_sequence(tmp_path, store, sample_dir):
    delivery = write_delivery(tmp_path)
    output_options = {"output": store.root, "database": store.database}
    rules_path = f"{sample_dir}/category_rules.parquet"
    silver_path = store.path("silver", "responses")

    assert (
        run(
            "bronze",
            landing=delivery.landing,
            manifest=delivery.manifest,
            **output_options,
        )
        == 0
    )
    assert (
        run(
            "silver",
            source=store.root,
            crosswalk=delivery.crosswalk,
            rules=rules_path,
            **output_options,
        )
        == 0
    )
    assert (
        run(
            "consolidate",
            source=store.root,
            crosswalk=delivery.crosswalk,
            **output_options,
        )
        == 0
    )
    assert run("gold", responses=silver_path, rules=rules_path, **output_options) == 0
    assert run("charts", **output_options) == 0
    assert [
        run(command, responses=silver_path, **output_options)
        for command in ("select", "release", "reconcile")
    ] == [0, 0, 0]

    assert (
        read_sheet_file(store.path("charts", "headline"))[0]["all_respondents"] == "4"
    )
    [technology] = read_sheet_file(store.path("gold", "technologies"))
    assert (technology["tipo_tecnologia"], technology["tecnologia"]) == (
        "Cloud",
        "Azure",
    )


def test_invalid_input_prints_error_and_exits_nonzero(store, sample_dir, capsys):
    assert (
        run("release", responses=f"{sample_dir}/respondents.parquet", output=store.root)
        == 1
    )
    assert "id_filled" in capsys.readouterr().err
    assert run("release", responses="no_such_table", output=store.root) == 1


def test_merge_prints_row_counts(store, sample_dir, capsys):
    assert (
        run("merge", table=store.root, responses=f"{sample_dir}/respondents.parquet")
        == 0
    )
    assert json.loads(capsys.readouterr().out)["updated"] == 0
    assert [run(command, table=store.root) for command in ("compact", "expired")] == [
        0,
        0,
    ]
    assert json.loads(capsys.readouterr().out) == {"unused_folders": []}


def test_stream_stops_after_processing_available_data(store, sample_dir):
    assert (
        run(
            "stream-daily", inbox=f"{sample_dir}/respondents.parquet", output=store.root
        )
        == 0
    )
    assert Path(store.path("live", "daily_submissions", "versions")).is_dir()
