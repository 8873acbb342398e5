"""Tests for the command-line interface."""

import pytest

from clickweave import cli
from clickweave.sources.tables import read_table
from tests.building import event, write_inputs


@pytest.fixture
def run(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda cores: spark)
    data_dir = write_inputs(tmp_path / "in", web_events=[event("sign_up")])

    def run_job(job, settings):
        settings_file = tmp_path / "settings.toml"
        settings_file.write_text(settings)
        return cli.main(
            [
                job,
                "--input",
                data_dir,
                "--output",
                str(tmp_path),
                "--settings",
                str(settings_file),
            ]
        )

    return run_job


@pytest.mark.parametrize("job", ["session_facts", "session_conversions_daily"])
def test_job_applies_settings_file_and_writes_output(spark, tmp_path, run, job):
    assert run(job, 'conversion_events = ["sign_up"]') == 0
    assert read_table(spark, f"{tmp_path}/{job}").first().sign_up_count == 1


@pytest.mark.parametrize(
    "settings, message",
    [("lookback = 7", "unknown settings"), ("map_names =", "cannot read")],
)
def test_invalid_settings_exit_with_error_message(run, capsys, settings, message):
    assert run("session_facts", settings) == 2
    assert message in capsys.readouterr().err
