import pytest

from newsdesk import cli
from newsdesk.sources.versions import get_current_folder
from tests.sample_data import read_rows


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)


def test_runs_job_with_settings_and_writes_output(spark, odd_dir, tmp_path, capsys):
    path_args = ["--data", odd_dir, "--output", str(tmp_path)]
    cli.main(["build_vocabulary", *path_args, "--set", "max_tokens=7"])
    assert len(read_rows(get_current_folder(spark, tmp_path), "vocabulary")) == 7
    assert (
        len(read_rows(get_current_folder(spark, tmp_path, "rows"), "build_vocabulary"))
        == 7
    )
    assert "<unk>" in capsys.readouterr().out


def test_unknown_setting_exits_with_usage_error(odd_dir, tmp_path, capsys):
    with pytest.raises(SystemExit):
        cli.main(
            [
                "rank_models",
                "--data",
                odd_dir,
                "--output",
                str(tmp_path),
                "--set",
                "k=1",
            ]
        )
    assert "has no settings ['k']" in capsys.readouterr().err


def test_help_lists_settings_for_every_job(capsys):
    for name in cli.find_jobs():
        with pytest.raises(SystemExit):
            cli.main([name, "--help"])
        assert "settings:" in capsys.readouterr().out
