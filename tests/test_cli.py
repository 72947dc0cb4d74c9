from pathlib import Path

import pytest

from offerloom import cli
from offerloom.config import ConfigError, Database, ModelSettings, load_config

EXAMPLES_DIR = Path(__file__).parent.parent / "examples"


@pytest.fixture
def config_file(tmp_path):
    def write_config(text):
        path = tmp_path / "job.toml"
        path.write_text(text)
        return str(path)

    return write_config


def test_loads_database_example_config():
    config = load_config(EXAMPLES_DIR / "database.toml")
    assert (config.sources.address("users"), config.sources.address("offers")) == (
        "crm.users",
        "public.offers",
    )
    assert config.serving.database.password_env == "SERVING_DB_PASSWORD"


def test_loads_catalog_example_config():
    config = load_config(EXAMPLES_DIR / "catalog.toml")
    assert (config.serving.namespace, config.user_buckets) == ("serving", 4096)
    assert config.training.model == ModelSettings(num_factors=100, gradient_steps=3)


def test_loads_parquet_example_config():
    config = load_config(EXAMPLES_DIR / "parquet.toml")
    assert config.sources.address("users").endswith("/marketplace/users.parquet")
    assert len(config.training.grid) == 6
    assert ModelSettings(num_factors=20, alpha=40) in config.training.grid


@pytest.mark.parametrize(
    ("text", "complaint"),
    [
        ("", "sources"),
        ("[sources]\nfoldr = 'x'", "foldr"),
        ("[sources]\nfolder = 'x'\nnamespace = 'y'", "only one of"),
        ("run_time = 2025-01-06T00:00:00\n[sources]", "time zone"),
        ("[sources]\n[serving]", "either a folder or a database"),
        ("[sources]\n[training]\ncheckpoints = [0]", "must be positive"),
        ("[sources]\n[training.model]\nregularization = 0", "positive regularization"),
    ],
)
def test_invalid_config_raises_descriptive_error(config_file, text, complaint):
    with pytest.raises(ConfigError, match=complaint):
        load_config(config_file(text))


def test_reads_credentials_from_environment(monkeypatch):
    # The URL and password are dummy values.
    database = Database(
        "jdbc:example://host/db?password=made-up", password_env="TEST_DB_PASSWORD"
    )
    monkeypatch.delenv("TEST_DB_PASSWORD", raising=False)
    with pytest.raises(ConfigError, match="TEST_DB_PASSWORD"):
        database.properties()
    monkeypatch.setenv("TEST_DB_PASSWORD", "made-up")
    assert database.properties() == {"password": "made-up"}
    assert "made-up" not in repr(database)


def test_ad_hoc_run_prints_result(spark, messy, capsys):
    cli.main(["contact_reach_report", "--tables", str(messy)])
    assert "shared_only" in capsys.readouterr().out


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    help_text = capsys.readouterr().out
    assert {
        "baseline_job",
        "stream_model_refresh",
        "fold_in_job",
    } <= cli.available_jobs().keys()
    assert all(f"  {name}\n" in help_text for name in cli.available_jobs())


def test_rejects_run_time_without_time_zone(capsys):
    with pytest.raises(SystemExit):
        cli.main(
            [
                "baseline_job",
                "--tables",
                "anywhere",
                "--run-time",
                "2025-01-06T00:00:00",
            ]
        )
    assert "must be a time with a time zone" in capsys.readouterr().err
