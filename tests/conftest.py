import os
from dataclasses import replace
from datetime import timedelta
from pathlib import Path

import pytest

from offerloom.config import Sources, Training
from offerloom.plans.run import build_dry_run_config
from offerloom.session import build_local_session
from tests.messy import make_messy_tables
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session in a time zone with daylight saving time, since results must not depend on the time zone."""
    warehouse_conf = {
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse"))
    }
    session = build_local_session(
        settings={"spark.sql.session.timeZone": "America/New_York", **warehouse_conf}
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample():
    return Path(os.environ["TEST_DATA_DIR"]) / "sf0.01"


@pytest.fixture(scope="session")
def messy(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("messy"), make_messy_tables())


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def config(messy, tmp_path):
    """Return a config with the messy tables, a work folder that persists across runs, and few training rounds."""
    training = Training(rounds=2, checkpoints=(1, 2))
    return replace(
        build_dry_run_config(messy),
        work_folder=str(tmp_path / "work"),
        training=training,
    )


@pytest.fixture
def on_day(config, tmp_path):
    """Return a factory that builds the config for a run at a given day offset, using the given source tables."""

    def make_config(day, tables, **source_options):
        source_dir = write_tables(tmp_path / f"day-{day}", tables)
        run_time = config.run_time + timedelta(days=day)
        return replace(
            config,
            sources=Sources(str(source_dir), **source_options),
            run_time=run_time,
            merge_since=None,
        )

    return make_config
