"""Shared fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from hearsay import Campaigns, Lexicon, build_session
from hearsay.plans import scratch
from hearsay.sources import schemas
from tests import awkward
from tests.rows import create_df


@pytest.fixture(scope="session")
def spark():
    """Create a local session with an unusual time zone offset to expose any reliance on UTC."""
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.session.timeZone": "Pacific/Chatham",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("hearsay tests", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the path to the sample dataset of 10,000 realistic posts and related tables."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample tables in sf0.01",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """Write the small edge-case dataset and return its path."""
    return awkward.write_tables(tmp_path_factory.mktemp("awkward"), awkward.tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """Write a dataset in which only the lexicon and campaigns tables have rows, and return its path."""
    tables = {
        name: rows if name in ("campaigns", "lexicon") else []
        for name, rows in awkward.tables().items()
    }
    return awkward.write_tables(tmp_path_factory.mktemp("empty"), tables)


@pytest.fixture(scope="session")
def lexicon(spark) -> Lexicon:
    """Create a lexicon with a few words per language."""
    return Lexicon(create_df(spark, schemas.LEXICON, awkward.LEXICON))


@pytest.fixture(scope="session")
def phone_campaign(spark) -> Campaigns:
    """Create a single English campaign that tracks the keyword 'phone'."""
    return Campaigns.single(spark, "c1", "en", "phone")


@pytest.fixture
def written(monkeypatch) -> list:
    """Capture the scratch tables written during a test."""
    tables, original_write = [], scratch._written

    def record_write(*args):
        tables.append(original_write(*args))
        return tables[-1]

    monkeypatch.setattr(scratch, "_written", record_write)
    return tables


@pytest.fixture
def written_plans(monkeypatch, capsys) -> list[str]:
    """Capture the physical plan of each Parquet write during a test."""
    plans = []
    original_write = DataFrameWriter.parquet

    def record_plan(writer, path):
        writer._df.explain("formatted")
        plans.append(capsys.readouterr().out)
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_plan)
    return plans
