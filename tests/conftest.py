"""Shared pytest fixtures."""

from __future__ import annotations

import pytest

from tests.awkward import generate_edge_case_tables
from tests.support import settings, write_tables
from tillwise import build_session
from tillwise.skew.sliced_window import MIN_SLICE_ROWS_SETTING
from tillwise.sources.scratch import scratch_scope


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
            "spark.sql.ui.explainMode": "simple",
            "spark.ui.showConsoleProgress": "false",
            # One test inspects its jobs' stages; at the limit, Spark evicts skipped stages first.
            "spark.ui.retainedStages": "50000",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            # Results must not depend on the time zone, so test in one with daylight saving time.
            "spark.sql.session.timeZone": "Europe/Berlin",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    with scratch_scope(session):
        yield session


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture
def sliced(spark):
    """Lower the minimum slice size so that hot keys are split even in small test data."""
    with settings(spark, {MIN_SLICE_ROWS_SETTING: "5"}):
        yield
