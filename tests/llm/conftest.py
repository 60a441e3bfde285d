"""Spark configuration fixtures for the corpus operator tests."""

import pytest

from hearsay.llm.components import EDGES_PER_TASK
from hearsay.llm.near_duplicates import SMALL_BUCKET
from hearsay.llm.parcels import PARCELS_PER_RUN
from hearsay.plans.limits import BROADCAST_BYTES, HOT_KEY_ROWS
from hearsay.session import temporary_settings


@pytest.fixture
def as_if_huge(spark):
    """Force large-table plans on small inputs: salted joins, multi-stage shuffles, many partitions and batches."""
    settings = {
        BROADCAST_BYTES.key: "0",
        HOT_KEY_ROWS.key: "5",
        EDGES_PER_TASK.key: "60",
        PARCELS_PER_RUN.key: "8",
        SMALL_BUCKET.key: "2",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "17",
    }
    with temporary_settings(spark, settings):
        yield


@pytest.fixture(params=["small", "huge"])
def either_plan(request):
    """Run a test once with small-table plans and once with large-table plans."""
    if request.param == "huge":
        request.getfixturevalue("as_if_huge")
