"""Shared fixture for testing how operators handle data skew."""

import pytest

from tallymill import settings
from tests.support import configured


@pytest.fixture
def skewed(spark):
    """Yield 30,000 (key, value) rows, a third of them identical, with thresholds that make their key a hot key."""
    conf = {
        settings.HOT_KEY_ROWS_CONF: 500,
        settings.BROADCAST_BYTES_CONF: 10_000,
        "spark.sql.shuffle.partitions": 24,
    }
    with configured(spark, conf):
        yield spark.range(0, 30_000, 1, 20).selectExpr(
            "if(id % 3 = 0, 0, id) AS key", "1 + id % 3 AS value"
        )
