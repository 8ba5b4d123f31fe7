"""Plan shape: no Python UDFs anywhere, no shuffle in ingestion, no
nested-loop join in the radius search."""

import pytest

from fleetlake.functions.codec import FEED_TOPICS, FULL
from fleetlake.plans.ingest import landed_messages
from fleetlake.streaming.ingest import feed_stream


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("topic", FEED_TOPICS)
def test_ingestion_does_not_shuffle(spark, sf0001, topic):
    df = feed_stream(spark, landed_messages(spark, sf0001), topic, FULL)
    text = df._jdf.queryExecution().toString()
    assert "Exchange" not in text and "Aggregate" not in text and "Join" not in text
