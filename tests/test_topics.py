"""Topics of complaints; all texts are made up for the tests."""

import pytest

from skymood.operators.topics import topics_by_airline, with_topic

ROWS = [
    ("A", "my luggage never came off the belt"), ("A", "luggage torn at the belt again"),
    ("A", "bag left on the belt"), ("B", "delayed at the gate for hours"), ("B", "so late, hours at the gate"),
    ("B", "stuck for hours"), ("B", "belt belt torn torn belt"), ("A", "delayed, and my bag came torn off the belt"),
    ("B", "meh"), ("A", ""),
]


def test_topics_named_learned_and_unclear(spark):
    found = {r["text"]: (r["topic"], r["named"]) for r in with_topic(
        spark.createDataFrame(ROWS, "airline string, text string")).collect()}
    assert len(found) == len(ROWS)
    assert found["bag left on the belt"] == ("baggage", True)
    assert found["stuck for hours"] == ("delays", True)
    # Names no topic, but its words stand in complaints about baggage.
    assert found["belt belt torn torn belt"] == ("baggage", False)
    assert found["delayed, and my bag came torn off the belt"] == ("baggage", True)
    assert found["meh"] == found[""] == ("other", False)


@pytest.mark.parametrize("texts", [[], ["meh", ""]])
def test_no_topic_is_named(spark, texts):
    rows = spark.createDataFrame([("A", t) for t in texts], "airline string, text string")
    assert [r["topic"] for r in with_topic(rows).collect()] == ["other"] * len(texts)


def test_airlines_are_compared(spark):
    rows = [("A", "delays", True)] * 3 + [("A", "baggage", False)] + [("B", "baggage", True)] * 4
    found = topics_by_airline(spark.createDataFrame(rows, "airline string, topic string, named boolean"))
    assert {tuple(r) for r in found.collect()} == {
        ("A", 1, "delays", 3, 3, 0.75, 1.5), ("A", 2, "baggage", 1, 0, 0.25, -1.5), ("B", 1, "baggage", 4, 4, 1.0, 1.5)}
