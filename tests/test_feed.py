"""Feed messages: kinds, typed trade fields, subscription."""

from __future__ import annotations

import datetime as dt

from pairtrend.sources import feed

FEED_DDL = "msg_id bigint, received_at timestamp, value string"
T = dt.datetime(2024, 1, 1)

# Made-up feed messages for the test, including malformed ones.
MESSAGES = [
    '{"type":"success"}',
    '{"type":"subscription"}',
    '{"type":"trade","symbol":"AAPL","trade_id":1,"price":150.5,"size":10,"exchange":"X","ts":"2024-01-01T00:00:05.123456Z"}',
    '{"type":"trade","symbol":"AMZN","trade_id":2,"price":99.0,"size":1,"exchange":"X","ts":"2024-01-01T00:00:06Z"}',
    '{"type":"trade","symbol":"GOOG","trade_id":3,"price":null,"size":1,"exchange":"X","ts":"2024-01-01T00:00:07Z"}',
    '{"type":"error"}',
    "null",
    "{bad",
    "",
    None,
    '{"type":"trade","symbol":"MSFT","price":"12.5","ts":"2024-01-01T00:00:08Z"}',
    '{"type":"trade","symbol":"MSFT","price":12,"size":3.5,"trade_id":"7","ts":"2024-01-01T00:00:09+00:00"}',
    '{"type":"trade","symbol":"TSLA","price":1.0,"ts":"2024-01-01 00:00:09"}',
    '{"type":"Trade","symbol":"TSLA","price":1.0,"ts":"2024-01-01T00:00:09Z"}',
    '{"symbol":"TSLA"}',
    '[1,2]',
    '{"type":"quote","symbol":"AAPL","bid":1.0}',
]


def messages(spark):
    return spark.createDataFrame([(i, T, v) for i, v in enumerate(MESSAGES)], FEED_DDL)


def test_trade_messages_keep_exact_type_only(spark):
    ids = sorted(r.msg_id for r in feed.trade_messages(messages(spark)).collect())
    assert ids == [2, 3, 4, 10, 11, 12]


def test_feed_trades_of_subscribed_symbols(spark):
    got = feed.feed_trades(messages(spark), ("AAPL", "GOOG", "MSFT", "TSLA")).collect()
    assert [r.msg_id for r in got] == [2, 11]
    aapl = got[0]
    assert (aapl.symbol, aapl.trade_id, aapl.price, aapl.size, aapl.exchange) == (
        "AAPL", 1, 150.5, 10, "X")
    assert aapl.ts == dt.datetime(2024, 1, 1, 0, 0, 5, 123456)
    msft = got[1]
    assert (msft.price, msft.size, msft.trade_id, msft.exchange) == (12.0, None, None, None)


def test_quality_report_counts_every_message_once(spark):
    got = {r.kind: r.n for r in feed.feed_quality_report(messages(spark)).collect()}
    assert got == {"success": 1, "subscription": 1, "trade_ok": 3, "trade_bad": 3, "error": 1,
                   "not_json": 4, "null": 1, "Trade": 1, "untyped": 1, "quote": 1}
    assert sum(got.values()) == len(MESSAGES)
