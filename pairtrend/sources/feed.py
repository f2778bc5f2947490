"""Landed market-data feed messages, one JSON object per message.

A trade message is a JSON object whose ``type`` is exactly ``"trade"``, with
a string ``symbol``, a numeric ``price`` and a ``ts`` in ISO 8601 UTC (``Z``
or ``+00:00``, up to six fractional digits).  ``trade_id``, ``size`` and
``exchange`` are kept only when present and well typed; other members are
ignored.  JSON is parsed once into a VARIANT, and member types are checked on
the variant, so a price written as a string is not a price.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pairtrend.functions.timefns import parse_feed_time

NUMERIC_TYPES = r"^(BIGINT|INT|SMALLINT|TINYINT|DOUBLE|FLOAT|DECIMAL\(\d+,\d+\))$"
INTEGRAL_TYPES = r"^(BIGINT|INT|SMALLINT|TINYINT|DECIMAL\(\d+,0\))$"
FEED_TRADE_COLUMNS = ("msg_id", "received_at", "symbol", "trade_id", "price", "size",
                      "exchange", "ts")


MEMBERS = ("type", "symbol", "trade_id", "price", "size", "exchange", "ts")
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _kind_of(member: Column) -> Column:
    return F.schema_of_variant(member)


def _typed(member: Column, type_pattern: str, sql_type: str) -> Column:
    return F.when(_kind_of(member).rlike(type_pattern), F.try_variant_get(member, "$", sql_type))


def _string(member: Column) -> Column:
    return F.when(_kind_of(member) == "STRING", F.try_variant_get(member, "$", "string"))


def _parse(messages: DataFrame, value: str, members: tuple[str, ...] = MEMBERS) -> DataFrame:
    """Parse each message once into its known members, kept as VARIANTs.

    A text is an object when it parsed with a known member; texts without one
    (empty objects, other objects, arrays, scalars, malformed text) are
    checked with a full parse, which only those rows pay for.
    """
    # The text is read as the only element of an array: text behind the object,
    # which a parser of single values skips, then makes it malformed.
    # The parse runs inside a one-row generator: filters placed later (on the
    # kind or the symbol) then read its output column, instead of Catalyst
    # pushing them below the parse and re-parsing the text once per reference.
    alone = F.concat(F.lit("["), F.col(value), F.lit("]"))
    fields = ", ".join(f"{m}: variant" for m in members)
    elements = F.from_json(alone, f"array<struct<{fields}>>", STRICT_JSON)
    only = F.when(F.size(elements) == 1, elements[0])
    parsed = messages.select("*", F.inline(F.array(F.struct(only.alias("_j")))))
    has_member = F.lit(False)
    for m in members:
        has_member = has_member | F.col(f"_j.{m}").isNotNull()
    full_check = F.coalesce(
        F.schema_of_variant(F.try_parse_json(alone)).startswith("ARRAY<OBJECT<")
        & F.col("_j").isNotNull(), F.lit(False))
    is_object = (F.when(F.col(value).isNull(), F.lit(False))
                 .when(has_member & F.ltrim(F.col(value)).startswith("{"), F.lit(True))
                 .otherwise(full_check))
    return parsed.withColumn("_is_object", is_object)


def with_message_fields(messages: DataFrame, value: str = "value") -> DataFrame:
    """Parse each message and add its kind and typed trade fields.

    ``kind`` is one of ``null`` (no value), ``not_json`` (empty, malformed or
    not an object), ``trade_ok`` (a usable trade), ``trade_bad`` (typed trade
    but unusable), the ``type`` member's text, or ``untyped``.
    """
    out = _parse(messages, value)
    member = {m: F.col(f"_j.{m}") for m in MEMBERS}
    ts_text = _string(member["ts"])
    out = out.withColumns({
        "_type": F.when(F.col("_is_object"), _string(member["type"])),
        "symbol": _string(member["symbol"]),
        "trade_id": _typed(member["trade_id"], INTEGRAL_TYPES, "bigint"),
        "price": _typed(member["price"], NUMERIC_TYPES, "double"),
        "size": _typed(member["size"], INTEGRAL_TYPES, "int"),
        "exchange": _string(member["exchange"]),
        "ts": parse_feed_time(ts_text),
    })
    is_trade = F.col("_is_object") & (F.col("_type") == "trade")
    usable = (is_trade & F.col("symbol").isNotNull() & F.col("price").isNotNull()
              & F.col("ts").isNotNull())
    kind = (F.when(F.col(value).isNull(), "null")
            .when(~F.col("_is_object"), "not_json")
            .when(usable, "trade_ok")
            .when(is_trade, "trade_bad")
            .otherwise(F.coalesce(F.col("_type"), F.lit("untyped"))))
    return (out.withColumn("kind", kind)
            .withColumn("is_trade_message", F.coalesce(is_trade, F.lit(False)))
            .drop("_j", "_is_object", "_type"))


def trade_messages(messages: DataFrame) -> DataFrame:
    """Messages whose value is a JSON object with ``type`` exactly ``"trade"``."""
    typed = with_message_fields(messages)
    return typed.where(F.col("is_trade_message")).select("msg_id", "received_at", "value")


def feed_trades(messages: DataFrame, symbols: tuple[str, ...] | None = None) -> DataFrame:
    """Typed trades of usable trade messages, optionally of subscribed symbols only.

    Redeliveries are kept: each message gives its own row with its ``msg_id``.
    """
    typed = with_message_fields(messages).where(F.col("kind") == "trade_ok")
    if symbols is not None:
        typed = typed.where(F.col("symbol").isin(list(symbols)))
    return typed.select(*FEED_TRADE_COLUMNS)


def trades_and_quotes(messages: DataFrame) -> DataFrame:
    """Usable trades and quotes: ``msg_id``, ``symbol``, ``ts`` and either ``price`` or ``bid`` and ``ask``.

    A trade needs a price above 0, a quote a bid above 0 that does not exceed its ask.
    """
    out = _parse(messages, "value", ("type", "symbol", "ts", "price", "bid_price", "ask_price")).where("_is_object")
    price, bid, ask = (_typed(F.col(f"_j.{m}"), NUMERIC_TYPES, "double") for m in ("price", "bid_price", "ask_price"))
    kind = _string(F.col("_j.type"))
    typed = out.select("msg_id", _string(F.col("_j.symbol")).alias("symbol"), parse_feed_time(_string(F.col("_j.ts"))).alias("ts"),
                       F.when(kind == "trade", price).alias("price"), F.when(kind == "quote", bid).alias("bid"),
                       F.when(kind == "quote", ask).alias("ask"))
    return typed.where("symbol IS NOT NULL AND ts IS NOT NULL AND (price > 0 OR (bid > 0 AND bid <= ask))")


def feed_quality_report(messages: DataFrame) -> DataFrame:
    """Number of messages of each kind, to watch feed health."""
    return with_message_fields(messages).groupBy("kind").agg(F.count(F.lit(1)).alias("n"))
