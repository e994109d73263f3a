"""Trade messages: parse a topic's payloads, and publish trades as messages.

The same column expressions serve a batch read of the topic and a streaming
read, so a record parses identically on both paths.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradelens.functions.exprs import nan_to_null
from tradelens.functions.numbering import sequence_numbers
from tradelens.schemas import INTEGRATED, INTEGRATED_COLUMNS

END_OF_STREAM = '{"EOS": true, "message": "End of Stream"}'

# JSON shape of one record: the integrated columns, with the date as text.
RECORD_JSON = T.StructType([
    T.StructField(f.name, T.StringType() if f.name == "timestamp" else f.dataType)
    for f in INTEGRATED.fields
])

MESSAGE_KEYS = ["msg_partition", "msg_offset"]


def payload_kind(payload: Column) -> Column:
    """'end' for both end-marker forms, 'record' for a JSON object, else 'bad'."""
    keys = F.json_object_keys(payload)
    return (F.when(F.trim(payload) == F.lit('"EOS"'), F.lit("end"))
            .when(keys.isNull(), F.lit("bad"))
            .when(F.array_contains(keys, "EOS"), F.lit("end"))
            .otherwise(F.lit("record")))


def parse_trade_messages(messages: DataFrame) -> DataFrame:
    """Typed records of a topic (batch or stream); end markers and bad payloads give no row."""
    # Taken out by name, each field would have its payload parsed anew.
    fields = F.inline(F.array(F.from_json(F.col("payload"), RECORD_JSON)))
    parsed = (messages.where(payload_kind(F.col("payload")) == "record")
              .select(*MESSAGE_KEYS, fields).select(*MESSAGE_KEYS, *INTEGRATED_COLUMNS))
    return parsed.withColumn(
        "timestamp", F.try_to_date(F.col("timestamp"), "yyyy-MM-dd"))


def quarantine(messages: DataFrame) -> DataFrame:
    """Payloads that do not parse as a record or an end marker, with partition and offset."""
    return (messages.where(payload_kind(F.col("payload")) == "bad")
            .select(*MESSAGE_KEYS, "topic", "payload"))


def records_as_trades(records: DataFrame) -> DataFrame:
    """Parsed records in the integrated layout (message keys dropped)."""
    return records.select(*INTEGRATED_COLUMNS)


def trade_message_value(df: DataFrame) -> Column:
    """One trade as a JSON object with every integrated key; null and NaN written as null."""
    fields = []
    for f in INTEGRATED.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, T.DoubleType):
            c = nan_to_null(c)
        elif isinstance(f.dataType, T.DateType):
            c = F.date_format(c, "yyyy-MM-dd")
        fields.append(c.alias(f.name))
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})


def publish_messages(stream_part: DataFrame) -> DataFrame:
    """Messages ``(seq, value)``: rows in transaction_id order, then one end marker.

    ``seq`` numbers the data messages 0..m-1 by a distributed global sort;
    the end marker gets ``seq = m``.
    """
    spark = stream_part.sparkSession
    data = stream_part.select("transaction_id", trade_message_value(stream_part).alias("value"))
    numbered = sequence_numbers(data, ["transaction_id", "value"], "seq")
    m = numbered.count()
    marker = spark.createDataFrame([(m, END_OF_STREAM)], "seq bigint, value string")
    return numbered.select("seq", "value").unionByName(marker)


# Reference SQL (DuckDB) for the parsed records of ``trade_messages``.
TRADE_RECORDS_SQL = """
SELECT msg_partition, msg_offset,
       CAST(j->>'transaction_id' AS BIGINT) AS transaction_id,
       TRY_CAST(j->>'timestamp' AS DATE) AS timestamp,
       CAST(j->>'customer_id' AS BIGINT) AS customer_id,
       j->>'stock_ticker' AS stock_ticker,
       j->>'transaction_type' AS transaction_type,
       CAST(j->>'quantity' AS BIGINT) AS quantity,
       CAST(j->>'average_trade_size' AS DOUBLE) AS average_trade_size,
       CAST(j->>'stock_price' AS DOUBLE) AS stock_price,
       CAST(j->>'total_trade_amount' AS DOUBLE) AS total_trade_amount,
       j->>'customer_account_type' AS customer_account_type,
       j->>'day_name' AS day_name,
       CAST(j->>'is_weekend' AS BOOLEAN) AS is_weekend,
       CAST(j->>'is_holiday' AS BOOLEAN) AS is_holiday,
       j->>'stock_liquidity_tier' AS stock_liquidity_tier,
       j->>'stock_sector' AS stock_sector,
       j->>'stock_industry' AS stock_industry
FROM (
    SELECT msg_partition, msg_offset,
           CASE WHEN json_valid(payload) AND json_type(payload) = 'OBJECT' THEN payload::JSON END AS j
    FROM trade_messages
)
WHERE j IS NOT NULL AND NOT list_contains(json_keys(j), 'EOS')
"""
