"""Tests for the options and rows exchanged with Spark's Kafka connector, without a broker."""

from unittest.mock import MagicMock

from pyspark.sql import DataFrameWriter

from logloom.schemas import LOG_COLUMNS
from logloom.sources.kafka import KafkaTopic
from logloom.sources.logs import ParquetLog
from logloom.streaming.runner import await_queries
from logloom.streaming.transforms import relay_log
from tests.support.samples import land, record
from tests.support.tables import collect_sorted_rows

TOPIC = KafkaTopic("broker.invalid:9092", "words", group="readers")


def test_reads_topic_from_earliest_offset_with_consumer_group(spark):
    mock_spark = MagicMock()
    mock_options = mock_spark.readStream.format.return_value.options
    mock_options.return_value.load.return_value = spark.sql(
        """SELECT X'6B' AS key, X'76' AS value, 'words' AS topic, 3 AS partition, 9L AS offset,
           timestamp_micros(5) AS timestamp, 0 AS timestampType"""
    )
    records_df = TOPIC.stream(mock_spark)

    assert (tuple(records_df.columns), collect_sorted_rows(records_df)) == (
        LOG_COLUMNS,
        [("words", 3, 9, 5, b"k", b"v")],
    )
    assert mock_options.call_args.kwargs == {
        "kafka.bootstrap.servers": "broker.invalid:9092",
        "subscribe": "words",
        "startingOffsets": "earliest",
        "kafka.group.id": "readers",
    }


def test_relay_preserves_per_key_order_and_sets_acks_all(spark, at, monkeypatch):
    writer_options, sent_rows = {}, []
    monkeypatch.setattr(
        DataFrameWriter,
        "options",
        lambda self, **kwargs: writer_options.update(kwargs) or self,
    )
    monkeypatch.setattr(
        DataFrameWriter, "save", lambda self: sent_rows.extend(self._df.collect())
    )
    source = ParquetLog(
        land(at("source"), [record(offset, "k", str(offset)) for offset in (2, 0, 1)])
    )
    await_queries(relay_log(spark, source, TOPIC, at("checkpoint")))

    assert [(row.key, row.value) for row in sent_rows] == [
        (b"k", b"0"),
        (b"k", b"1"),
        (b"k", b"2"),
    ]
    assert (writer_options["topic"], writer_options["kafka.acks"]) == ("words", "all")
