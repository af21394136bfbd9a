"""Analytical queries for clustering, ranking, forecasting and anomaly detection."""

from pyspark.sql import DataFrame, SparkSession

from logloom.operators import models, sketches
from logloom.operators.avro_logs import DECODABLE, decode_avro_log
from logloom.operators.graphs import component_stats, page_rank
from logloom.operators.runaways import detect_runaway_senders
from logloom.schemas import MESSAGE
from logloom.sources.catalog import Catalog

_NON_EMPTY_PARTIES = "src != '' AND dst != ''"


def mixed_id_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of keys and ids linked by person records with mismatched keys."""
    people = Catalog(spark, data_dir).records("person_log")
    edges = people.selectExpr("key_text AS src", "person_id AS dst")
    return component_stats(
        edges.filter(f"{_NON_EMPTY_PARTIES} AND src != dst")
    ).selectExpr(
        "node AS identifier", "lowest_node AS cluster_id", "nodes AS cluster_size"
    )


def messaging_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each party's connected component in the stored message graph, with its size."""
    return component_stats(_load_message_edges(spark, data_dir)).selectExpr(
        "node AS party",
        "lowest_node AS group_id",
        "nodes AS group_size",
        "links AS group_messages",
    )


def correspondent_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each party's PageRank over the stored message graph, excluding self-loops."""
    ranked = page_rank(_load_message_edges(spark, data_dir).filter("src != dst"))
    return ranked.withColumnRenamed("node", "party")


def approx_weekly_senders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct senders per day and over the trailing week."""
    return sketches.approx_weekly_senders(
        Catalog(spark, data_dir).records("message_log")
    )


def abnormal_senders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute volume, retry and recipient metrics per sender and flag likely runaway clients."""
    return models.flag_abnormal_senders(Catalog(spark, data_dir).records("message_log"))


def runaway_senders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each sender active in the latest week with their own baseline from earlier weeks."""
    catalog = Catalog(spark, data_dir)
    recent = decode_avro_log(
        catalog.table("recent_message_log"), MESSAGE, catalog.registry
    )
    return detect_runaway_senders(
        catalog.records("message_log"), recent.filter(DECODABLE)
    )


def log_traffic_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare hourly traffic in the person log's last week with a forecast fit on earlier weeks."""
    return models.forecast_traffic(Catalog(spark, data_dir).table("person_log"))


def subscriber_flag_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each exported subscriber's automation flag probability with a model fit on the log."""
    catalog = Catalog(spark, data_dir)
    probabilities = models.fit_flag_by_age(catalog.records("subscriber_log"))
    return models.score_flag_by_age(
        catalog.table("subscribers").drop("subscriber_name"), probabilities
    )


def _load_message_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    store = Catalog(spark, data_dir).table("message_store")
    return store.selectExpr("msg_from AS src", "msg_to AS dst").filter(
        _NON_EMPTY_PARTIES
    )
