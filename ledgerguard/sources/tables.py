"""Readers for the landed input tables of one screening folder.

A folder holds one Parquet table per input (``trade_ledger``,
``shipping_bills``, ``shipping_legs``, ``sdn_lines``, ``indicator_responses``,
``trade_responses``, ``monthly_trade_responses``, ``quotes``, ``country_codes``,
``commodity_codes``). Readers select only the columns each consumer needs, so
Parquet column pruning and filter pushdown reach the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerguard.sources.ledger import current_ledger, read_landed_parquet


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def landed_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_landed_parquet(spark, table_path(data_dir, "trade_ledger"))


def ledger(spark: SparkSession, data_dir: str, keep_loaded_at: bool = False) -> DataFrame:
    """The current ledger L of a folder."""
    return current_ledger(landed_ledger(spark, data_dir), keep_loaded_at)


def sdn_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sdn_lines").select("value")


def indicator_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "indicator_responses").select("indicator", "status", "body")


def shipping_bills(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "shipping_bills").select(
        "bill_id", "transaction_id", "consignee_id", "shipped_mt", "issued_on"
    )


def shipping_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "shipping_legs").select("bill_id", "leg_no", "from_country", "to_country")


def trade_responses(spark: SparkSession, data_dir: str, name: str = "trade_responses") -> DataFrame:
    return read_table(spark, data_dir, name).select(
        "reporter_code", "partner_code", "period", "flow_code", "hs_chapter", "status", "body"
    )


def monthly_trade_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same feed asked month by month: ``period`` is yyyymm."""
    return trade_responses(spark, data_dir, "monthly_trade_responses")


def quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "quotes").select(
        "ticker", F.col("ts").cast("timestamp_ntz").alias("ts"), "close"
    )


def country_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "country_codes").select("country", "iso2", "m49")


def commodity_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "commodity_codes").select(
        "commodity", "hs_chapter", "hs_description", "ticker", "unit_factor"
    )
