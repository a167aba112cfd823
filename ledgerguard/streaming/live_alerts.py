"""Alerts on trades and quotes as they stream in: off-market prices, sanctioned countries, bursts of near-threshold trades.

Two keyed operators hold all that is remembered, in Spark's state store:

* ``TradeVersions`` keeps the latest version of every trade and tells each place
  where the trade matters that it came, changed or left. A correction that
  names another vendor, date or price thus leaves the old place and joins the
  new one.
* ``AlertGroups`` keeps, for each such place, the trades that belong to it, and
  says which of them alert: the near-threshold trades of a vendor around one
  week, the trades of a commodity on one day with the quote that holds for it,
  or trades from sanctioned countries.

Nothing waits for a watermark: a correction or a quote changes the alerts it
bears on however late it comes. What alerts is appended to a table of changes;
``current_alerts`` reads the alerts that hold now, also while the stream runs.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from ledgerguard.config import DEFAULT, ScreenConfig
from ledgerguard.functions.columns import near_threshold, normalise_country
from ledgerguard.operators.sanctions import MIN_SUBSTRING_TOKEN
from ledgerguard.sources.ledger import conform, required_ok
from ledgerguard.streaming.ledger_stream import ledger_stream
from ledgerguard.streaming.quote_stream import QUOTE_SCHEMA

BURST_DAYS = 7
BURST_TRADES = 3
LOOKBACK_DAYS = 5
MAX_DEVIATION_PCT = 20.0
#: Keys under which the latest versions of trades are kept.
TRADE_BUCKETS = 256

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
PROVIDER = "spark.sql.streaming.stateStore.providerClass"

TRADE = "vendor_id string, day int, value double"
VERSION = f"loaded long, present boolean, near boolean, sanctioned boolean, commodity string, price double, {TRADE}"
EVENT = f"alert string, name string, cell int, transaction_id string, present boolean, quoted long, price double, {TRADE}"
CHANGE = f"alert string, name string, cell int, transaction_id string, change long, holds boolean, {TRADE}"


def _names(schema: str) -> list[str]:
    return [field.split()[0] for field in schema.split(", ")]


def _clean(value):
    """A cell of a pandas row as a plain value, None where it is missing."""
    if value is None or value is pd.NA or value != value:
        return None
    return value.item() if hasattr(value, "item") else value


class TradeVersions(StatefulProcessor):
    """Latest version per trade; tells the places where a trade matters about every change."""

    def __init__(self, forget_after_ms: int | None = None):
        self.forget_after_ms = forget_after_ms

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.versions = handle.getMapState("versions", "transaction_id string", VERSION, self.forget_after_ms)

    @staticmethod
    def places(bucket: int, version: dict | None) -> dict[tuple, float | None]:
        """(alert, name, cell) of every group the version belongs to, with the price that counts there."""
        if version is None or not version["present"]:
            return {}
        found = {}
        if version["near"]:
            week = version["day"] // BURST_DAYS
            found |= {("STRUCTURING", version["vendor_id"], cell): None for cell in (week - 1, week, week + 1)}
        if version["sanctioned"]:
            found["SANCTIONED", "", bucket] = None
        if version["price"] is not None:
            found["OFF_MARKET", version["commodity"], version["day"]] = version["price"]
        return found

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        fields = _names(VERSION)
        for frame in rows:
            events = []
            newest = frame.astype({"day": "Int64"}).sort_values("loaded").drop_duplicates("transaction_id", keep="last")
            any_known = self.versions.exists()  # each look at the store takes long, so none is made where it is empty
            for trade, *values in newest[["transaction_id", *fields]].itertuples(index=False, name=None):
                new = dict(zip(fields, map(_clean, values)))
                stored = self.versions.getValue((trade,)) if any_known else None
                old = dict(zip(fields, stored)) if stored else None
                if old and old["loaded"] >= new["loaded"]:
                    continue
                self.versions.updateValue((trade,), tuple(new.values()))
                before, after = self.places(key[0], old), self.places(key[0], new)
                about = (new["vendor_id"], new["day"], new["value"])
                events += [(*place, trade, False, None, None, *about) for place in before.keys() - after.keys()]
                events += [(*place, trade, True, None, price, *about) for place, price in after.items()]
            yield pd.DataFrame(events, columns=_names(EVENT))

    def close(self) -> None:
        pass


class AlertGroups(StatefulProcessor):
    """Trades of one place and which of them alert."""

    def __init__(self, forget_after_ms: int | None = None):
        self.forget_after_ms = forget_after_ms

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.members = handle.getMapState(
            "members", "transaction_id string", f"price double, alerting boolean, {TRADE}", self.forget_after_ms)
        self.quote = handle.getValueState("quote", "quoted long, close double, price double", self.forget_after_ms)
        self.changes = handle.getValueState("changes", "count long", self.forget_after_ms)

    def alerting(self, alert: str, cell: int, members: dict[str, tuple]) -> set[str]:
        if alert == "SANCTIONED":
            return set(members)
        if alert == "OFF_MARKET":
            market = self.quote.get()[2] if self.quote.exists() else None
            return {trade for trade, (price, *_) in members.items()
                    if market and abs(round((price - market) * 100.0 / market, 4)) > MAX_DEVIATION_PCT}
        days = pd.Series([day for _, _, _, day, _ in members.values()]).value_counts()
        bursts = {day for end in range(cell * BURST_DAYS, (cell + 2) * BURST_DAYS) for span in [range(end - BURST_DAYS + 1, end + 1)]
                  if sum(days.get(day, 0) for day in span) >= BURST_TRADES for day in span}
        return {trade for trade, (_, _, _, day, _) in members.items() if day // BURST_DAYS == cell and day in bursts}

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        alert, name, cell = key[0], key[1], int(key[2])
        touched, left, requoted = {}, {}, False
        for frame in rows:
            whole = frame.astype({"quoted": "Int64", "day": "Int64"})  # a column with gaps comes as floats
            for row in whole[_names(EVENT)[3:]].itertuples(index=False, name=None):
                trade, present, quoted, price, vendor, day, value = map(_clean, row)
                if trade is None:  # a quote: its close stands in ``value``
                    if not self.quote.exists() or self.quote.get()[:2] < (quoted, value):
                        self.quote.update((quoted, value, price))
                        requoted = True
                elif present:
                    touched[trade] = (price, False, vendor, day, value)
                    left.pop(trade, None)
                else:
                    left[trade] = (price, False, vendor, day, value)
                    touched.pop(trade, None)
        was, any_known = {}, self.members.exists()
        for trade in touched.keys() | left.keys():
            stored = self.members.getValue((trade,)) if any_known else None
            was[trade] = bool(stored and stored[1])
            if trade in left and stored:
                self.members.removeKey((trade,))
        # Only a burst or a new quote bears on trades that did not change themselves.
        members = {known[0]: tuple(about) for known, about in self.members.iterator()} if alert == "STRUCTURING" or requoted else {}
        was = {trade: about[1] for trade, about in members.items()} | was
        members |= touched
        now = self.alerting(alert, cell, members)
        count = self.changes.get()[0] if self.changes.exists() else 0
        changed = []
        for trade, (price, _, *about) in (members | left).items():
            holds = trade in now and trade not in left
            if trade in touched or (trade not in left and holds != was[trade]):
                self.members.updateValue((trade,), (price, holds, *about))
            if holds != was[trade] or (holds and trade in touched):
                count += 1
                changed.append((alert, name, cell, trade, count, holds, *about))
        if changed:
            self.changes.update((count,))
        yield pd.DataFrame(changed, columns=_names(CHANGE))

    def close(self) -> None:
        pass


def country_is_sanctioned(country: str, tokens: list[str]) -> Column:
    """The sanctions score's rule as one expression: equal to a token, or holding a long one or the word itself."""
    name = normalise_country(country)
    long = F.array(*map(F.lit, sorted(token for token in tokens if len(token) >= MIN_SUBSTRING_TOKEN))).cast("array<string>")
    return name.isin(tokens) | name.contains("sanctioned") | F.exists(long, lambda token: F.contains(name, token))


def trade_events(trades: DataFrame, tokens: list[str], cfg: ScreenConfig = DEFAULT, forget_after_ms: int | None = None) -> DataFrame:
    """Changes that streaming ledger records make to the places where their trades matter."""
    records = conform(trades)
    versions = records.select(
        F.expr(f"CAST(pmod(xxhash64(transaction_id), {TRADE_BUCKETS}) AS INT)").alias("bucket"), "transaction_id",
        F.unix_micros(F.col("loaded_at").cast("timestamp")).alias("loaded"), required_ok(records).alias("present"),
        F.coalesce(near_threshold(cfg=cfg), F.lit(False)).alias("near"),
        F.coalesce(country_is_sanctioned("vendor_country", tokens), F.lit(False)).alias("sanctioned"),
        "commodity", F.col("unit_price_usd").alias("price"), "vendor_id", F.unix_date("date").alias("day"),
        F.col("total_value_usd").alias("value"))
    return versions.groupBy("bucket").transformWithStateInPandas(
        TradeVersions(forget_after_ms), EVENT, "Append", "ProcessingTime" if forget_after_ms else "None")


def quote_events(quotes: DataFrame, commodities: DataFrame) -> DataFrame:
    """Each usable quote as an event of every day that may still look back to it."""
    day = F.unix_date(F.to_date("ts"))
    return quotes.where("close IS NOT NULL").join(F.broadcast(commodities.select("ticker", "commodity", "unit_factor")), "ticker").select(
        F.lit("OFF_MARKET").alias("alert"), F.col("commodity").alias("name"),
        F.explode(F.sequence(day, day + LOOKBACK_DAYS - 1)).alias("cell"), F.lit(None).cast("string").alias("transaction_id"),
        F.lit(True).alias("present"), F.unix_micros(F.col("ts").cast("timestamp")).alias("quoted"),
        F.round(F.col("close") * F.col("unit_factor"), 4).alias("price"), F.lit(None).cast("string").alias("vendor_id"),
        F.lit(None).cast("int").alias("day"), F.col("close").alias("value"))


def alert_changes(events: DataFrame, forget_after_ms: int | None = None) -> DataFrame:
    """Alerts raised and withdrawn, numbered within their place."""
    return events.groupBy("alert", "name", "cell").transformWithStateInPandas(
        AlertGroups(forget_after_ms), CHANGE, "Append", "ProcessingTime" if forget_after_ms else "None")


def run_live_monitoring(spark: SparkSession, trades_dir: str, quotes_dir: str, root: str, commodities: DataFrame, tokens: DataFrame,
                        cfg: ScreenConfig = DEFAULT, max_files_per_trigger: int = 1, forget_after_ms: int | None = None) -> str:
    """Drain both streams into the alert table under ``root`` and return its folder; call again to go on from there.

    ``forget_after_ms`` drops what has not changed for so long from the state;
    later records of such trades count as new. By default nothing is forgotten.
    """
    names = [row.token for row in tokens.collect()]  # country names: a few hundred, sent with the plan
    trades = ledger_stream(spark, trades_dir, max_files_per_trigger)
    quotes = spark.readStream.schema(QUOTE_SCHEMA).option("maxFilesPerTrigger", max_files_per_trigger).parquet(quotes_dir)
    events = trade_events(trades, names, cfg, forget_after_ms).unionByName(quote_events(quotes, commodities))
    path, before = os.path.join(root, "alert_changes"), spark.conf.get(PROVIDER)
    spark.conf.set(PROVIDER, ROCKSDB)  # the store that keyed state needs; a started stream keeps its own copy of the setting
    try:
        query = alert_changes(events, forget_after_ms).writeStream.format("parquet").outputMode("append").option(
            "checkpointLocation", os.path.join(root, "_stream")).trigger(availableNow=True).start(path)
    finally:
        spark.conf.set(PROVIDER, before)
    query.awaitTermination()
    return path


def current_alerts(spark: SparkSession, path: str) -> DataFrame:
    """The alerts that hold now, one row per trade and alert."""
    place = ["transaction_id", "alert", "name", "cell"]
    latest = spark.read.schema(CHANGE).parquet(path).groupBy(*place).agg(
        F.max_by(F.struct("holds", "vendor_id", "day", "value"), "change").alias("last"))
    return latest.where("last.holds").select(
        "transaction_id", "alert", "last.vendor_id", F.date_from_unix_date("last.day").alias("date"), F.col("last.value").alias("total_value_usd"))
