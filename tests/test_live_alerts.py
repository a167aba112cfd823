"""Live alerts: small made-up streams in any order, with corrections, late quotes and restarts."""

import datetime as dt

import pandas as pd
import pytest
from pyspark.sql import functions as F

from ledgerguard.plans import  risk
from ledgerguard.streaming import live_alerts

START = dt.date(2024, 3, 4)
LOADED = dt.datetime(2024, 5, 1)


def record(number, day, value=8000.0, vendor="V", price=100.0, country="Canada", version=0, commodity="Gold"):
    return (f"T{number}", None if day is None else START + dt.timedelta(days=day - 1), vendor, country, commodity, 1.0, price, price, value,
            "Wire", 0, None, LOADED + dt.timedelta(days=version))


def quote(day, close, hour=0):
    return ("GC", dt.datetime.combine(START, dt.time(hour)) + dt.timedelta(days=day - 1), close)


class Store(dict):
    """Keyed state in memory that counts how often single trades are looked up."""

    looked_up = 0

    def exists(self):
        return bool(self)

    def getValue(self, key):
        self.looked_up += 1
        return self.get(key)

    updateValue = dict.__setitem__


def test_first_trades_are_not_looked_up(spark):
    versions = live_alerts.TradeVersions()
    versions.versions = store = Store()
    columns = ["transaction_id", *live_alerts._names(live_alerts.VERSION)]
    frames = [pd.DataFrame([(f"T{i}", loaded, True, False, False, "Gold", 100.0, "V", 1, 5.0) for i in range(9)], columns=columns) for loaded in (1, 2)]
    events = pd.concat(versions.handleInputRows((0,), iter(frames), None))
    assert len(events) == 18 and store.looked_up == 9 and {version[0] for version in store.values()} == {2}


@pytest.mark.parametrize("last", [7, 8])
def test_seven_days_count(spark, last):
    groups = live_alerts.AlertGroups()
    members = {f"T{day}": (None, False, "V", day, 8000.0) for day in (1, 5, last)}
    found = groups.alerting("STRUCTURING", 0, members) | groups.alerting("STRUCTURING", 1, members)
    assert found == (set(members) if last == 7 else set())
