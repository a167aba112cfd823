"""Shared fixtures: a local Spark session and data folders."""

from __future__ import annotations

import os
import tempfile

import pytest

from ledgerguard.session import local_session

def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def folder(name: str) -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark():
    session = local_session(cores=4, extra={
        "spark.sql.warehouse.dir": tempfile.mkdtemp(prefix="ledgerguard-wh-", dir="/tmp"),
        "spark.checkpoint.dir": tempfile.mkdtemp(prefix="ledgerguard-ckpt-", dir="/tmp"),
    })
    session.conf.set("spark.sql.shuffle.partitions", "8")
    yield session


@pytest.fixture(scope="session")
def sf001() -> str:
    return folder("sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return folder("sf0.001")


@pytest.fixture(scope="session")
def odd() -> str:
    path = folder("odd")
    if not os.path.isdir(path):
        path = os.path.join(os.path.dirname(data_root().rstrip("/")), "odd")
    return path
