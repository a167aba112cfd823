"""Loading and shared derivations for the end-to-end queries of one data folder."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from ledgerguard.config import DEFAULT, ScreenConfig
from ledgerguard.operators.sanctions import sanctions_list_build
from ledgerguard.operators.trade_flows import chapters, trade_flow_totals
from ledgerguard.plans.scoring import score_ledger
from ledgerguard.session import configure
from ledgerguard.sources import tables
from ledgerguard.sources.sinks import materialize


def prepare(spark: SparkSession) -> SparkSession:
    return configure(spark)


def ledger(spark: SparkSession, data_dir: str, persist: bool = False, keep_loaded_at: bool = False) -> DataFrame:
    """The current ledger L; persisted when several passes will read it."""
    df = tables.ledger(prepare(spark), data_dir, keep_loaded_at)
    return df.persist(StorageLevel.MEMORY_AND_DISK) if persist else df


def tokens(spark: SparkSession, data_dir: str, cfg: ScreenConfig = DEFAULT) -> DataFrame:
    return sanctions_list_build(tables.sdn_lines(spark, data_dir), cfg)


def totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return trade_flow_totals(tables.trade_responses(spark, data_dir))


def chapter_codes(spark: SparkSession, data_dir: str) -> list[str]:
    return [c for c, _ in chapters(tables.commodity_codes(spark, data_dir))]


def scored(spark: SparkSession, data_dir: str, cfg: ScreenConfig = DEFAULT, base: DataFrame | None = None,
           exact_medians: bool = True, materialized: bool = True, distance_model=None) -> DataFrame:
    """The scored ledger S over L (or over ``base`` when given).

    With ``materialized`` (for callers that read S several times) S is
    written once to the shared checkpoint folder and read from there.
    """
    L = base if base is not None else ledger(spark, data_dir, persist=True)
    S = score_ledger(
        L,
        tokens(spark, data_dir, cfg),
        tables.indicator_responses(spark, data_dir),
        totals(spark, data_dir),
        tables.country_codes(spark, data_dir),
        chapter_codes(spark, data_dir),
        cfg,
        exact_medians=exact_medians,
        distance_model=distance_model,
    )
    return materialize(S) if materialized else S
