"""The scored ledger: six risk scores, composite and tier on every current trade.

Plan shape (one scan of the current ledger feeds everything):

* one aggregate per vendor (structuring and leading-digit inputs together);
* one small table per distinct country string (sanctions and country scores);
* two global aggregates for the distance model (counts/medians, then moments);
* the ledger joined to the vendor and country tables (each broadcast after a
  size check, else shuffle-joined with adaptive skew handling), then a single
  projection adds the price, distance, composite and tier columns.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerguard.config import DEFAULT, MAHALANOBIS_THRESHOLD_3, SCORE_COLUMNS, ScreenConfig
from ledgerguard.functions.columns import risk_tier
from ledgerguard.functions.joins import join_dimension
from ledgerguard.operators import mahalanobis
from ledgerguard.operators.sanctions import country_sanctions_scores
from ledgerguard.operators.scoring import (
    composite_expr,
    country_geopolitical_scores,
    country_totals,
    price_delta_score,
    vendor_scores,
)
from ledgerguard.sources.ledger import LEDGER_COLUMNS

SCORED_COLUMNS = LEDGER_COLUMNS + list(SCORE_COLUMNS) + ["composite_risk_score", "risk_tier"]


def score_ledger(ledger: DataFrame, tokens: DataFrame, indicator_responses: DataFrame, trade_totals: DataFrame,
                 countries: DataFrame, chapter_codes: list[str], cfg: ScreenConfig = DEFAULT,
                 exact_medians: bool = True, distance_model=None) -> DataFrame:
    """The columns of ``ledger``, six scores, composite and tier.

    ``ledger`` should be persisted by the caller: it is read several times.
    """
    vendors = vendor_scores(ledger, cfg)
    by_country = country_totals(ledger).persist(StorageLevel.MEMORY_AND_DISK)
    sanctions = country_sanctions_scores(by_country, tokens, cfg)
    geo = country_geopolitical_scores(ledger, indicator_responses, trade_totals, countries, chapter_codes, cfg,
                                      totals_by_country=by_country)
    per_country = sanctions.join(geo, on="vendor_country", how="left").persist(StorageLevel.MEMORY_AND_DISK)
    exprs = mahalanobis.base_features()
    model = distance_model or mahalanobis.fit(ledger, exprs, exact=exact_medians)
    threshold = cfg.mahalanobis_threshold or MAHALANOBIS_THRESHOLD_3
    mahal_score = mahalanobis.score_columns(model, exprs, threshold)[1]
    joined = join_dimension(ledger, vendors, on="vendor_id")
    joined = join_dimension(joined, per_country, on="vendor_country")
    scored = joined.select(
        *ledger.columns,
        "ofac_risk_score",
        price_delta_score(cfg).alias("price_delta_risk_score"),
        "smurfing_risk_score",
        "benfords_law_risk_score",
        "geopolitical_risk_score",
        mahal_score,
    )
    composite = composite_expr(scored.columns, cfg)
    return scored.select(
        "*", composite.alias("composite_risk_score"), risk_tier(composite, cfg).alias("risk_tier")
    )
