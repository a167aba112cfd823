"""Frozen parameters of the screen: thresholds, weights and lookup lists.

Every rule in the package takes its constants from here so that a caller can
pass a different :class:`ScreenConfig` without touching operator code.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

# Reporting threshold for cash transactions (USD); "near" means the band
# [0.75 * threshold, threshold) just under it.
CTR_THRESHOLD_USD = 10_000.0
NEAR_LOWER_FRACTION = 0.75

# Country names flagged by the short sanctions list of the alert reports and
# the vendor table (as typed, case-sensitive for the alert reports).
SHORT_SANCTIONS_LIST = (
    "Sanctioned_Proxy_Alpha",
    "Sanctioned_Proxy_Beta",
    "Iran",
    "North Korea",
    "Russia",
    "Syria",
    "Cuba",
)

# Seed jurisdictions that are always sanctioned tokens, before normalisation.
SEED_SANCTIONED_JURISDICTIONS = (
    "cuba",
    "iran",
    "north korea",
    "dprk",
    "syria",
    "russia",
    "myanmar",
    "burma",
    "belarus",
    "venezuela",
    "zimbabwe",
    "somalia",
    "south sudan",
    "sudan",
    "libya",
    "mali",
    "nicaragua",
    "yemen",
    "eritrea",
    "sanctioned_proxy_alpha",
    "sanctioned_proxy_beta",
)

# Markers in a sanctions-list remarks field that introduce a country name.
SDN_COUNTRY_MARKERS = ("nationality:", "country:", "citizen of ")
SDN_REMARKS_FIELD = 11
SDN_TOKEN_WINDOW = 40

# Composite weights, applied in this order.
COMPOSITE_WEIGHTS = (
    ("ofac_risk_score", 0.30),
    ("price_delta_risk_score", 0.20),
    ("smurfing_risk_score", 0.15),
    ("benfords_law_risk_score", 0.10),
    ("geopolitical_risk_score", 0.15),
    ("mahalanobis_risk_score", 0.10),
)

SCORE_COLUMNS = tuple(name for name, _ in COMPOSITE_WEIGHTS)

# Tier cut-offs on the composite (inclusive lower bounds).
TIER_CUTS = (("CRITICAL", 75.0), ("HIGH", 50.0), ("MEDIUM", 25.0))

# Indicator feed codes and their risk scales: (code, short name, lo, hi, log scale, higher is worse).
INDICATOR_SCALES = (
    ("LP.LPI.OVRL.XQ", "lpi", 1.0, 5.0, False, False),
    ("NY.GDP.PCAP.CD", "gdp", 1.0, 80_000.0, True, False),
    ("GE.EST", "gov", -2.5, 2.5, False, False),
    ("CC.EST", "corr", -2.5, 2.5, False, False),
    ("FP.CPI.TOTL.ZG", "infl", 0.0, 50.0, False, True),
)

LPI_CODE = "LP.LPI.OVRL.XQ"
GDP_CODE = "NY.GDP.PCAP.CD"

# Chi-squared 0.975 quantiles used as outlier cut-offs for the distance scores.
MAHALANOBIS_THRESHOLD_3 = math.sqrt(9.348)
MAHALANOBIS_THRESHOLD_6 = 3.801233

MAHALANOBIS_FEATURES = ("volume_mt", "unit_price_usd", "total_value_usd")


@dataclass(frozen=True)
class ScreenConfig:
    """Parameters of one screening run; defaults reproduce the standard screen."""

    ctr_threshold: float = CTR_THRESHOLD_USD
    near_lower_fraction: float = NEAR_LOWER_FRACTION
    short_sanctions_list: tuple = SHORT_SANCTIONS_LIST
    seed_jurisdictions: tuple = SEED_SANCTIONED_JURISDICTIONS
    composite_weights: tuple = COMPOSITE_WEIGHTS
    tier_cuts: tuple = TIER_CUTS
    price_cap: float = 100.0
    benford_min_digits: int = 5
    benford_mad_scale: float = 0.15
    mahalanobis_threshold: float = MAHALANOBIS_THRESHOLD_3
    geo_reporter: int = 842
    geo_period: int = 2023
    geo_flow: str = "M"
    geo_gdp_log_top: float = 80_000.0
    sdn_window: int = SDN_TOKEN_WINDOW

    @property
    def near_lower(self) -> float:
        return self.ctr_threshold * self.near_lower_fraction


DEFAULT = ScreenConfig()
