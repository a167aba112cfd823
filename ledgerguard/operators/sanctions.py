"""Sanctioned-country tokens from a landed sanctions list, and the per-trade sanctions score.

The list arrives as raw comma-separated lines. Tokens are extracted with
built-in string functions (no per-row Python), unioned with the seed list and
de-duplicated.

Matching a country against tokens is a substring test ("contains any token
longer than four characters"). Instead of pairing every country with every
token, each distinct normalised country is expanded into its substrings of
the lengths a token can have (a token is at most the extraction window long),
and those are equi-joined to the tokens. The work grows with the number of
distinct country strings, not with the ledger, and no pair set is built.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerguard.config import DEFAULT, SDN_COUNTRY_MARKERS, SDN_REMARKS_FIELD, ScreenConfig
from ledgerguard.functions.columns import normalise_country, strip_ws
from ledgerguard.functions.joins import join_dimension

MIN_SUBSTRING_TOKEN = 5  # tokens longer than four characters also match as substrings


def _normalise_text(name: str) -> str:
    return name.strip().lower().replace(" ", "_").replace("-", "_")


def seed_tokens(spark: SparkSession, cfg: ScreenConfig = DEFAULT) -> DataFrame:
    seeds = sorted({_normalise_text(s) for s in cfg.seed_jurisdictions})
    return spark.createDataFrame([(s,) for s in seeds], "token string")


def extract_list_tokens(lines: DataFrame, cfg: ScreenConfig = DEFAULT) -> DataFrame:
    """Country tokens named in the remarks field of each sanctions-list line.

    Lines are split at every comma (quotes are not honoured, as in the list's
    plain layout); lines with fewer than 12 fields are skipped. For each
    marker present, the 40 characters after its first occurrence are cut at
    the first ';', stripped of white space and trailing dots, and normalised.
    """
    parts = F.split(F.col("value"), ",", -1)
    remarks = F.lower(F.get(parts, SDN_REMARKS_FIELD))
    with_remarks = lines.where(F.size(parts) > SDN_REMARKS_FIELD).select(remarks.alias("remarks"))
    markers = F.array(*[F.lit(m) for m in SDN_COUNTRY_MARKERS])
    exploded = with_remarks.select("remarks", F.explode(markers).alias("marker"))
    pos = F.instr(F.col("remarks"), F.col("marker"))
    start = pos + F.length(F.col("marker"))
    raw = F.substring(F.col("remarks"), start, F.lit(cfg.sdn_window))
    cut = strip_ws(F.substring_index(strip_ws(raw), ";", 1))
    token = F.regexp_replace(cut, r"\.+$", "")
    return (
        exploded.where(pos > 0)
        .select(token.alias("t"))
        .where(F.length("t") > 0)
        .select(normalise_country("t").alias("token"))
    )


def sanctions_list_build(lines: DataFrame, cfg: ScreenConfig = DEFAULT) -> DataFrame:
    """Distinct sanctioned-country tokens: the list's tokens plus the seeds."""
    return extract_list_tokens(lines, cfg).unionByName(seed_tokens(lines.sparkSession, cfg)).distinct()


def country_sanctions_scores(countries: DataFrame, tokens: DataFrame, cfg: ScreenConfig = DEFAULT) -> DataFrame:
    """ofac_risk_score per distinct ``vendor_country`` string of ``countries``.

    The distinct strings are persisted, so ``countries`` is read once.
    """
    distinct = countries.select("vendor_country").where(F.col("vendor_country").isNotNull()).distinct()
    normed = distinct.select("vendor_country", normalise_country("vendor_country").alias("norm")).persist(
        StorageLevel.MEMORY_AND_DISK)
    longest = tokens.agg(F.max(F.length("token"))).first()[0] or MIN_SUBSTRING_TOKEN
    substrings = F.expr(
        f"""flatten(transform(
              sequence({MIN_SUBSTRING_TOKEN}, greatest({MIN_SUBSTRING_TOKEN}, least(length(norm), {longest}))),
              n -> transform(sequence(1, greatest(1, length(norm) - n + 1)), i -> substring(norm, i, n))))"""
    )
    long_tokens = tokens.where(F.length("token") >= MIN_SUBSTRING_TOKEN).select(F.col("token").alias("piece"))
    pieces = (
        normed.where(F.length("norm") >= MIN_SUBSTRING_TOKEN)
        .select("norm", F.explode(substrings).alias("piece"))
        .distinct()
    )
    by_substring = pieces.join(long_tokens, on="piece", how="left_semi").select("norm")
    by_equality = normed.select("norm").join(tokens.select(F.col("token").alias("norm")), on="norm", how="left_semi")
    hits = by_substring.unionByName(by_equality).distinct().withColumn("_hit", F.lit(True))
    return (
        normed.join(hits, on="norm", how="left")
        .select(
            "vendor_country",
            F.when(F.col("_hit") | F.col("norm").contains("sanctioned"), F.lit(100.0))
            .otherwise(F.lit(0.0))
            .alias("ofac_risk_score"),
        )
    )


def score_sanctions(ledger: DataFrame, tokens: DataFrame, cfg: ScreenConfig = DEFAULT) -> DataFrame:
    """Per trade: 100 when its vendor country matches a sanctioned token, else 0."""
    scores = country_sanctions_scores(ledger, tokens, cfg)
    return join_dimension(ledger.select("transaction_id", "vendor_country"), scores, on="vendor_country").select(
        "transaction_id", "ofac_risk_score"
    )


def sanctions_flag_disagreements(ledger: DataFrame, tokens: DataFrame, cfg: ScreenConfig = DEFAULT) -> DataFrame:
    """Vendor countries where the short list's flag and the token score disagree."""
    short = [_normalise_text(n) for n in cfg.short_sanctions_list]
    per_country = ledger.groupBy("vendor_country").agg(F.count(F.lit(1)).alias("txn_count"))
    scores = country_sanctions_scores(per_country, tokens, cfg)
    flagged = per_country.join(scores, on="vendor_country").withColumn(
        "is_sanctioned", normalise_country("vendor_country").isin(short).cast("int")
    )
    disagree = ((F.col("is_sanctioned") == 1) & (F.col("ofac_risk_score") == 0)) | (
        (F.col("is_sanctioned") == 0) & (F.col("ofac_risk_score") == 100)
    )
    return flagged.where(disagree).select("vendor_country", "is_sanctioned", "ofac_risk_score", "txn_count")
