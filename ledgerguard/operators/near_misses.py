"""Country names that slip past the sanctions screen by a misspelling, or because a short sanctioned name hides in them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerguard.functions.columns import normalise_country
from ledgerguard.functions.joins import broadcast_if_small
from ledgerguard.operators.sanctions import country_sanctions_scores

#: Most single-character edits between a name and the token it misspells.
MAX_EDITS = 2


def country_names(ledger: DataFrame, legs: DataFrame) -> DataFrame:
    """(name, txns, legs): normalised country names of trades and shipping legs, and how many of each carry them."""
    traded = ledger.groupBy("vendor_country").agg(F.count("*").alias("txns")).select(
        normalise_country("vendor_country").alias("name"), "txns", F.lit(0).alias("legs"))
    ends = F.array_distinct(F.array(normalise_country("from_country"), normalise_country("to_country")))
    shipped = legs.distinct().select(F.explode(ends).alias("name")).groupBy("name").agg(F.count("*").alias("legs")).select(
        "name", F.lit(0).alias("txns"), "legs")
    return traded.unionByName(shipped).where("name IS NOT NULL").groupBy("name").agg(
        F.sum("txns").alias("txns"), F.sum("legs").alias("legs"))


def word_matches(names: DataFrame, tokens: DataFrame) -> DataFrame:
    """(name, token) where the name holds all words of the token one after the other."""
    def words(column: str):
        return F.filter(F.split(column, "_"), lambda word: word != "")

    sought = tokens.select("token", words("token").alias("words")).where(F.size("words") > 0)
    longest = sought.agg(F.max(F.size("words"))).first()[0] or 1
    in_name = names.select("name", words("name").alias("words")).where(F.size("words") > 0)
    runs = in_name.select("name", "words", F.explode(F.sequence(F.lit(1), F.least(F.size("words"), F.lit(longest)))).alias("n")).select(
        "name", F.explode(F.transform(F.sequence(F.lit(1), F.size("words") - F.col("n") + 1),
                                      lambda start: F.slice("words", start, F.col("n")))).alias("words"))
    return runs.join(sought, "words").select("name", "token").distinct()


def spelling_matches(names: DataFrame, tokens: DataFrame, most: int = MAX_EDITS) -> DataFrame:
    """(name, token, edits) where at most ``most`` insertions, deletions or replacements make the two equal.

    A token is cut into ``most`` + 1 pieces. So many edits leave one piece
    untouched, moved by at most ``most`` places, so the pairs to compare are
    those whose token length, piece number and piece text agree; no other pair
    can be near enough, and names are never paired with all tokens.
    """
    pieces = most + 1

    def piece(text: str, length, number, shift=F.lit(0)):
        start, end = F.floor(length * number / pieces), F.floor(length * (number + 1) / pieces)
        return F.substring(F.col(text), (start + shift + 1).cast("int"), (end - start).cast("int"))

    numbers = F.array(*map(F.lit, range(pieces)))
    cut = tokens.select("token", F.length("token").alias("length"), F.explode(numbers).alias("number")).select(
        "token", "length", "number", piece("token", F.col("length"), F.col("number")).alias("piece"))
    around = F.array(*map(F.lit, range(-most, most + 1)))
    start = F.floor(F.col("length") * F.col("number") / pieces) + F.col("shift")
    seen = (
        names.select("name", F.explode(F.transform(around, lambda more: F.length("name") + more)).alias("length")).where("length >= 0")
        .select("*", F.explode(numbers).alias("number")).select("*", F.explode(around).alias("shift")).where(start >= 0)
        .select("name", "length", "number", piece("name", F.col("length"), F.col("number"), F.col("shift")).alias("piece")).distinct()
    )
    edits = F.levenshtein("name", "token", most)
    return seen.join(cut, ["length", "number", "piece"]).select("name", "token").distinct().withColumn("edits", edits).where("edits >= 0")


def sanctions_near_misses(ledger: DataFrame, legs: DataFrame, tokens: DataFrame, countries: DataFrame) -> DataFrame:
    """Names that the sanctions screen passes but that hold a token's words or nearly spell one, with their use.

    Names the screen already stops, and those of the screened countries, are
    left out. A pair that matches by its words is listed as WORD only.
    """
    used = country_names(ledger, legs)
    stopped = country_sanctions_scores(used.select(F.col("name").alias("vendor_country")), tokens).where(
        "ofac_risk_score = 100").select(F.col("vendor_country").alias("name"))
    known = countries.select(normalise_country("country").alias("name"))
    names = used.join(broadcast_if_small(stopped.unionAll(known).distinct()), "name", "left_anti")
    by_word = word_matches(names, tokens).select("name", "token", F.lit("WORD").alias("match"), F.lit(None).cast("int").alias("edits"))
    by_spelling = spelling_matches(names, tokens).join(by_word, ["name", "token"], "left_anti").select(
        "name", "token", F.lit("SPELLING").alias("match"), "edits")
    return by_word.unionAll(by_spelling).join(names, "name").select("name", "token", "match", "edits", "txns", "legs")
