"""Personal data in texts: patterns propose spans, checksums confirm them, context scores them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Possessive quantifiers and the look-behinds keep every pattern linear in the
# text: a run of characters is tried from its start, or from the end of the
# match before it (\G), never from each of its characters.
EMAIL = (r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@"
         r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
IP = r"(?:(?<![0-9])|\G)[0-9]++(?:\.[0-9]++){3}"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
IBAN = r"\b[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?\b"
NATIONAL_ID = r"\b[0-9]{3}-[0-9]{2}-[0-9]{4}\b"

OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
ALPHABET = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ"
CONTEXT_CHARS = 40
MIN_SCORE = 0.5

SPAN = "array<struct<kind:string,start:int,end:int,value:string,score:double>>"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _mod97(value: Column) -> Column:
    """Remainder of an account number's check: first four characters moved last, letters as 10 to 35."""
    bare = F.replace(value, F.lit(" "), F.lit(""))
    turned = F.concat(F.substr(bare, F.lit(5)), F.substring(bare, 1, 4))

    def step(rest, char):
        n = F.instr(F.lit(ALPHABET), char) - 1
        return (rest * F.when(n > 9, 100).otherwise(10) + n) % 97

    return F.aggregate(F.split(turned, ""), F.lit(0), step)


def _valid_card(value: Column) -> Column:
    digits = F.translate(value, " -", "")
    return F.length(digits).between(16, 19) & F.call_function("luhn_check", digits)


#: Kind, a cheap test that the text can hold it, pattern, validator, score, words nearby that raise the score.
#: Those of the first four kinds are always reported; the others need MIN_SCORE.
KINDS = [
    ("email", r"@", EMAIL, lambda v: F.lit(True), 0.9, "mail|contact|write"),
    ("ip", r"[0-9]\.[0-9]", IP, lambda v: v.rlike(rf"^{OCTET}(?:\.{OCTET}){{3}}$"), 0.6, "address|host|server|ip"),
    ("card", r"[0-9][\x20-]?[0-9]", CARD, _valid_card, 0.8, "card|visa|payment|credit"),
    ("phone", r"\+[0-9]", PHONE, lambda v: F.length(_digits(v)).between(8, 15), 0.7, "phone|call|tel|mobile|fax"),
    ("iban", r"[A-Z]{2}[0-9]{2}", IBAN, lambda v: _mod97(v) == 1, 0.8, "iban|account|bank"),
    ("national_id", r"[0-9]-[0-9]{2}-[0-9]", NATIONAL_ID, lambda v: ~v.rlike("^(?:000|666|9)|-00-|-0000$"), 0.3,
     "ssn|social security|national id|tax id"),
]
BASE_KINDS = ("email", "ip", "card", "phone")


def _spans(text: Column, kind: str, hint: str, pattern: str, valid, score: float, context: str) -> Column:
    """Confirmed matches of one kind with their places in code points.

    Spark returns matches without places; the pieces between the matches give
    them: piece, match, piece, match and so on make up the whole text.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pieces = F.transform(F.split(text, pattern, -1), F.length)
    parts = F.arrays_zip(found.alias("value"), pieces.alias("gap"))

    def add(acc, part):
        start = acc["at"] + part["gap"]
        end = start + F.coalesce(F.length(part["value"]), F.lit(0))
        return F.struct(end.alias("at"), F.when(part["value"].isNull(), acc["found"]).otherwise(
            F.concat(acc["found"], F.array(F.struct(start.alias("start"), end.alias("end"), part["value"].alias("value"))))
        ).alias("found"))

    empty = F.array().cast("array<struct<start:int,end:int,value:string>>")
    placed = F.aggregate(parts, F.struct(F.lit(0).alias("at"), empty.alias("found")), add, lambda acc: acc["found"])

    def scored(span):
        first = F.greatest(span["start"] - CONTEXT_CHARS, F.lit(0))
        nearby = F.lower(F.substr(text, first + 1, span["start"] - first))
        points = F.lit(score) + F.when(nearby.rlike(rf"\b(?:{context})"), 0.3).otherwise(0.0)
        return F.struct(F.lit(kind).alias("kind"), span["start"].alias("start"), span["end"].alias("end"),
                        span["value"].alias("value"), F.least(points, F.lit(1.0)).alias("score"))

    confirmed = F.transform(F.filter(placed, lambda s: valid(s["value"])), scored)
    if kind not in BASE_KINDS:
        confirmed = F.filter(confirmed, lambda s: s["score"] >= MIN_SCORE)
    return F.when(text.rlike(hint), confirmed).otherwise(F.array()).cast(SPAN)


def find_personal_data(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Spans of personal data in every whole text.

    Returns ``key`` and spans: an array of (kind, start, end, value, score) by
    kind and then place, in code points, end exclusive. E-mail addresses, IP
    addresses, payment cards (Luhn) and telephone numbers are always reported;
    bank accounts (mod 97) and national ids also need a score that nearby words
    can raise. Null and empty texts have no spans; repeated rows and null keys
    stay as they are; other columns are ignored.
    """
    whole = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("body"))
    by_kind = whole.select("key", *[_spans(F.col("body"), *kind).alias(kind[0]) for kind in KINDS])
    return by_kind.select(F.col("key").alias(key), F.concat(*[F.col(kind[0]) for kind in KINDS]).alias("spans"))


def span_list(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data_digest(found: DataFrame, key: str = "doc_id") -> DataFrame:
    """Per document: spans counted by kind, a hash of the four base kinds' spans, and all spans as text."""
    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    counts = [count(kind) for kind in BASE_KINDS]
    base = F.filter("spans", lambda s: s["kind"].isin(*BASE_KINDS))
    return found.select(key, *counts, F.sha2(span_list(base), 256).alias("base_sha256"), span_list(F.col("spans")).alias("spans"))
