"""The trade ledger: fixed schema, landed-file readers and the current-record cut.

Landed ledger files carry every delivery of a trade: exact repeats, and
corrected versions under the same ``transaction_id`` with a later
``loaded_at``. The *current ledger* keeps the latest delivery of each trade and
then drops trades whose current record lacks a required field.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerguard.functions.columns import nan_to_null

LEDGER_FIELDS = (
    ("transaction_id", T.StringType()),
    ("date", T.DateType()),
    ("vendor_id", T.StringType()),
    ("vendor_country", T.StringType()),
    ("commodity", T.StringType()),
    ("volume_mt", T.DoubleType()),
    ("market_spot_price", T.DoubleType()),
    ("unit_price_usd", T.DoubleType()),
    ("total_value_usd", T.DoubleType()),
    ("payment_method", T.StringType()),
    ("is_fraud", T.IntegerType()),
    ("fraud_type", T.StringType()),
)
LOADED_AT = ("loaded_at", T.TimestampNTZType())

LEDGER_COLUMNS = [name for name, _ in LEDGER_FIELDS]
LANDED_COLUMNS = LEDGER_COLUMNS + [LOADED_AT[0]]
LEDGER_SCHEMA = T.StructType([T.StructField(n, t) for n, t in LEDGER_FIELDS])
LANDED_SCHEMA = T.StructType([T.StructField(n, t) for n, t in (*LEDGER_FIELDS, LOADED_AT)])

REQUIRED_FIELDS = ("date", "vendor_id", "vendor_country", "commodity", "volume_mt")
#: Ids, of eight bytes each, that every machine may hold at once.
REDELIVERED_MAX = 4_000_000
DOUBLE_COLUMNS = [n for n, t in LEDGER_FIELDS if isinstance(t, T.DoubleType)]

# Headers of the delivered CSV ledger, in the order of LANDED_COLUMNS.
CSV_HEADERS = (
    "Transaction_ID", "Date", "Vendor_ID", "Vendor_Country", "Commodity", "Volume_MT",
    "Market_Spot_Price", "Unit_Price_USD", "Total_Value_USD", "Payment_Method",
    "Is_Fraud_Ground_Truth", "Fraud_Type", "Loaded_At",
)


def clean_doubles(df: DataFrame) -> DataFrame:
    """Turn NaN into NULL in the ledger's double columns."""
    return df.select(*[nan_to_null(c).alias(c) if c in DOUBLE_COLUMNS else F.col(c) for c in df.columns])


def conform(df: DataFrame) -> DataFrame:
    """Project any frame holding the landed columns onto the fixed landed schema."""
    cols = []
    for field in LANDED_SCHEMA.fields:
        if field.name in df.columns:
            cols.append(F.col(field.name).try_cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return clean_doubles(df.select(*cols))


def read_landed_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Landed ledger records from Parquet, read with the fixed schema (no inference)."""
    return conform(spark.read.schema(LANDED_SCHEMA).parquet(path))


def read_landed_csv(spark: SparkSession, path: str) -> DataFrame:
    """Landed ledger records from headed CSV files, columns matched by header name.

    Every field is read as text and cast with ``try_cast``, so a value that does
    not parse becomes NULL instead of failing the file.
    """
    raw = (
        spark.read.option("header", True).option("multiLine", True).option("escape", '"').option("enforceSchema", False)
        .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    by_header = {h.lower(): h for h in raw.columns}
    cols = []
    for header, field in zip(CSV_HEADERS, LANDED_SCHEMA.fields):
        src = by_header.get(header.lower()) or by_header.get(field.name)
        if src is None:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
        elif isinstance(field.dataType, T.DoubleType):
            cols.append(F.col(src).try_cast("double").alias(field.name))
        else:
            cols.append(F.col(src).try_cast(field.dataType).alias(field.name))
    return clean_doubles(raw.select(*cols))


def ledger_scan(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Every landed row (repeats and versions kept) in the fixed schema."""
    if fmt == "csv":
        return read_landed_csv(spark, path)
    return read_landed_parquet(spark, path)


def latest_records(landed: DataFrame) -> DataFrame:
    """One row per transaction_id: its delivery with the greatest loaded_at.

    Rows equal in (transaction_id, loaded_at) are copies, so the pick is
    deterministic. The window is partitioned by the near-unique trade id, so
    partitions stay even; unlike a struct-valued aggregate it lets Catalyst
    prune the scan to the columns a query actually reads.
    """
    newest_first = Window.partitionBy("transaction_id").orderBy(F.col("loaded_at").desc())
    return landed.withColumn("_version", F.row_number().over(newest_first)).where(F.col("_version") == 1).drop(
        "_version"
    )


def latest_records_in_place(landed: DataFrame, most: int = REDELIVERED_MAX) -> DataFrame:
    """The rows of ``latest_records``, of which only trades delivered more than once are shuffled.

    Hashes of the ids tell which these are, so a clash just shuffles a trade
    more. With over ``most`` of them, all rows are shuffled as usual. It reads the
    deliveries three times and pays off where their full width is needed.
    """
    ident = F.xxhash64("transaction_id")
    again = landed.groupBy(ident.alias("_id")).agg(F.count("*").alias("n")).where("n > 1").select("_id").persist(StorageLevel.MEMORY_AND_DISK)
    if again.count() > most:
        again.unpersist()
        return latest_records(landed)
    keyed = landed.withColumn("_id", ident)
    once, several = (keyed.join(F.broadcast(again), "_id", how).drop("_id") for how in ("left_anti", "left_semi"))
    return once.unionByName(latest_records(several))


def required_ok(df: DataFrame) -> "F.Column":
    cond = None
    for c in REQUIRED_FIELDS:
        term = F.col(c).isNotNull()
        cond = term if cond is None else cond & term
    return cond


def current_ledger(landed: DataFrame, keep_loaded_at: bool = False, latest=latest_records) -> DataFrame:
    """The current ledger L: latest delivery per trade, required fields present."""
    latest = latest(landed)
    latest = latest.where(required_ok(latest))
    cols = LANDED_COLUMNS if keep_loaded_at else LEDGER_COLUMNS
    return latest.select(*cols)


def corrected_trades(landed: DataFrame) -> DataFrame:
    """Ids of trades delivered again with a later ``loaded_at``."""
    return landed.groupBy("transaction_id").agg(F.min("loaded_at").alias("first"), F.max("loaded_at").alias("last")).where(
        F.col("first") < F.col("last")).select("transaction_id")


def quarantine(landed: DataFrame) -> DataFrame:
    """Current records that fail a required field, with the first rule they break."""
    latest = latest_records(landed)
    rule = None
    for c in REQUIRED_FIELDS:
        rule = F.when(F.col(c).isNull(), F.lit(f"null_{c}")) if rule is None else rule.when(F.col(c).isNull(), F.lit(f"null_{c}"))
    return latest.where(~required_ok(latest)).select(*LANDED_COLUMNS, rule.alias("rule"))


# Reference SQL (DuckDB dialect) for the current ledger L over the landed
# ``trade_ledger`` view: latest delivery per trade, then the required fields.
CURRENT_LEDGER_SQL = """
SELECT transaction_id, date, vendor_id, vendor_country, commodity,
       CASE WHEN isnan(volume_mt) THEN NULL ELSE volume_mt END AS volume_mt,
       CASE WHEN isnan(market_spot_price) THEN NULL ELSE market_spot_price END AS market_spot_price,
       CASE WHEN isnan(unit_price_usd) THEN NULL ELSE unit_price_usd END AS unit_price_usd,
       CASE WHEN isnan(total_value_usd) THEN NULL ELSE total_value_usd END AS total_value_usd,
       payment_method, is_fraud, fraud_type
FROM (SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY loaded_at DESC) AS rn FROM trade_ledger)
WHERE rn = 1 AND date IS NOT NULL AND vendor_id IS NOT NULL AND vendor_country IS NOT NULL
  AND commodity IS NOT NULL AND volume_mt IS NOT NULL
"""


def with_current_ledger(sql: str) -> str:
    """Prefix a query over ``L`` with the CTE that defines L."""
    body = sql.strip()
    head = f"WITH L AS ({CURRENT_LEDGER_SQL})"
    if body[:5].upper() == "WITH ":
        return f"{head}, {body[5:]}"
    return f"{head} {body}"
