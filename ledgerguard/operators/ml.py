"""Fraud-model features, the stratified split, the models and their evaluation.

Distributed choices:

* The split and the folds rank rows inside each label by a seeded 64-bit hash of
  the id. The hash range is cut into ``SPLIT_BUCKETS`` ordered buckets; rows are
  ranked inside (label, bucket) and shifted by the bucket's offset, taken
  from a per-(label, bucket) count table of bounded size. No task ever holds
  a whole class, and the result does not depend on partitioning. The split
  ranks only the buckets that its cuts lie in.
* Scaling statistics are one aggregate row applied as literals.
* ROC points need cumulative counts in descending score order. Scores are
  grouped per distinct value, cut into ``ROC_BUCKETS`` buckets of about as many
  values each (most scores of a fraud model lie near 0), cumulated inside each bucket and shifted by bucket offsets, the
  same pattern as the split. The area is a plain aggregate over the points.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer, StringIndexer
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from ledgerguard.config import SCORE_COLUMNS
from ledgerguard.functions.columns import log1p_pos, price_deviation_pct
from ledgerguard.functions.joins import broadcast_if_small
from ledgerguard.operators import forest, logistic

SPLIT_BITS = 16
SPLIT_BUCKETS = 1 << SPLIT_BITS
ROC_BUCKETS = 1000
BASE_FEATURES = (
    "log_total_value_usd", "log_volume_mt", "price_dev_pct", "month", "day_of_week", "quarter",
    "enc_commodity", "enc_payment_method", "enc_vendor_country",
)
MODEL_FEATURES = (*BASE_FEATURES, *SCORE_COLUMNS)
CATEGORICAL = (("commodity", "enc_commodity"), ("payment_method", "enc_payment_method"),
               ("vendor_country", "enc_vendor_country"))


def calendar_and_value_features() -> list[Column]:
    return [
        F.month("date").alias("month"),
        F.weekday("date").alias("day_of_week"),
        F.quarter("date").alias("quarter"),
        price_deviation_pct().alias("price_dev_pct"),
        log1p_pos("total_value_usd").alias("log_total_value_usd"),
        log1p_pos("volume_mt").alias("log_volume_mt"),
    ]


def fraud_features(ledger: DataFrame) -> DataFrame:
    return ledger.select("transaction_id", *calendar_and_value_features())


def encode_categories(frame: DataFrame) -> DataFrame:
    """Adds enc_commodity, enc_payment_method, enc_vendor_country to ``frame``.

    Codes number the sorted distinct values (NULL as 'Unknown') from 0. The
    fitted indexers hold only the distinct labels; applying them is a per-row
    lookup, so no join back to the frame is needed. They are fitted on the
    distinct combinations, since their own count of labels is slow for each row.
    """
    out = frame.select("*", *[F.coalesce(F.col(src), F.lit("Unknown")).alias(f"_{src}") for src, _ in CATEGORICAL])
    indexer = StringIndexer(inputCols=[f"_{src}" for src, _ in CATEGORICAL], outputCols=[f"_{dst}" for _, dst in CATEGORICAL],
                            stringOrderType="alphabetAsc", handleInvalid="keep")
    out = indexer.fit(out.select(indexer.getInputCols()).distinct()).transform(out)
    # Casting drops the nominal metadata, so trees treat codes as ordered numbers.
    codes = [F.col(f"_{dst}").cast("int").alias(dst) for _, dst in CATEGORICAL]
    return out.select(*frame.columns, *codes)


def category_encoding(ledger: DataFrame) -> DataFrame:
    """0-based codes of the sorted distinct values (NULL as 'Unknown') of three text columns."""
    return encode_categories(ledger).select("transaction_id", *[dst for _, dst in CATEGORICAL])


def feature_matrix(scored: DataFrame, extended_score: Column, keep: tuple[str, ...] = ()) -> DataFrame:
    """Nine base features, six scores (the distance score from the six-feature model), NULL as 0.

    Columns named in ``keep`` are passed through.
    """
    base = encode_categories(scored.select("*", *calendar_and_value_features(), extended_score.alias("_mahal_ext")))
    cols = [F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in BASE_FEATURES]
    for c in SCORE_COLUMNS:
        src = F.col("_mahal_ext") if c == "mahalanobis_risk_score" else F.col(c)
        cols.append(F.coalesce(src.cast("double"), F.lit(0.0)).alias(c))
    return base.select("transaction_id", *keep, *cols, F.coalesce(F.col("is_fraud"), F.lit(0)).cast("int").alias("label"))


def class_balance(matrix: DataFrame) -> DataFrame:
    return matrix.groupBy("label").agg(F.count(F.lit(1)).alias("rows")).orderBy("label")


def ranked_within_label(frame: DataFrame, seed: int = 42) -> DataFrame:
    """Adds ``_rank`` (0-based, by seeded hash of the id) and ``_n`` (label size) to each row."""
    key = F.xxhash64(F.lit(seed), F.col("transaction_id"))
    bucket = F.shiftrightunsigned(key, 64 - SPLIT_BITS)  # ordered buckets of the unsigned hash
    keyed = frame.select("*", key.alias("_key"), bucket.alias("_bucket"))
    per_bucket = keyed.groupBy("label", "_bucket").agg(F.count(F.lit(1)).alias("_bn"))
    upto = Window.partitionBy("label").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy("label")
    offsets = per_bucket.select(
        "label", "_bucket",
        F.coalesce(F.sum("_bn").over(upto), F.lit(0)).alias("_offset"),
        F.sum("_bn").over(whole).alias("_n"),
    )
    inside = Window.partitionBy("label", "_bucket").orderBy("_key", "transaction_id")
    return (
        keyed.join(broadcast_if_small(offsets), on=["label", "_bucket"], how="inner")
        .withColumn("_rank", F.col("_offset") + F.row_number().over(inside) - 1)
        .drop("_key", "_bucket", "_offset")
    )


def _last_test_rows(frame: DataFrame, test_fraction: float, seed: int) -> list[Row] | None:
    """Per label, where the last test row stands in the order of ``ranked_within_label``; None if rows of one id lie on both sides of a cut."""
    key = F.xxhash64(F.lit(seed), F.col("transaction_id"))
    keyed = frame.select("label", "transaction_id", key.alias("key"), F.shiftrightunsigned(key, 64 - SPLIT_BITS).alias("bucket"))
    upto = Window.partitionBy("label").orderBy("bucket")
    cuts = keyed.groupBy("label", "bucket").agg(F.count("*").alias("rows")).select(
        "label", "bucket", (F.sum("rows").over(upto) - F.col("rows")).alias("before"), F.sum("rows").over(upto).alias("upto"),
        F.floor(F.sum("rows").over(Window.partitionBy("label")) * test_fraction + 0.5).alias("tests")).where("before < tests AND tests <= upto")
    inside = Window.partitionBy("label").orderBy("key", "transaction_id")
    around = keyed.join(F.broadcast(cuts), on=["label", "bucket"]).select(
        "label", "bucket", "key", "transaction_id", (F.col("before") + F.row_number().over(inside) - F.col("tests")).alias("beyond"),
        F.lead(F.struct("key", "transaction_id")).over(inside).eqNullSafe(F.struct("key", "transaction_id")).alias("tied"))
    last = around.where("beyond = 0").collect()
    return None if any(row.tied for row in last) else last


def stratified_split(frame: DataFrame, test_fraction: float = 0.2, seed: int = 42) -> DataFrame:
    """``is_test`` for exactly round-half-up(fraction * n) rows of each label.

    The last test row of each label is looked up first; every row is then
    compared with it where it lies, so the features are not shuffled.
    """
    last = _last_test_rows(frame, test_fraction, seed)
    if last is None:
        ranked = ranked_within_label(frame, seed)
        n_test = F.floor(F.col("_n") * test_fraction + 0.5)
        return ranked.withColumn("is_test", F.col("_rank") < n_test).drop("_rank", "_n")
    key, ident = F.xxhash64(F.lit(seed), F.col("transaction_id")), F.col("transaction_id")
    bucket, is_test = F.shiftrightunsigned(key, 64 - SPLIT_BITS), F.lit(False)
    for row in last:
        upto = (bucket < row.bucket) | ((bucket == row.bucket) & ((key < row.key) | ((key == row.key) & (ident <= row.transaction_id))))
        is_test = F.when(F.col("label") == row.label, upto).otherwise(is_test)
    return frame.where(F.col("label").isNotNull()).withColumn("is_test", F.coalesce(is_test, F.lit(False)))


def stratified_folds(frame: DataFrame, folds: int = 5, seed: int = 42) -> DataFrame:
    """``fold`` in 0..folds-1, each label's rows spread evenly (sizes differ by at most one)."""
    ranked = ranked_within_label(frame, seed)
    return ranked.withColumn("fold", (F.col("_rank") % folds).cast("int")).drop("_rank", "_n")


def scaling_stats(train: DataFrame, features) -> dict[str, tuple[float, float]]:
    row = train.agg(*[F.avg(c).alias(f"m_{c}") for c in features],
                    *[F.stddev_pop(c).alias(f"s_{c}") for c in features]).first()
    return {c: (float(row[f"m_{c}"] or 0.0), float(row[f"s_{c}"] or 0.0)) for c in features}


def apply_scaling(frame: DataFrame, stats: dict[str, tuple[float, float]]) -> DataFrame:
    cols = []
    for c in frame.columns:
        if c in stats:
            mean, std = stats[c]
            centred = F.col(c) - F.lit(mean)
            cols.append((centred / F.lit(std) if std != 0 else centred).alias(c))
        else:
            cols.append(F.col(c))
    return frame.select(*cols)


def feature_scaling(matrix_with_split: DataFrame, features=MODEL_FEATURES) -> DataFrame:
    stats = scaling_stats(matrix_with_split.where(~F.col("is_test")), features)
    return apply_scaling(matrix_with_split, stats)


def class_weights(train: DataFrame) -> dict[int, float]:
    """n / (classes * n_class) by label."""
    counts = {r["label"]: r["c"] for r in train.groupBy("label").agg(F.count(F.lit(1)).alias("c")).collect()}
    return {k: sum(counts.values()) / (len(counts) * v) for k, v in counts.items()}


def fit_logistic(train_scaled: DataFrame, features=MODEL_FEATURES, max_iter: int = 1000, C: float = 1.0) -> logistic.Logistic:
    """L2 logistic regression: least ``C * sum(w_i * loss_i) + ||beta||^2 / 2`` (intercept free)."""
    return logistic.fit(train_scaled, features, class_weights(train_scaled), 1.0 / C, max_iter)


def fit_forest(train: DataFrame, features=MODEL_FEATURES, trees: int = 200, depth: int = 8, seed: int = 42) -> forest.Forest:
    return forest.fit(train, features, trees, depth, seed)


def predict(model: forest.Forest | logistic.Logistic, frame: DataFrame, features=MODEL_FEATURES) -> DataFrame:
    """transaction_id, label, prediction (probability >= 0.5) and fraud probability."""
    scored = frame.select("transaction_id", "label", model.probability().alias("probability"))
    return scored.select("transaction_id", "label", (F.col("probability") >= 0.5).cast("int").alias("prediction"), "probability")


def coefficients(model, features=MODEL_FEATURES) -> DataFrame:
    """Logistic coefficients per feature, and the intercept."""
    spark = SparkSession.getActiveSession()
    rows = [(f, float(c)) for f, c in zip(features, model.coefficients)]
    rows.append(("intercept", float(model.intercept)))
    return spark.createDataFrame(rows, "feature string, coefficient double")


def feature_importance(model: forest.Forest, features=MODEL_FEATURES) -> DataFrame:
    """Mean impurity decrease per feature (normalised to sum to 1), ranked and banded."""
    spark = SparkSession.getActiveSession()
    rows = [(f, float(v)) for f, v in zip(features, model.importances)]
    band = F.when(F.col("importance") > 0.10, "high").when(F.col("importance") > 0.04, "medium").otherwise("low")
    return (
        spark.createDataFrame(rows, "feature string, importance double")
        .withColumn("band", band)
        .orderBy(F.col("importance").desc(), "feature")
    )


def _ratio(num: Column, den: Column) -> Column:
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def confusion_counts(preds: DataFrame) -> DataFrame:
    return preds.groupBy("model").agg(
        F.count_if((F.col("label") == 1) & (F.col("prediction") == 1)).alias("tp"),
        F.count_if((F.col("label") == 0) & (F.col("prediction") == 1)).alias("fp"),
        F.count_if((F.col("label") == 1) & (F.col("prediction") == 0)).alias("fn"),
        F.count_if((F.col("label") == 0) & (F.col("prediction") == 0)).alias("tn"),
    )


def classifier_metrics(preds: DataFrame) -> DataFrame:
    """Accuracy and fraud-class precision, recall and F1 per model (0 when undefined)."""
    c = confusion_counts(preds)
    tp, fp, fn, tn = (F.col(x) for x in ("tp", "fp", "fn", "tn"))
    precision = _ratio(tp, tp + fp)
    recall = _ratio(tp, tp + fn)
    return c.select(
        "model",
        _ratio(tp + tn, tp + fp + fn + tn).alias("accuracy"),
        precision.alias("precision"),
        recall.alias("recall"),
        _ratio(precision * recall * 2.0, precision + recall).alias("f1"),
    )


def classification_report(preds: DataFrame) -> DataFrame:
    """Per-class precision, recall, F1 and support, with macro and weighted averages."""
    c = confusion_counts(preds)
    tp, fp, fn, tn = (F.col(x) for x in ("tp", "fp", "fn", "tn"))
    fraud_p, fraud_r = _ratio(tp, tp + fp), _ratio(tp, tp + fn)
    clean_p, clean_r = _ratio(tn, tn + fn), _ratio(tn, tn + fp)
    per_class = c.select(
        "model",
        fraud_p.alias("fp_"), fraud_r.alias("fr_"), _ratio(fraud_p * fraud_r * 2.0, fraud_p + fraud_r).alias("ff_"),
        (tp + fn).alias("fs_"),
        clean_p.alias("cp_"), clean_r.alias("cr_"), _ratio(clean_p * clean_r * 2.0, clean_p + clean_r).alias("cf_"),
        (tn + fp).alias("cs_"),
    )
    total = F.col("fs_") + F.col("cs_")

    def weighted(a: str, b: str) -> Column:
        return _ratio(F.col(a) * F.col("cs_") + F.col(b) * F.col("fs_"), total)

    rows = F.array(
        F.struct(F.lit("Clean").alias("class"), F.col("cp_").alias("precision"), F.col("cr_").alias("recall"),
                 F.col("cf_").alias("f1"), F.col("cs_").alias("support")),
        F.struct(F.lit("Fraud").alias("class"), F.col("fp_").alias("precision"), F.col("fr_").alias("recall"),
                 F.col("ff_").alias("f1"), F.col("fs_").alias("support")),
        F.struct(F.lit("macro avg").alias("class"), ((F.col("cp_") + F.col("fp_")) / 2).alias("precision"),
                 ((F.col("cr_") + F.col("fr_")) / 2).alias("recall"), ((F.col("cf_") + F.col("ff_")) / 2).alias("f1"),
                 total.alias("support")),
        F.struct(F.lit("weighted avg").alias("class"), weighted("cp_", "fp_").alias("precision"),
                 weighted("cr_", "fr_").alias("recall"), weighted("cf_", "ff_").alias("f1"), total.alias("support")),
    )
    return per_class.select("model", F.explode(rows).alias("r")).select(
        "model", "r.class", "r.precision", "r.recall", "r.f1", F.col("r.support").cast("bigint").alias("support")
    )


def confusion_matrix(preds: DataFrame) -> DataFrame:
    """Four cells per model, zero cells kept."""
    c = confusion_counts(preds)
    cells = F.array(
        F.struct(F.lit(0).alias("label"), F.lit(0).alias("prediction"), F.col("tn").alias("count")),
        F.struct(F.lit(0).alias("label"), F.lit(1).alias("prediction"), F.col("fp").alias("count")),
        F.struct(F.lit(1).alias("label"), F.lit(0).alias("prediction"), F.col("fn").alias("count")),
        F.struct(F.lit(1).alias("label"), F.lit(1).alias("prediction"), F.col("tp").alias("count")),
    )
    return c.select("model", F.explode(cells).alias("r")).select(
        "model", "r.label", "r.prediction", F.col("r.count").cast("bigint").alias("count")
    )


def roc_points(preds: DataFrame) -> DataFrame:
    """Cumulative TP/FP counts per distinct probability, highest first, computed bucket by bucket."""
    per_score = preds.groupBy("model", "probability").agg(
        F.count_if(F.col("label") == 1).alias("pos"), F.count_if(F.col("label") == 0).alias("neg")
    )
    cuts = per_score.approxQuantile("probability", [i / ROC_BUCKETS for i in range(1, ROC_BUCKETS)], 0.1 / ROC_BUCKETS)
    splits = [float("-inf"), *sorted(set(cuts)), float("inf")]
    if len(splits) > 2:
        keyed = Bucketizer(splits=splits, inputCol="probability", outputCol="_bucket").transform(per_score)
    else:
        keyed = per_score.withColumn("_bucket", F.lit(0.0))
    sums = keyed.groupBy("model", "_bucket").agg(F.sum("pos").alias("_bp"), F.sum("neg").alias("_bn"))
    above = Window.partitionBy("model").orderBy(F.col("_bucket").desc()).rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy("model")
    offsets = sums.select(
        "model", "_bucket",
        F.coalesce(F.sum("_bp").over(above), F.lit(0)).alias("_op"),
        F.coalesce(F.sum("_bn").over(above), F.lit(0)).alias("_on"),
        F.sum("_bp").over(whole).alias("P"),
        F.sum("_bn").over(whole).alias("N"),
    )
    inside = Window.partitionBy("model", "_bucket").orderBy(F.col("probability").desc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return keyed.join(broadcast_if_small(offsets), on=["model", "_bucket"], how="inner").select(
        "model", "probability", "pos", "neg", "P", "N",
        (F.col("_op") + F.sum("pos").over(inside)).alias("tp"),
        (F.col("_on") + F.sum("neg").over(inside)).alias("fp"),
    )


def roc_curve_auc(preds: DataFrame) -> DataFrame:
    """ROC points (threshold, fpr, tpr) per model with the trapezoid AUC on every row."""
    pts = roc_points(preds.where(F.col("probability").isNotNull()))
    # Each distinct score adds a trapezoid: width neg/N, mean height (tp_before + pos/2)/P.
    area = pts.groupBy("model").agg(
        F.try_divide(F.sum(F.col("neg") * (F.col("tp") - F.col("pos") + F.col("pos") / 2.0)),
                     F.first("P").cast("double") * F.first("N")).alias("_area"),
        F.first("P").alias("_P"), F.first("N").alias("_N"),
    )
    auc = F.when((F.col("_P") > 0) & (F.col("_N") > 0), F.col("_area"))
    curve = pts.select(
        "model", F.col("probability").alias("threshold"),
        F.try_divide(F.col("fp").cast("double"), F.col("N")).alias("fpr"),
        F.try_divide(F.col("tp").cast("double"), F.col("P")).alias("tpr"),
    )
    start = area.select("model", F.lit(float("inf")).alias("threshold"), F.lit(0.0).alias("fpr"), F.lit(0.0).alias("tpr"))
    return curve.unionByName(start).join(area.select("model", auc.alias("auc")), on="model", how="inner").orderBy(
        "model", F.col("threshold").desc()
    )


def roc_auc(preds: DataFrame) -> DataFrame:
    return roc_curve_auc(preds).groupBy("model").agg(F.first("auc").alias("roc_auc"))
