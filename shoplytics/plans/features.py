"""Repeat-buyer feature jobs: pair activity, pair feature tables and their summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplytics.functions.columns import age_band
from shoplytics.operators import features as FE
from shoplytics.operators import profiling as P
from shoplytics.schemas import AGE_BAND_ORDER, FEATURES, UNKNOWN_BAND
from shoplytics.session import materialize, work_dir
from shoplytics.sources.sinks import write_csv
from shoplytics.sources.tables import read_table


def user_merchant_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact activity counts for every (user, merchant) pair in the log."""
    return FE.pair_activity(read_table(spark, data_dir, "user_log"))


def approx_pair_activity(spark: SparkSession, data_dir: str, lg_k: int = 14) -> DataFrame:
    """Pair activity with the three distinct counts estimated by HyperLogLog sketches."""
    return FE.pair_activity(read_table(spark, data_dir, "user_log"), approx=True, lg_k=lg_k)


def _pair_bounds(pairs: DataFrame):
    row = pairs.agg(F.min("pair_seq"), F.max("pair_seq")).first()
    return None if row[0] is None else (row[0], row[1])


def _features(spark, data_dir, table, fill):
    pairs = read_table(spark, data_dir, table)
    keep = ("pair_seq", "user_id", "merchant_id") + (("label",) if table == "train_pairs" else ())
    raw = FE.pair_features(pairs, read_table(spark, data_dir, "user_log"),
                           read_table(spark, data_dir, "user_info"), keep)
    if fill == "zero":
        return FE.zero_fill(raw)
    bounds = _pair_bounds(pairs)
    if bounds is None:
        return raw
    # The fill reads the features twice (per-bucket windows and per-bucket tails), so
    # they are written once instead of aggregating the log twice.
    raw = materialize(raw, spark, f"{table}-features-raw")
    return FE.forward_fill(raw, FEATURES, "pair_seq", bounds=bounds)


def pair_feature_table(spark: SparkSession, data_dir: str, table: str = "train_pairs",
                       fill: str = "ffill") -> DataFrame:
    """Features for the pairs of ``table``.

    ``fill='ffill'`` copies each gap from the nearest earlier pair in file order
    (leading gaps stay NULL); ``fill='zero'`` uses 0 for counts and -1 for codes.
    """
    return _features(spark, data_dir, table, fill)


def _write_features(spark, df, out_dir, name):
    """Compute the table once, write it as headered CSV, and return the stored table."""
    out_dir = out_dir or work_dir(spark, name)
    stored = materialize(df, spark, f"{name}-rows")
    write_csv(stored, out_dir)
    return stored


def train_features(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Forward-filled features of the labelled pairs, also written as headered CSV."""
    return _write_features(spark, _features(spark, data_dir, "train_pairs", "ffill"),
                           out_dir, "train_features")


def test_features(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Forward-filled features of the pairs to score, also written as headered CSV."""
    return _write_features(spark, _features(spark, data_dir, "test_pairs", "ffill"),
                           out_dir, "test_features")


def train_features_zero_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled pair features with neutral values for gaps."""
    return _features(spark, data_dir, "train_pairs", "zero")


def test_features_zero_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair features to score with neutral values for gaps."""
    return _features(spark, data_dir, "test_pairs", "zero")


def label_non_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and non-null values per class and feature column after forward fill."""
    return P.non_null_counts(_features(spark, data_dir, "train_pairs", "ffill"), FEATURES)


def feature_correlations_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlations of the label and the ten features of the labelled pairs."""
    feats = _features(spark, data_dir, "train_pairs", "ffill")
    return P.correlation_matrix(feats, ("label",) + FEATURES)


def class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class sizes before rebalancing, after undersampling and after oversampling."""
    pairs = read_table(spark, data_dir, "train_pairs")
    row = pairs.agg(F.count(F.when(F.col("label") == 1, 1)).alias("n1"),
                    F.count(F.when(F.col("label") == 0, 1)).alias("n0"))
    out = row.selectExpr("stack(6, 'original', 1, n1, 'original', 0, n0, "
                         "'undersampled', 1, n1, 'undersampled', 0, n1, "
                         "'oversampled', 1, n0, 'oversampled', 0, n0) as (stage, label, rows)")
    return out.select("stage", F.col("label").cast("int"), F.col("rows").cast("bigint"))


def merchant_repeat_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per merchant of the labelled pairs: pairs, repeat buyers and their share.

    Shows how unevenly repeat buying is spread across merchants, which the pair-level
    models cannot see directly.
    """
    pairs = read_table(spark, data_dir, "train_pairs")
    out = pairs.groupBy("merchant_id").agg(
        F.count(F.lit(1)).alias("pairs"),
        F.count(F.when(F.col("label") == 1, 1)).alias("repeat_buyers"))
    return out.select("merchant_id", F.col("pairs").cast("bigint"),
                      F.col("repeat_buyers").cast("bigint"),
                      (F.col("repeat_buyers") / F.col("pairs")).alias("repeat_rate"))


def repeat_rate_by_age_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per age band: labelled pairs, repeat buyers among them and their share.

    A pair takes its user's age code as in the pair features (largest normalized code
    over the user's profile rows); pairs whose user has no profile or an unknown age
    fall in the 'unknown' band.  All eight bands are shown.
    """
    pairs = read_table(spark, data_dir, "train_pairs")
    codes = FE.user_codes(read_table(spark, data_dir, "user_info"))
    banded = (pairs.join(codes, "user_id", "left")
                   .select("label", age_band(F.nullif(F.col("age_range"), F.lit(-1))).alias("age_band")))
    counts = banded.groupBy("age_band").agg(F.count(F.lit(1)).alias("pairs"),
                                            F.count(F.when(F.col("label") == 1, 1)).alias("repeat_buyers"))
    dom = P.value_table(spark, "age_band", AGE_BAND_ORDER + (UNKNOWN_BAND,), "string")
    out = dom.join(counts, "age_band", "left")
    return out.select("age_band", F.coalesce("pairs", F.lit(0)).cast("bigint").alias("pairs"),
                      F.coalesce("repeat_buyers", F.lit(0)).cast("bigint").alias("repeat_buyers"),
                      F.try_divide(F.col("repeat_buyers").cast("double"), F.col("pairs")).alias("repeat_rate"))
