"""Raw log deliveries: validate, parse, quarantine and rank straight from text.

Line rules: one trailing carriage return is removed; a line equal to the header is a
header; trailing empty fields are dropped and a data line must then have exactly seven
comma-separated fields, compared untrimmed.  A valid line has user_id digits; item,
category, seller and brand digits or empty; a four-digit day; an optionally signed
integer action; and values that fit their types.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplytics.functions import lines as L
from shoplytics.functions.columns import age_band
from shoplytics.operators.rankings import first_per_key, top_k
from shoplytics.schemas import AGE_BAND_ORDER, LOG_FIELDS, LOG_HEADER, PURCHASE, UNDER_30, UNDER_35

_F = {name: i for i, name in enumerate(LOG_FIELDS)}


def split_lines(lines: DataFrame) -> DataFrame:
    """Adds ``body`` (line without the trailing CR) and ``stripped`` (without trailing empty fields)."""
    body = L.strip_cr(F.col("line"))
    return lines.select("*", body.alias("body"), L.strip_trailing_empty(body).alias("stripped"))


def field(name: str):
    return F.get(F.split(F.col("stripped"), ","), _F[name])


def _with_fields(df: DataFrame) -> DataFrame:
    parts = F.split(F.col("stripped"), ",")
    return df.select("*", *[F.get(parts, i).alias(f"f_{n}") for i, n in enumerate(LOG_FIELDS)])


def data_lines(lines: DataFrame) -> DataFrame:
    """Lines that are not the header and have exactly seven fields, with named text fields."""
    s = split_lines(lines)
    s = s.where((F.col("line") != F.lit(LOG_HEADER)) & F.col("stripped").rlike(L.SEVEN_FIELDS))
    return _with_fields(s)


def _fits(parts) -> Column:
    """Exact range check of a line of valid shape (only needed for very long numbers)."""
    ok = F.get(parts, 0).try_cast("bigint").isNotNull()
    for i in range(1, 5):
        tok = F.get(parts, i)
        ok = ok & ((tok == "") | tok.try_cast("bigint").isNotNull())
    return ok & F.get(parts, 6).try_cast("int").isNotNull()


def is_valid_line() -> Column:
    """True for a data line whose values are all well formed (on ``stripped``)."""
    stripped = F.col("stripped")
    return (F.when(stripped.rlike(L.VALID_SHORT), F.lit(True))
             .when(stripped.rlike(L.VALID_SHAPE), _fits(F.split(stripped, ",")))
             .otherwise(F.lit(False)))


def classify_lines(lines: DataFrame) -> DataFrame:
    """Adds ``kind`` ('header', 'valid', 'rejected') and ``reason`` for rejected lines.

    The common case costs one pattern match per line; per-field range checks run only
    for lines with very long numbers.
    """
    s = split_lines(lines)
    header = F.col("line") == F.lit(LOG_HEADER)
    reason = (F.when(header, F.lit(None))
               .when(F.col("body") == "", F.lit("blank"))
               .when(~F.col("stripped").rlike(L.SEVEN_FIELDS), F.lit("field_count"))
               .when(~is_valid_line(), F.lit("bad_value")))
    kind = (F.when(header, F.lit("header"))
             .when(reason.isNull(), F.lit("valid")).otherwise(F.lit("rejected")))
    return s.select("*", kind.alias("kind"), reason.alias("reason"))


def _typed(prefix: str = "f_"):
    return [
        F.col(f"{prefix}user_id").try_cast("bigint").alias("user_id"),
        *[L.id_value(F.col(f"{prefix}{n}")).alias(n) for n in ("item_id", "cat_id", "seller_id", "brand_id")],
        F.col(f"{prefix}time_stamp").try_cast("int").alias("time_stamp"),
        F.col(f"{prefix}action_type").try_cast("int").alias("action_type"),
    ]


def parse_log_lines(lines: DataFrame) -> DataFrame:
    """Typed action rows of the valid lines, with log_seq = line_seq, file and line number."""
    s = split_lines(lines)
    valid = s.where((F.col("line") != F.lit(LOG_HEADER)) & is_valid_line())
    return _with_fields(valid).select(F.col("line_seq").alias("log_seq"), *_typed(), "file_name", "line_no")


def quarantine_log_lines(lines: DataFrame) -> DataFrame:
    """Every rejected line as stored, with the reason it was rejected."""
    c = classify_lines(lines).where(F.col("kind") == "rejected")
    return c.select("line_seq", "file_name", "line_no", "line", "reason")


def _scored_lines(lines: DataFrame, day: str | None = "1111") -> DataFrame:
    d = data_lines(lines)
    if day is not None:
        d = d.where(F.col("f_time_stamp") == F.lit(day))
    act = L.parse_signed_int(F.col("f_action_type"), "decimal(38,0)")
    return d.select("*", act.alias("act")).where(F.col("act").isNotNull())


def _score() -> Column:
    """Sum of the action tokens; beyond the range of bigint, the nearest bigint."""
    total = F.try_sum("act")
    return F.greatest(F.least(total, F.lit(2**63 - 1)), F.lit(-2**63).cast("decimal(38,0)")).cast("bigint").alias("score")


def item_ranking_from_lines(lines: DataFrame, k: int = 100) -> DataFrame:
    """Top k sale-day item keys (item field text) by summed action tokens."""
    d = _scored_lines(lines)
    scores = d.groupBy(F.col("f_item_id").alias("item_key")).agg(_score())
    return top_k(scores, "score", "item_key", k)


def item_ranking_dedup_from_lines(lines: DataFrame, k: int = 100) -> DataFrame:
    """Top k sale-day item keys counting each (user text, item text) pair's first non-click."""
    d = _scored_lines(lines).where(F.col("f_action_type") != "0")
    first = first_per_key(d.select("f_user_id", "f_item_id", "line_seq", "act"),
                          ["f_user_id", "f_item_id"], order_by="line_seq", columns=["act"])
    scores = first.groupBy(F.col("f_item_id").alias("item_key")).agg(_score())
    return top_k(scores, "score", "item_key", k)


def _cohort_texts(info: DataFrame, ages, require_gender: bool) -> DataFrame:
    cond = F.col("age_range").isin(*ages)
    if require_gender:
        cond = cond & F.col("gender").isNotNull()
    return info.where(cond).select(F.col("user_id").cast("string").alias("f_user_id")).distinct()


def merchant_ranking_from_lines(lines: DataFrame, info: DataFrame, ages=UNDER_30,
                                k: int = 100) -> DataFrame:
    """Top k sale-day merchant keys among lines of users in an age cohort (gender known)."""
    d = _scored_lines(lines)
    per_pair = d.groupBy("f_user_id", "f_seller_id").agg(F.try_sum("act").alias("act"))
    young = per_pair.join(_cohort_texts(info, ages, True), "f_user_id", "left_semi")
    scores = young.groupBy(F.col("f_seller_id").alias("merchant_key")).agg(_score())
    return top_k(scores, "score", "merchant_key", k)


def merchant_ranking_dedup_from_lines(lines: DataFrame, info: DataFrame, ages=UNDER_35,
                                      k: int = 100) -> DataFrame:
    """Top k merchant keys over all days, first line per (user text, item text), cohort users."""
    d = _scored_lines(lines, day=None)
    first = first_per_key(d.select("f_user_id", "f_item_id", "f_seller_id", "line_seq", "act"),
                          ["f_user_id", "f_item_id"], order_by="line_seq",
                          columns=["f_seller_id", "act"])
    first = first.join(_cohort_texts(info, ages, False), "f_user_id", "left_semi")
    scores = first.groupBy(F.col("f_seller_id").alias("merchant_key")).agg(_score())
    return top_k(scores, "score", "merchant_key", k)


def buyer_shares_from_lines(lines: DataFrame, info: DataFrame) -> DataFrame:
    """Gender and age-band shares of sale-day buyers (user field texts) matched to profiles."""
    d = data_lines(lines).where((F.col("f_time_stamp") == "1111") & (F.col("f_action_type") == "2"))
    buyers = d.select("f_user_id").distinct()
    profiles = (info.where(F.col("gender").isNotNull() & (F.col("gender") != 2)
                           & (F.col("age_range").isNull() | (F.col("age_range") != 0)))
                    .distinct()
                    .select(F.col("user_id").cast("string").alias("f_user_id"), "age_range", "gender"))
    p = buyers.join(profiles, "f_user_id").withColumn("band", age_band("age_range", None))
    groups = [("gender", "0", F.col("gender") == 0), ("gender", "1", F.col("gender") == 1)]
    groups += [("age", b, F.col("band") == b) for b in AGE_BAND_ORDER]
    row = p.agg(F.count(F.lit(1)).alias("total"),
                *[F.count(F.when(cond, 1)).alias(f"g{i}") for i, (_, _, cond) in enumerate(groups)])
    stack = ", ".join(f"{dim!r}, {name!r}, g{i}" for i, (dim, name, _) in enumerate(groups))
    out = row.selectExpr(f"stack({len(groups)}, {stack}) as (dimension, group_name, buyers)", "total")
    return out.select("dimension", "group_name", F.col("buyers").cast("bigint"),
                      F.col("total").cast("bigint"),
                      F.try_divide(F.col("buyers").cast("double"), F.col("total")).alias("share"))


CSV_SCHEMA = ("user_id STRING, item_id STRING, cat_id STRING, seller_id STRING, "
              "brand_id STRING, time_stamp STRING, action_type STRING")


def csv_records(lines: DataFrame) -> DataFrame:
    """Lines read as CSV records (quotes honoured, empty fields NULL), header and blanks skipped."""
    body = L.strip_cr(F.col("line"))
    kept = lines.select("line_seq", body.alias("body")).where(
        (F.col("body") != F.lit(LOG_HEADER)) & (F.col("body") != ""))
    rec = F.from_csv(F.col("body"), CSV_SCHEMA, {"mode": "PERMISSIVE", "escape": '"'})
    return kept.select("line_seq", rec.alias("r")).select("line_seq", "r.*")


def buyer_counts_from_lines(lines: DataFrame, info: DataFrame) -> DataFrame:
    """Distinct sale-day buyers per gender and per raw age code, from CSV-parsed lines."""
    rec = csv_records(lines)
    act = L.parse_signed_int(F.col("action_type"), "bigint")
    buyers = (rec.where(F.col("user_id").isNotNull() & (F.col("time_stamp") == "1111")
                        & (act == PURCHASE))
                 .select(F.col("user_id").alias("buyer")).distinct())
    profiles = (info.where(F.col("gender").isin(0, 1) & F.col("age_range").between(1, 8))
                    .select(F.col("user_id").cast("string").alias("buyer"), "age_range", "gender"))
    p = buyers.join(profiles, "buyer")
    by_gender = p.groupBy(F.col("gender").alias("code")).agg(
        F.count_distinct("buyer").alias("buyers")).select(F.lit("gender").alias("dimension"), "code", "buyers")
    by_age = p.groupBy(F.col("age_range").alias("code")).agg(
        F.count_distinct("buyer").alias("buyers")).select(F.lit("age_range").alias("dimension"), "code", "buyers")
    return by_gender.unionByName(by_age).select(
        "dimension", F.col("code").cast("int"), F.col("buyers").cast("bigint"))
