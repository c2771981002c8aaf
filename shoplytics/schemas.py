"""Table schemas and coded values of the shop activity data."""

from __future__ import annotations

from pyspark.sql import types as T

# Day codes are month and day as MMDD; 1111 is the yearly sale day.
SALE_DAY = 1111

# action_type codes
CLICK, ADD_TO_CART, PURCHASE, FAVOURITE = 0, 1, 2, 3
ACTION_CODES = (CLICK, ADD_TO_CART, PURCHASE, FAVOURITE)

# gender codes: 0 female, 1 male, 2 unknown
FEMALE, MALE, UNKNOWN_GENDER = 0, 1, 2

# age_range codes 1-8; 0 is unknown.  Band labels in code order, 7 and 8 share a band.
AGE_BANDS = (
    (1, "<18"),
    (2, "18-24"),
    (3, "25-29"),
    (4, "30-34"),
    (5, "35-39"),
    (6, "40-49"),
    (7, ">=50"),
    (8, ">=50"),
)
AGE_BAND_ORDER = ("<18", "18-24", "25-29", "30-34", "35-39", "40-49", ">=50")
UNKNOWN_BAND = "unknown"

# Cohorts of the merchant rankings: under 30 (codes 1-3) and under 35 (codes 1-4).
UNDER_30 = (1, 2, 3)
UNDER_35 = (1, 2, 3, 4)

# Header line of a raw log delivery file.
LOG_HEADER = "user_id,item_id,cat_id,seller_id,brand_id,time_stamp,action_type"
LOG_FIELDS = LOG_HEADER.split(",")

USER_LOG = T.StructType([
    T.StructField("log_seq", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("item_id", T.LongType()),
    T.StructField("cat_id", T.LongType()),
    T.StructField("seller_id", T.LongType()),
    T.StructField("brand_id", T.LongType()),
    T.StructField("time_stamp", T.IntegerType()),
    T.StructField("action_type", T.IntegerType()),
])
USER_LOG_COLUMNS = tuple(f.name for f in USER_LOG.fields)

USER_INFO = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("age_range", T.IntegerType()),
    T.StructField("gender", T.IntegerType()),
])

TRAIN_PAIRS = T.StructType([
    T.StructField("pair_seq", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("merchant_id", T.LongType()),
    T.StructField("label", T.IntegerType()),
])

TEST_PAIRS = T.StructType([
    T.StructField("pair_seq", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("merchant_id", T.LongType()),
    T.StructField("prob", T.DoubleType()),
])

LOG_LINES = T.StructType([
    T.StructField("line_seq", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
])

TABLES = {
    "user_log": USER_LOG,
    "user_info": USER_INFO,
    "train_pairs": TRAIN_PAIRS,
    "test_pairs": TEST_PAIRS,
    "log_lines": LOG_LINES,
}

# Pair features in model order; the models use the first nine.
PROFILE_FEATURES = ("age_range", "gender")
COUNT_FEATURES = ("total_logs", "unique_item_ids", "categories", "browse_days",
                  "one_clicks", "shopping_carts", "purchase_times", "favourite_times")
FEATURES = PROFILE_FEATURES + COUNT_FEATURES
MODEL_FEATURES = FEATURES[:9]
