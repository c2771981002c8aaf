"""Small hand-made tables for edge cases.  All rows are made up for the tests."""

from shoplytics.schemas import USER_INFO, USER_LOG

# user_id, age_range, gender
INFO_ROWS = [
    (1, 2, 1), (2, 3, 0), (3, 4, 0), (4, None, 1), (5, 1, None), (6, 0, 0), (7, 8, 2), (12, 7, 0),
]

# user_id, item_id, cat_id, seller_id, brand_id, time_stamp, action_type; log_seq is the row order.
LOG_ROWS = [
    (1, 23, 5, 100, 9, 1111, 0),
    (1, 23, 5, 100, 9, 1111, 2),
    (1, 23, 5, 100, 9, 1111, 3),
    (12, 3, 6, 200, None, 1111, 2),
    (2, 23, 5, 100, 9, 1111, 2),
    (2, 24, 6, 100, 9, 601, 2),
    (3, 3, 6, 200, None, 1111, 2),
    (4, 24, 6, 100, 9, 1111, 2),
    (5, 3, 6, 200, None, 1111, 1),
    (6, 25, 7, 300, 8, 1111, 0),
    (7, 24, 6, 100, 9, 1111, 2),
    (99, 3, 6, 200, None, 1111, 2),
    (1, 23, 5, 100, 9, 1111, None),
]


def edge_log(spark):
    return spark.createDataFrame([(i + 1,) + r for i, r in enumerate(LOG_ROWS)], USER_LOG)


def edge_info(spark):
    return spark.createDataFrame(INFO_ROWS, USER_INFO)


def ranking(df, key):
    return [(r[key], r["score"]) for r in df.orderBy("rank").collect()]
