"""Table profiles and distributions of coded values."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplytics.functions.columns import age_band, count_when, normalized_age, normalized_gender
from shoplytics.schemas import ACTION_CODES, AGE_BAND_ORDER, UNKNOWN_BAND


def value_table(spark: SparkSession, name: str, values, type_: str) -> DataFrame:
    """A literal one-column table of the values to report (a handful of codes)."""
    rows = ", ".join(f"({v!r})" if isinstance(v, str) else f"({v})" for v in values)
    return spark.sql(f"SELECT CAST(col1 AS {type_}) AS {name} FROM VALUES {rows}")


def distinct_users_per(df: DataFrame, spark: SparkSession, column: str, domain,
                       type_: str) -> DataFrame:
    """Distinct users per value of ``column``, one row per domain value (0 when none)."""
    counts = (df.where(F.col(column).isin(*domain))
                .groupBy(column).agg(F.count_distinct("user_id").alias("users")))
    dom = value_table(spark, column, domain, type_)
    return (dom.join(counts, column, "left")
               .select(column, F.coalesce("users", F.lit(0)).cast("bigint").alias("users")))


def age_band_distribution(info: DataFrame) -> DataFrame:
    """Users per age band, unknown band included (8 rows)."""
    banded = info.select("user_id", age_band("age_range").alias("age_band"))
    return distinct_users_per(banded, info.sparkSession, "age_band",
                              AGE_BAND_ORDER + (UNKNOWN_BAND,), "string")


def age_code_distribution(info: DataFrame) -> DataFrame:
    """Users per age code, unknown as -1 (codes -1 and 1-8)."""
    norm = info.select("user_id", normalized_age("age_range").alias("age_range"))
    return distinct_users_per(norm, info.sparkSession, "age_range",
                              (-1, 1, 2, 3, 4, 5, 6, 7, 8), "int")


def gender_distribution(info: DataFrame) -> DataFrame:
    """Users per gender code, unknown as -1."""
    norm = info.select("user_id", normalized_gender("gender").alias("gender"))
    return distinct_users_per(norm, info.sparkSession, "gender", (-1, 0, 1), "int")


def age_gender_crosstab(info: DataFrame) -> DataFrame:
    """Users per age code (rows) and gender (columns), unknowns as -1."""
    norm = info.select("user_id", normalized_age("age_range").alias("age_range"),
                       normalized_gender("gender").alias("gender"))
    ages = (-1, 1, 2, 3, 4, 5, 6, 7, 8)
    counts = (norm.where(F.col("age_range").isin(*ages) & F.col("gender").isin(-1, 0, 1))
                  .groupBy("age_range")
                  .pivot("gender", [-1, 0, 1])
                  .agg(F.count_distinct("user_id")))
    dom = value_table(info.sparkSession, "age_range", ages, "int")
    out = dom.join(counts, "age_range", "left")
    names = {"-1": "unknown_gender", "0": "female", "1": "male"}
    return out.select("age_range", *[F.coalesce(F.col(f"`{k}`"), F.lit(0)).cast("bigint").alias(v)
                                     for k, v in names.items()])


def action_type_distribution(log: DataFrame) -> DataFrame:
    """Rows per action code 0-3, in one pass over the log."""
    row = log.agg(*[count_when(F.col("action_type") == c).alias(f"a{c}") for c in ACTION_CODES])
    stack = ", ".join(f"{c}, a{c}" for c in ACTION_CODES)
    return row.selectExpr(f"stack({len(ACTION_CODES)}, {stack}) as (action_type, rows)").select(
        F.col("action_type").cast("int"), F.col("rows").cast("bigint"))


def histogram(df: DataFrame, column: str, bins: int = 9) -> DataFrame:
    """Equal-width bins from min to max of an integer column; the last bin takes the max.

    Values are counted per distinct value first; min and max are two scalars.  Bin
    membership uses exact integer arithmetic.  With min = max, edges run from
    min - 0.5 to min + 0.5 and every value lands in the middle bin.
    """
    v = F.col(column).cast("bigint")
    counts = df.where(F.col(column).isNotNull()).groupBy(v.alias("v")).agg(F.count(F.lit(1)).alias("n"))
    lo, hi = counts.agg(F.min("v"), F.max("v")).first()
    spark = df.sparkSession
    if lo is None:
        edges = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"),
                                                F.lit(None).cast("double").alias("lower"),
                                                F.lit(None).cast("double").alias("upper"))
        return edges.select("bin", "lower", "upper", F.lit(0).cast("bigint").alias("rows"))
    if lo == hi:
        bin_ = F.lit((bins + 1) // 2)
        start, width = lo - 0.5, 1.0 / bins
    else:
        bin_ = F.least(F.floor((F.col("v") - F.lit(lo)) * bins / F.lit(hi - lo)).cast("int") + 1,
                       F.lit(bins))
        start, width = float(lo), (hi - lo) / bins
    binned = counts.select(bin_.alias("bin"), "n").groupBy("bin").agg(F.sum("n").alias("rows"))
    edges = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    edges = edges.select("bin", (F.lit(start) + (F.col("bin") - 1) * F.lit(width)).alias("lower"),
                         (F.lit(start) + F.col("bin") * F.lit(width)).alias("upper"))
    return (edges.join(binned, "bin", "left")
                 .select(F.col("bin").cast("int"), "lower", "upper",
                         F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows")))


def profile(df: DataFrame, approx_distinct: bool = False, rsd: float = 0.01) -> DataFrame:
    """Per column: position, name, Spark SQL type, non-null count and the row count.

    Counts come from one aggregate over the table.  With ``approx_distinct`` a
    HyperLogLog++ estimate of distinct non-null values is added, capped by the
    non-null count: each row is unpivoted into (column, hash of value) pairs and one
    sketch is kept per column, so no aggregate carries every column's sketch at once.
    """
    cols = df.columns
    aggs = [F.count(F.lit(1)).alias("__rows")]
    aggs += [F.count(F.col(f"`{c}`")).alias(f"n{i}") for i, c in enumerate(cols)]
    row = df.agg(*aggs)
    types = dict(df.dtypes)
    entries = ", ".join(f"{i + 1}, {c!r}, {types[c]!r}, n{i}" for i, c in enumerate(cols))
    out = row.selectExpr(
        f"stack({len(cols)}, {entries}) as (position, column_name, data_type, non_null)", "__rows")
    res = out.select(F.col("position").cast("int"), "column_name", "data_type",
                     F.col("non_null").cast("bigint"), F.col("__rows").cast("bigint").alias("rows"))
    if not approx_distinct:
        return res
    pairs = F.array(*[F.struct(F.lit(i + 1).alias("position"),
                               F.when(F.col(f"`{c}`").isNotNull(), F.xxhash64(F.col(f"`{c}`"))).alias("h"))
                      for i, c in enumerate(cols)])
    sketches = (df.select(F.inline(pairs))
                  .groupBy("position").agg(F.approx_count_distinct("h", rsd).alias("dv")))
    return (res.join(sketches, "position", "left")
               .select("position", "column_name", "data_type", "non_null", "rows",
                       F.least(F.coalesce("dv", F.lit(0)), F.col("non_null")).cast("bigint")
                       .alias("distinct_values")))


def non_null_counts(df: DataFrame, columns, by: str = "label") -> DataFrame:
    """Per value of ``by`` and per column: row count and non-null count."""
    row = df.groupBy(by).agg(F.count(F.lit(1)).alias("__rows"),
                             *[F.count(c).alias(f"n{i}") for i, c in enumerate(columns)])
    stack = ", ".join(f"{c!r}, n{i}" for i, c in enumerate(columns))
    out = row.selectExpr(by, "__rows", f"stack({len(columns)}, {stack}) as (column_name, non_null)")
    return out.select(F.col(by).cast("int").alias(by), "column_name",
                      F.col("__rows").cast("bigint").alias("rows"),
                      F.col("non_null").cast("bigint"))


def correlation_matrix(df: DataFrame, columns) -> DataFrame:
    """Pearson r for every ordered pair of ``columns`` over pairwise-complete rows.

    One aggregate computes each unordered pair once: sample covariance over rows where
    both are non-null, divided by the two sample standard deviations over the same
    rows.  r is NULL with fewer than two rows or a zero deviation; the diagonal is 1.
    """
    cols = list(columns)
    aggs = []
    pairs = []
    for i, a in enumerate(cols):
        for j in range(i, len(cols)):
            b = cols[j]
            both = F.col(a).isNotNull() & F.col(b).isNotNull()
            xa = F.when(both, F.col(a).cast("double"))
            xb = F.when(both, F.col(b).cast("double"))
            sa, sb = F.stddev_samp(xa), F.stddev_samp(xb)
            if i == j:
                r = F.when((F.count(xa) >= 2) & (sa > 0), F.lit(1.0))
            else:
                r = F.when((F.count(xa) >= 2) & (sa > 0) & (sb > 0),
                           F.greatest(F.lit(-1.0), F.least(F.lit(1.0),
                                      F.covar_samp(xa, xb) / (sa * sb))))
            aggs.append(r.alias(f"r_{i}_{j}"))
            pairs.append((a, b, f"r_{i}_{j}"))
            if i != j:
                pairs.append((b, a, f"r_{i}_{j}"))
    row = df.agg(*aggs)
    stack = ", ".join(f"{a!r}, {b!r}, {c}" for a, b, c in pairs)
    return row.selectExpr(f"stack({len(pairs)}, {stack}) as (col_a, col_b, r)").select(
        "col_a", "col_b", F.col("r").cast("double"))


def preview(df: DataFrame, order_by: str, n: int = 5) -> DataFrame:
    """First n rows in ``order_by`` order."""
    return df.orderBy(order_by).limit(n)
