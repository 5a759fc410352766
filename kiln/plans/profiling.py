"""Profiling jobs: exact and sketched column profiles, frequencies, samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.operators import profile as P
from kiln.plans.common import ErpFolder
from kiln.sources.entities import ERP_SOURCES, ORDERS

ORDER_NUMERIC = ["quantity", "unit_price", "order_total"]


def orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return ErpFolder(spark, data_dir).raw(ORDERS)


def profile_columns(spark, data_dir):
    """Exact profile of every order column."""
    return P.profile_columns(orders(spark, data_dir), ORDER_NUMERIC)


def profile_columns_approx(spark, data_dir):
    """Sketched profile of every order column."""
    return P.profile_columns_approx(orders(spark, data_dir), ORDER_NUMERIC)


def profile_frequencies(spark, data_dir, k: int = 5):
    """Top values of status, currency, channel and user id in orders."""
    return P.profile_frequencies(orders(spark, data_dir), ["status", "currency", "channel", "user_id"], k)


def profile_frequencies_approx(spark, data_dir):
    """Users and products holding at least 1% of all orders."""
    hits = P.heavy_hitters(orders(spark, data_dir), ["user_id", "product_id"])
    return hits.select("column_name", F.col("value").cast("long").alias("value"), "row_count")


def sample_bernoulli(spark, data_dir, seed: int = 42):
    """Orders sampled at a rate chosen by the table's size."""
    return P.sample_bernoulli(orders(spark, data_dir), seed)


def sample_capped(spark, data_dir, seed: int = 42):
    """About nine in ten orders at random, at most 100,000."""
    return P.sample_capped(orders(spark, data_dir), seed)


def profile_entity(spark, data_dir, seed: int = 42):
    """Each ERP source profiled from a sample whose rate follows its size."""
    folder = ErpFolder(spark, data_dir)
    parts = []
    for s in ERP_SOURCES:
        df = folder.raw(s)
        n = df.count()
        rate = P.bernoulli_rate(n)
        sample = P.sample_bernoulli(df, seed, rate)
        prof = P.profile_columns_approx(sample)
        parts.append(prof.select(
            F.lit(s.entity_key).alias("entity_key"), F.lit(n).cast("long").alias("table_rows"),
            F.lit(rate).alias("sample_rate"), "*",
        ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def screen_candidates(spark, data_dir):
    """Screens the order table's profile suggests, with the rows each would fail now."""
    return P.screen_candidates(orders(spark, data_dir), ORDER_NUMERIC)


# -- reference SQL (DuckDB) for the tests -----------------------------------

_ORDER_COLUMNS = [
    "id", "xmin__text__bigint", "user_id", "product_id", "status", "quantity", "unit_price", "order_total",
    "currency", "channel", "ordered_at", "shipped_at", "shipping_note",
]


def _profile_column_sql(c: str, numeric: bool) -> str:
    base = (f"SELECT '{c}' AS column_name, count(*) AS row_count, count(*) - count({c}) AS null_count, "
            f"count(DISTINCT CAST({c} AS VARCHAR)) AS distinct_count")
    if not numeric:
        return base + (", NULL::DOUBLE AS min_value, NULL::DOUBLE AS max_value, NULL::DOUBLE AS mean, "
                       "NULL::DOUBLE AS stddev, NULL::DOUBLE AS q1, NULL::DOUBLE AS median, NULL::DOUBLE AS q3, "
                       "NULL::BIGINT AS zero_count, NULL::BIGINT AS outlier_count FROM erp_orders")
    x = f"CAST({c} AS DOUBLE)"
    return f"""{base}, min({x}), max({x}), avg({x}), stddev_samp({x}),
       quantile_cont({x}, 0.25), quantile_cont({x}, 0.5), quantile_cont({x}, 0.75),
       count(*) FILTER (WHERE {c} = 0),
       (SELECT count(*) FROM erp_orders o, (SELECT quantile_cont({x}, 0.25) AS a, quantile_cont({x}, 0.75) AS b
                                            FROM erp_orders) q
        WHERE CAST(o.{c} AS DOUBLE) < q.a - 1.5 * (q.b - q.a) OR CAST(o.{c} AS DOUBLE) > q.b + 1.5 * (q.b - q.a))
FROM erp_orders"""


PROFILE_COLUMNS_SQL = " UNION ALL ".join(_profile_column_sql(c, c in ORDER_NUMERIC) for c in _ORDER_COLUMNS)

PROFILE_FREQUENCIES_SQL = " UNION ALL ".join(
    f"""SELECT * FROM (
  SELECT '{c}' AS column_name, CAST({c} AS VARCHAR) AS value, count(*) AS row_count,
         count(*) / (SELECT count(*) FROM erp_orders) AS share,
         CAST(row_number() OVER (ORDER BY count(*) DESC, CAST({c} AS VARCHAR) COLLATE "C" ASC) AS INTEGER) AS rank
  FROM erp_orders WHERE {c} IS NOT NULL GROUP BY CAST({c} AS VARCHAR)
) WHERE rank <= 5"""
    for c in ("status", "currency", "channel", "user_id")
)
