"""Running aggregates in arrival order that stay balanced under key skew.

A plain window `partitionBy(key).orderBy(seq)` sends every row of a key to one
task, so a cell that holds a third of all readings would run on one core.
`running` therefore cuts the rows of each heavy key into ranges of `seq`
("buckets"), computes the aggregate inside each (key, bucket) with a window,
summarises every bucket in one row, carries those summaries forward over the
buckets of a key (a small table), and joins the carried prefix back.  The
big side is partitioned once, by (key, bucket), for both the window and the
join.

Only heavy keys are split.  `plan_key_buckets` finds the keys with more than
`rows_per_bucket` rows (there can be at most rows / rows_per_bucket of them,
so the table is small by construction) and gives each as many equal seq
ranges as it needs; every other key keeps one bucket, so the carried-prefix
table has about one row per key rather than one per row.

Supported kinds, each over rows strictly before (`exclusive=True`) or up to
and including the current row:

    sum    running sum          count  running count of non-null values
    max    running maximum      last   last non-null value (carry forward)

Without a bucket column on the input it is exactly the plain window, which
is what inputs without heavy keys use.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geoweave.session import checkpointed

KINDS = ("sum", "count", "max", "last")
BUCKET_COL = "_scan_bucket"
ROWS_PER_BUCKET = 2_000_000
MAX_BUCKETS = 4096


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


HEAVY_BROADCAST_ROWS = 200_000


def plan_key_buckets(df: DataFrame, by: list[str], order_col: str = "seq",
                     rows_per_bucket: int = ROWS_PER_BUCKET, max_buckets: int = MAX_BUCKETS,
                     max_rows: int | None = None) -> DataFrame | None:
    """The heavy keys of `df` with their seq range and bucket count, or None when no key is heavy.

    One aggregate counts rows per key; keys above `rows_per_bucket` rows get
    ceil(rows / rows_per_bucket) buckets (at most `max_buckets`).  The result
    is checkpointed, so it is computed once.  `max_rows`, a cheap upper bound
    on the rows of `df` (such as the row count of the table it comes from),
    skips the aggregate when no key could be heavy.
    """
    if max_rows is not None and max_rows <= rows_per_bucket:
        return None
    stats = df.groupBy(*by).agg(
        F.count(F.lit(1)).alias("_k_rows"), F.min(order_col).alias("_k_lo"), F.max(order_col).alias("_k_hi"))
    heavy = checkpointed(stats.where(F.col("_k_rows") > rows_per_bucket).select(
        *by, "_k_lo", "_k_hi",
        F.least(F.ceil(F.col("_k_rows") / F.lit(rows_per_bucket)), F.lit(max_buckets)).cast("int").alias("_k_buckets"),
    ))
    return heavy if heavy.limit(1).count() else None


def with_key_buckets(df: DataFrame, by: list[str], order_col: str, heavy: DataFrame | None,
                     descending: bool = False) -> DataFrame:
    """`df` with a bucket per row: equal seq ranges within heavy keys, bucket 0 for every other key.

    The heavy-key table is broadcast only when its row count is under
    `HEAVY_BROADCAST_ROWS`; it holds at most rows / rows_per_bucket keys.
    With `descending`, buckets are numbered from the largest seq down, for
    scans that run against arrival order.
    """
    if heavy is None:
        return df.withColumn(BUCKET_COL, F.lit(0))
    small = heavy.count() <= HEAVY_BROADCAST_ROWS
    side = F.broadcast(heavy) if small else heavy
    j = df.join(side, by, "left")
    pos = (F.col(order_col).cast("double") - F.col("_k_lo").cast("double")) / (
        F.col("_k_hi").cast("double") - F.col("_k_lo").cast("double") + F.lit(1.0))
    raw = F.floor(pos * F.col("_k_buckets"))
    b = F.least(F.greatest(raw, F.lit(0)), F.col("_k_buckets") - 1)
    if descending:
        b = F.col("_k_buckets") - 1 - b
    return j.withColumn(BUCKET_COL, F.coalesce(b.cast("int"), F.lit(0))).drop("_k_lo", "_k_hi", "_k_buckets")


def _window_agg(kind: str, value: Column, w) -> Column:
    if kind == "sum":
        return F.sum(value).over(w)
    if kind == "count":
        return F.count(value).over(w)
    if kind == "max":
        return F.max(value).over(w)
    if kind == "last":
        return F.last(value, ignorenulls=True).over(w)
    raise ValueError(f"unknown running kind {kind!r}; expected one of {KINDS}")


def running(
    df: DataFrame,
    by: list[str],
    order: list[str],
    outputs: dict[str, tuple[str, Column | str]],
    *,
    exclusive: bool = False,
) -> DataFrame:
    """Add one column per `outputs` entry `name: (kind, value)`, a running aggregate per `by` in `order`.

    `order` must be a total order within each key; its first column is the
    numeric arrival number used for bucketing.  Key columns must not be null.

    If `df` carries a bucket column (see `with_key_buckets`) the scan is
    split by it, and the carried prefixes are joined back on the same keys that
    the windows are partitioned by, so the rows move once.
    """
    end = -1 if exclusive else Window.currentRow
    if BUCKET_COL not in df.columns:
        w = Window.partitionBy(*by).orderBy(*order).rowsBetween(Window.unboundedPreceding, end)
        return df.select("*", *[_window_agg(k, _col(v), w).alias(n) for n, (k, v) in outputs.items()])

    bcol = BUCKET_COL
    staged = df
    for n, (k, v) in outputs.items():
        staged = staged.withColumn(f"_scan_v_{n}", _col(v))

    w_in = Window.partitionBy(*by, bcol).orderBy(*order).rowsBetween(Window.unboundedPreceding, end)
    inside = staged.select(
        "*", *[_window_agg(k, F.col(f"_scan_v_{n}"), w_in).alias(f"_scan_in_{n}") for n, (k, _) in outputs.items()]
    )

    # Each bucket's total is read off its last row's running value, so the
    # summary is an aggregate of the windowed rows (already partitioned by
    # key and bucket) and the input is neither re-read nor shuffled again.
    ord_struct = F.struct(*[F.col(c) for c in order])
    last_row = F.max_by(
        F.struct(*[F.col(f"_scan_in_{n}") for n in outputs], *[F.col(f"_scan_v_{n}") for n in outputs]),
        ord_struct,
    ).alias("_scan_last")
    per_bucket = inside.groupBy(*by, bcol).agg(last_row)
    totals = []
    for n, (k, _) in outputs.items():
        a, v = F.col(f"_scan_last._scan_in_{n}"), F.col(f"_scan_last._scan_v_{n}")
        if not exclusive:
            total = a
        elif k == "sum":
            total = F.when(a.isNull(), v).when(v.isNull(), a).otherwise(a + v)
        elif k == "count":
            total = F.coalesce(a, F.lit(0)) + F.when(v.isNotNull(), 1).otherwise(0)
        elif k == "max":
            total = F.greatest(a, v)
        else:
            total = F.coalesce(v, a)
        totals.append(total.alias(f"_scan_b_{n}"))
    per_bucket = per_bucket.select(*by, bcol, *totals)

    w_prev = Window.partitionBy(*by).orderBy(bcol).rowsBetween(Window.unboundedPreceding, -1)
    carried = []
    for n, (k, _) in outputs.items():
        b = F.col(f"_scan_b_{n}")
        if k in ("sum", "count"):
            carried.append(F.sum(b).over(w_prev).alias(f"_scan_p_{n}"))
        elif k == "max":
            carried.append(F.max(b).over(w_prev).alias(f"_scan_p_{n}"))
        else:
            carried.append(F.last(b, ignorenulls=True).over(w_prev).alias(f"_scan_p_{n}"))
    prefix = per_bucket.select(*by, bcol, *carried)

    # A plain equi-join on (key, bucket) keeps the windowed side where it is.
    joined = inside.join(prefix, [*by, bcol], "left")

    finals = []
    for n, (k, _) in outputs.items():
        a, p = F.col(f"_scan_in_{n}"), F.col(f"_scan_p_{n}")
        if k == "sum":
            finals.append(F.when(a.isNull(), p).when(p.isNull(), a).otherwise(a + p).alias(n))
        elif k == "count":
            finals.append((F.coalesce(a, F.lit(0)) + F.coalesce(p, F.lit(0))).alias(n))
        elif k == "max":
            finals.append(F.greatest(a, p).alias(n))
        else:
            finals.append(F.coalesce(a, p).alias(n))
    return joined.select(*[F.col(c) for c in df.columns], *finals)


def split_heavy_keys(df: DataFrame, by: list[str], order_col: str = "seq",
                     rows_per_bucket: int = ROWS_PER_BUCKET, max_rows: int | None = None) -> DataFrame:
    """`df` with buckets that split its heavy keys (see `plan_key_buckets`); unchanged if none is heavy."""
    heavy = plan_key_buckets(df, by, order_col, rows_per_bucket, max_rows=max_rows)
    return df if heavy is None else with_key_buckets(df, by, order_col, heavy)
