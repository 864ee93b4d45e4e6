"""Strict as-of history features: counts and medians of earlier closings.

For every query point (key, day) the history is the set of events of the same
key strictly before that day.  Strictness comes from a range frame ending one
day before the current row, over integer day numbers.

Scale.  Every operator first reduces to one row per distinct (key, day), so a
window partition holds at most the key's distinct days, never its rows.  The
median needs the values themselves; two exact strategies exist:

* ``window`` -- `percentile` over the range frame.  Cheap for many small keys
  (customers); for a hot key the frame re-sorts the key's values at each new
  day, which goes quadratic.
* ``bucketed`` -- exact rank selection over value ranges.  The middle ranks of
  the earlier values are known from a running count.  Each key's values are cut
  into up to `buckets` ranges of equal width on a log scale; running counts over days
  say in which range a rank lies and which rank it has there.  Only ranges that hold
  such a rank are cut once more, between their own ends, so the values left to look at
  are few at any size.  Work spreads over (key, range) groups, so a key holding a third
  of all rows is split instead of landing in one task, and no task keeps more than counts.

``split`` uses both: keys with more than `BUSY_KEY_EVENTS` events go to the value
ranges, all others to the window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from dealclock.session import checkpoint_root

DAY = "_day"
QDAY = "_qday"
#: Events from which on a key's medians are cheaper by value ranges than by a window.
BUSY_KEY_EVENTS = 5_000


def day_number(d: str | Column) -> Column:
    return F.unix_date(F.col(d) if isinstance(d, str) else d)


def _not_null(keys: list[str]) -> Column:
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return cond


def expanding_count(events: DataFrame, queries: DataFrame, keys: list[str]) -> DataFrame:
    """Number of events of the same key strictly before each query day.

    events: keys + DAY (int day); queries: keys + QDAY (int day), distinct.
    Returns keys + QDAY + n (0 when no history).
    """
    per_day = events.groupBy(*keys, DAY).agg(F.count("*").alias("_c"))
    q = queries.select(*keys, F.col(QDAY).alias(DAY), F.lit(0).cast("bigint").alias("_c"), F.lit(True).alias("_q"))
    u = per_day.withColumn("_q", F.lit(False)).unionByName(q)
    w = Window.partitionBy(*keys).orderBy(DAY).rangeBetween(Window.unboundedPreceding, -1)
    return (
        u.withColumn("n", F.coalesce(F.sum("_c").over(w), F.lit(0)))
        .filter("_q")
        .select(*keys, F.col(DAY).alias(QDAY), "n")
    )


def inclusive_running_count(rows: DataFrame, keys: list[str], day: str, past: DataFrame | None = None) -> DataFrame:
    """Rows of the same key with day <= each distinct day (self and peers included).

    Returns keys + day + n, one row per distinct (keys, day) of `rows`.  With
    `past`, its rows are counted instead.  Null key values form their own group
    (they compare equal), as in SQL window partitions.
    """
    w = Window.partitionBy(*keys).orderBy(day).rangeBetween(Window.unboundedPreceding, 0)
    per_day = (rows if past is None else past).groupBy(*keys, day).agg(F.count("*").alias("_c"))
    if past is not None:
        per_day = per_day.unionByName(rows.select(*keys, day, F.lit(0).cast("bigint").alias("_c")).distinct())
    counted = per_day.withColumn("n", F.sum("_c").over(w))
    return (counted if past is None else counted.filter("_c = 0")).select(*keys, day, "n")


def expanding_median_window(events: DataFrame, queries: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Exact strict expanding median with a `percentile` range window."""
    ev = events.select(*keys, DAY, F.col(value).cast("double").alias("_v"), F.lit(False).alias("_q"))
    q = queries.select(*keys, F.col(QDAY).alias(DAY), F.lit(None).cast("double").alias("_v"), F.lit(True).alias("_q"))
    w = Window.partitionBy(*keys).orderBy(DAY).rangeBetween(Window.unboundedPreceding, -1)
    return (
        ev.unionByName(q)
        .withColumn("median", F.percentile("_v", 0.5).over(w))
        .filter("_q")
        .select(*keys, F.col(DAY).alias(QDAY), "median")
    )


def expanding_median_bucketed(events: DataFrame, queries: DataFrame, keys: list[str], value: str,
                              buckets: int = 64) -> DataFrame:
    """Exact strict expanding median by rank selection over value ranges."""
    values = events.select(*keys, DAY, F.col(value).cast("double").alias("_v")).filter("_v is not null")
    middle = F.array_distinct(F.array(F.floor((F.col("n") - 1) / 2), F.floor(F.col("n") / 2)))
    asks = expanding_count(values, queries, keys).filter("n > 0").select(
        *keys, QDAY, F.explode(middle).alias("_rank"))
    log = F.signum("_v") * F.log1p(F.abs("_v"))
    values, asks = _narrow(values, asks, keys, "_range", log, buckets)
    group = [*keys, "_range"]
    # written here, because the next cut reads both several times and would repeat all that is above
    checkpoint_root(events.sparkSession)
    asks = asks.checkpoint()
    values = values.join(asks.select(*group).distinct(), group, "left_semi").checkpoint()
    values, asks = _narrow(values, asks, group, "_subrange", F.col("_v"), buckets)
    group.append("_subrange")

    per_value = values.groupBy(*group, DAY, "_v").agg(F.count("*").alias("_c"))
    earlier = asks.join(per_value, group).filter(F.col(DAY) < F.col(QDAY)).groupBy(
        *group, QDAY, "_rank", "_v").agg(F.sum("_c").alias("_c"))
    ask = [*group, QDAY, "_rank"]
    upto = F.sum("_c").over(Window.partitionBy(*ask).orderBy("_v").rowsBetween(Window.unboundedPreceding, 0))
    picked = earlier.withColumn("_upto", upto).filter("_upto > _rank").groupBy(*ask).agg(F.min("_v").alias("_v"))
    median = picked.groupBy(*keys, QDAY).agg(F.avg("_v").alias("median"))
    return queries.select(*keys, QDAY).join(median, [*keys, QDAY], "left")


def _narrow(values: DataFrame, asks: DataFrame, group: list[str], part: str, scale: Column,
            buckets: int) -> tuple[DataFrame, DataFrame]:
    """Cut each group's values into ranges, numbered by `part`; give each asked rank its range and its rank there.

    Ranges are equally wide on `scale`, which grows with the value, so they keep the order of values.
    """
    ends = values.groupBy(*group).agg(F.min(scale).alias("_low"), F.max(scale).alias("_high"))
    place = F.width_bucket(scale, F.col("_low"), F.col("_high"), F.lit(buckets))  # null if all values are equal
    values = values.join(ends, group).select(*group, DAY, "_v", F.coalesce(place, F.lit(0)).alias(part))

    per_day = values.groupBy(*group, part, DAY).agg(F.count("*").alias("_c"))
    asked = asks.select(*group, QDAY).distinct().join(per_day.select(*group, part).distinct(), group).select(
        *group, part, F.col(QDAY).alias(DAY), F.lit(0).cast("bigint").alias("_c"), F.lit(True).alias("_q"))
    earlier = Window.partitionBy(*group, part).orderBy(DAY).rangeBetween(Window.unboundedPreceding, -1)
    lower = Window.partitionBy(*group, DAY).orderBy(part).rowsBetween(Window.unboundedPreceding, 0)
    counts = (
        per_day.withColumn("_q", F.lit(False)).unionByName(asked)
        .withColumn("_n", F.coalesce(F.sum("_c").over(earlier), F.lit(0))).filter("_q")
        .withColumn("_before", F.sum("_n").over(lower) - F.col("_n"))
        .select(*group, part, F.col(DAY).alias(QDAY), "_n", "_before")
    )
    local = F.col("_rank") - F.col("_before")
    asks = asks.join(counts, [*group, QDAY]).filter((local >= 0) & (local < F.col("_n"))).select(
        *group, part, QDAY, local.alias("_rank"))
    return values, asks


def expanding_median_split(events: DataFrame, queries: DataFrame, keys: list[str], value: str,
                           busy_from: int = BUSY_KEY_EVENTS, **kw) -> DataFrame:
    """Exact strict expanding median: busy keys by value ranges, all others by the window."""
    busy = events.groupBy(*keys).agg(F.count("*").alias("_n")).filter(F.col("_n") > busy_from).select(*keys)
    few = expanding_median_window(events.join(busy, keys, "left_anti"), queries.join(busy, keys, "left_anti"), keys, value)
    many = expanding_median_bucketed(events.join(busy, keys, "left_semi"), queries.join(busy, keys, "left_semi"), keys,
                                     value, **kw)
    return few.unionByName(many)


def expanding_median(events: DataFrame, queries: DataFrame, keys: list[str], value: str,
                     strategy: str = "bucketed", **kw) -> DataFrame:
    if strategy == "window":
        return expanding_median_window(events, queries, keys, value)
    if strategy == "bucketed":
        return expanding_median_bucketed(events, queries, keys, value, **kw)
    if strategy == "split":
        return expanding_median_split(events, queries, keys, value, **kw)
    raise ValueError(f"unknown strategy {strategy!r}")


def as_of_history(rows: DataFrame, keys: list[str], created: str, closed: str, value: str | None,
                  median_strategy: str = "bucketed", past: DataFrame | None = None) -> DataFrame:
    """History of each row: earlier closings of the same key, strictly before `created`.

    rows: one row per item with keys, `created` and `closed` dates and `value`;
    with `past`, closings and values come from there.
    Returns keys + `created` + n_prior (+ median_prior when `value` is given),
    one row per distinct (keys, created) whose keys are all non-null.
    """
    valid = rows.filter(_not_null(keys))
    events = (valid if past is None else past.filter(_not_null(keys))).filter(F.col(closed).isNotNull()).select(*keys, day_number(closed).alias(DAY),
                                                            *([value] if value else []))
    queries = valid.select(*keys, day_number(created).alias(QDAY)).distinct()
    out = expanding_count(events, queries, keys)
    if value:
        med = expanding_median(events, queries, keys, value, median_strategy)
        out = out.join(med, [*keys, QDAY], "left")
    out = out.withColumn(created, F.date_from_unix_date(QDAY)).drop(QDAY)
    cols = [*keys, created, F.col("n").alias("n_prior")]
    if value:
        cols.append(F.col("median").alias("median_prior"))
    return out.select(*cols)
