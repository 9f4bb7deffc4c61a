"""Jobs on daily means: climate and unusual weather per hotel, biased cells, a week's forecast and shifted sensors."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geoweave.functions.columns import calendar_day, date_part
from geoweave.operators import spatial
from geoweave.operators.latest import latest_by_key
from geoweave.plans.sql import HOTELS_CTE, READINGS_CTE
from geoweave.session import checkpointed, run_folder
from geoweave.sources.sinks import publish_table
from geoweave.sources.tables import hotels_with_id, read_table, readings


def _daily_means(obs: DataFrame) -> DataFrame:
    """geohash, day, c: the mean of all readings per cell and real calendar day."""
    r = readings(obs).select("geohash", calendar_day("wthr_date").alias("day"), "avg_tmpr_c")
    return r.where(F.col("day").isNotNull()).groupBy("geohash", "day").agg(F.avg("avg_tmpr_c").alias("c"))


def hotel_monthly_climate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hotel and month, the average, coldest and warmest day in the hotel's cell, published as a table."""
    months = _daily_means(read_table(spark, data_dir, "weather_obs")).groupBy(
        "geohash", F.date_format("day", "yyyy-MM").alias("month")).agg(
        F.count(F.lit(1)).alias("days"), F.avg("c").alias("avg_c"),
        F.min("c").alias("coldest_c"), F.max("c").alias("warmest_c"))
    hotels = latest_by_key(hotels_with_id(read_table(spark, data_dir, "hotel_list")), ["id"], "seq",
                           ["name", "country", "geohash"])
    rows = hotels.join(months, "geohash").select(
        "id", "month", "name", "country", "geohash", "days", "avg_c", "coldest_c", "warmest_c")
    return publish_table(spark, rows, "hotel_monthly_climate", run_folder(spark, "tables"))


def cell_neighbour_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much warmer each cell is than the cells that touch it, over the days on which both report.

    Every daily mean is added up at the eight cells around it, so neighbours
    meet in an aggregate and only its sums are joined back.
    """
    r = spatial.cell_grid(readings(read_table(spark, data_dir, "weather_obs")), "lat", "lng")
    points = checkpointed(r.groupBy("cell", "x", "y", date_part("wthr_date").alias("day")).agg(
        F.avg("avg_tmpr_c").alias("c")))
    around = spatial.shifted(points.select("x", "y", "day", "c"), 1, min_ring=1).groupBy("nx", "ny", "day").agg(
        F.avg("c").alias("around_c")).withColumnsRenamed({"nx": "x", "ny": "y"})
    diffs = points.join(around, ["x", "y", "day"]).select("cell", (F.col("c") - F.col("around_c")).alias("diff"))
    return diffs.groupBy(F.col("cell").alias("geohash")).agg(
        F.count("diff").alias("days"), F.avg("diff").alias("bias_c"), F.stddev_samp("diff").alias("std_c"))


def temperature_forecast(spark: SparkSession, data_dir: str, until: dt.date | None = None,
                         half_life: float = 4.0) -> DataFrame:
    """Each cell's expected mean Celsius for the seven days after `until` (default: a week before the last day).

    The forecast is the mean of the cell's daily means up to `until`, in
    which a day counts half as much as one `half_life` days later.  `last_c`
    is the cell's latest daily mean and `actual_c` what was measured, if
    anything was.
    """
    means = checkpointed(_daily_means(read_table(spark, data_dir, "weather_obs")).where(F.col("c").isNotNull()))
    if until is None:
        cut = F.date_sub(means.agg(F.max("day")).scalar(), 7)
    else:
        cut = F.lit(until)
    # Ages are counted from the cell's own latest day, so that its weight is 1 however old it is.
    known = means.where(F.col("day") <= cut).withColumn("latest", F.max("day").over(Window.partitionBy("geohash")))
    weight = F.pow(F.lit(0.5), F.datediff("latest", "day") / F.lit(half_life))
    cells = known.groupBy("geohash").agg(
        (F.sum(F.col("c") * weight) / F.sum(weight)).alias("forecast_c"), F.max_by("c", "day").alias("last_c"))
    ahead = cells.withColumn("ahead", F.explode(F.sequence(F.lit(1), F.lit(7)))).withColumn(
        "day", F.date_add(cut, F.col("ahead")))
    return ahead.join(means.withColumnRenamed("c", "actual_c"), ["geohash", "day"], "left").select(
        "geohash", "day", "forecast_c", "last_c", "actual_c")


def hotel_weather_spells(spark: SparkSession, data_dir: str, least_days: int = 3, degrees: float = 2.0) -> DataFrame:
    """Heat and cold spells at each hotel, published as a table.

    A spell is a longest run of at least `least_days` calendar days that all
    lie `degrees` or more above, or all below, the cell's norm: the mean of its
    daily means from 15 days before to 15 days after.  A day without readings ends it.
    """
    number = F.unix_date("day")
    month = Window.partitionBy("geohash").orderBy(number).rangeBetween(-15, 15)
    days = _daily_means(read_table(spark, data_dir, "weather_obs")).withColumn(
        "departure", F.round(F.col("c") - F.avg("c").over(month), 6))
    unusual = days.withColumn("kind", F.when(F.col("departure") >= degrees, "heat").when(
        F.col("departure") <= -degrees, "cold")).where(F.col("kind").isNotNull())
    # Days in a row are as far from each other as their places among the cell's days of that kind.
    place = F.row_number().over(Window.partitionBy("geohash", "kind").orderBy("day"))
    spells = unusual.withColumn("run", number - place).groupBy("geohash", "kind", "run").agg(
        F.min("day").alias("first_day"), F.max("day").alias("last_day"), F.count(F.lit(1)).alias("days"),
        F.avg("c").alias("avg_c"), F.max_by("departure", F.abs("departure")).alias("peak_c")).where(F.col("days") >= least_days)
    hotels = latest_by_key(hotels_with_id(read_table(spark, data_dir, "hotel_list")), ["id"], "seq", ["geohash"])
    rows = hotels.join(spells, "geohash").select(
        "id", "first_day", "last_day", "geohash", "kind", "days", "avg_c", "peak_c")
    return publish_table(spark, rows, "hotel_weather_spells", run_folder(spark, "tables"))


def sensor_level_shifts(spark: SparkSession, data_dir: str, least_days: int = 20, least_part: int = 5) -> DataFrame:
    """When each measuring place's readings shifted most against the other places of its cell, and by how much.

    A place's daily differences from its neighbours are cut into an earlier and
    a later part, so that both lie as close as possible to their own means.
    Places with fewer than `least_days` differences are left out.
    """
    place = ["lat", "lng", "geohash"]
    r = readings(read_table(spark, data_dir, "weather_obs")).select(
        *[(F.col(c) + F.lit(0.0)).alias(c) for c in ("lat", "lng")],  # -0 becomes 0
        "geohash", calendar_day("wthr_date").alias("day"), "avg_tmpr_c")
    means = checkpointed(r.where(F.col("day").isNotNull()).groupBy(*place, "day").agg(F.avg("avg_tmpr_c").alias("c")))
    cells = means.groupBy("geohash", "day").agg(F.sum("c").alias("total"), F.count("c").alias("places"))
    diffs = means.join(cells.where(F.col("places") > 1), ["geohash", "day"]).select(
        *place, "day", (F.col("c") - (F.col("total") - F.col("c")) / (F.col("places") - 1)).alias("diff"))

    # Around the place's own mean, the sum up to a cut says all about both parts: the later one has its opposite.
    whole, so_far = Window.partitionBy(*place), Window.partitionBy(*place).orderBy("day")
    cuts = diffs.withColumn("days", F.count("diff").over(whole)).where(F.col("days") >= least_days).withColumn(
        "off", F.col("diff") - F.avg("diff").over(whole))
    cuts = cuts.select(
        *place, "days", F.row_number().over(so_far).alias("before"), F.lead("day").over(so_far).alias("change_day"),
        F.sum("off").over(so_far.rowsBetween(Window.unboundedPreceding, 0)).alias("part"),
        F.sum(F.col("off") * F.col("off")).over(whole).alias("squares"))
    shift = -F.col("part") * F.col("days") / (F.col("before") * (F.col("days") - F.col("before")))
    cuts = cuts.where(F.col("before").between(least_part, F.col("days") - least_part)).withColumn("shift_c", shift).withColumn(
        "left", F.greatest(F.col("squares") + F.col("part") * F.col("shift_c"), F.lit(0.0)))
    best = cuts.withColumn("least", F.min("left").over(whole)).where(F.col("left") <= F.col("least") + 1e-6)
    return best.groupBy(*place, "days").agg(
        F.min_by(F.struct("change_day", "shift_c", F.sqrt(F.col("left") / F.col("days")).alias("noise_c")), "before").alias("cut")
    ).select(*place, "days", "cut.*")


def climate_zones(spark: SparkSession, data_dir: str, zones: int = 8,
                  months: tuple[str, ...] = ("2016-08", "2016-09", "2016-10"), starts: int = 6) -> DataFrame:
    """Cells grouped into at most `zones` zones of similar temperature through the season, the coldest zone first.

    A cell's profile is the mean of its daily means in each month; cells
    without readings in one of them are left out.  Of several clusterings from
    different starts, the one whose cells lie closest to their zones' centres counts.
    """
    month = F.date_format("day", "yyyy-MM")
    profiles = _daily_means(read_table(spark, data_dir, "weather_obs")).groupBy("geohash").agg(
        *[F.avg(F.when(month == m, F.col("c"))).alias(m) for m in months]).dropna()
    avg_c = sum(F.col(f"`{m}`") for m in months) / len(months)
    cells = checkpointed(VectorAssembler(inputCols=list(months), outputCol="profile").transform(profiles).select(
        "geohash", avg_c.alias("avg_c"), "profile"))
    if cells.isEmpty():
        return cells.select("geohash", F.lit(1).alias("zone"), "avg_c", F.col("avg_c").alias("zone_avg_c"))
    models = [KMeans(k=zones, featuresCol="profile", predictionCol="cluster", maxIter=50, tol=1e-6, seed=seed).fit(cells)
              for seed in range(starts)]
    placed = min(models, key=lambda model: model.summary.trainingCost).transform(cells)
    # At most `zones` rows, so one window may hold them all.
    means = placed.groupBy("cluster").agg(F.avg("avg_c").alias("zone_avg_c")).withColumn(
        "zone", F.row_number().over(Window.orderBy("zone_avg_c", "cluster")))
    return placed.join(means, "cluster").select("geohash", "zone", "avg_c", "zone_avg_c")


HOTEL_WEATHER_SPELLS_SQL = f"""
WITH {READINGS_CTE}, {HOTELS_CTE},
means AS (
  SELECT geohash, CAST(day AS DATE) AS d, avg(avg_tmpr_c) AS c FROM readings
  WHERE regexp_full_match(day, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND try_cast(day AS DATE) IS NOT NULL
  GROUP BY 1, 2
),
departures AS (
  SELECT a.geohash, a.d, a.c, round(a.c - (SELECT avg(b.c) FROM means b WHERE b.geohash = a.geohash
         AND abs(b.d - a.d) <= 15), 6) AS departure
  FROM means a
),
marked AS (
  SELECT *, CASE WHEN departure >= 2 THEN 'heat' WHEN departure <= -2 THEN 'cold' ELSE '' END AS kind FROM departures
),
starts AS (
  SELECT *, CASE WHEN lag(kind) OVER w = kind AND d - lag(d) OVER w = 1 THEN 0 ELSE 1 END AS start
  FROM marked WINDOW w AS (PARTITION BY geohash ORDER BY d)
),
numbered AS (SELECT *, sum(start) OVER (PARTITION BY geohash ORDER BY d) AS spell FROM starts),
spells AS (
  SELECT geohash, kind, min(d) AS first_day, max(d) AS last_day, count(*) AS days, avg(c) AS avg_c,
         CASE WHEN kind = 'heat' THEN max(departure) ELSE min(departure) END AS peak_c
  FROM numbered WHERE kind <> '' GROUP BY geohash, kind, spell HAVING count(*) >= 3
),
latest AS (
  SELECT * FROM hotels WHERE id <> '' QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC) = 1
)
SELECT id, first_day, last_day, geohash, kind, days, avg_c, peak_c FROM latest JOIN spells USING (geohash)
"""


HOTEL_MONTHLY_CLIMATE_SQL = f"""
WITH {READINGS_CTE}, {HOTELS_CTE},
means AS (
  SELECT geohash, CAST(day AS DATE) AS d, avg(avg_tmpr_c) AS c FROM readings
  WHERE regexp_full_match(day, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND try_cast(day AS DATE) IS NOT NULL
  GROUP BY 1, 2
),
latest AS (
  SELECT * FROM hotels WHERE id <> '' QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC) = 1
)
SELECT id, strftime(d, '%Y-%m') AS month, any_value(name) AS name, any_value(country) AS country,
       any_value(geohash) AS geohash, count(*) AS days, avg(c) AS avg_c, min(c) AS coldest_c, max(c) AS warmest_c
FROM latest JOIN means USING (geohash) GROUP BY 1, 2
"""
