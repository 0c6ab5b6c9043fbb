"""Geography: where working graduates are, matched to boundaries and gazetteer places.

Responses are always counted per place name first; only those per-name
counts (tens of rows) meet the boundary and gazetteer dimensions. The joins
leave strategy to the planner: with adaptive execution the measured size of
the small side decides whether it is broadcast, and a sort-merge join remains
the plan when it is not small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .. import codebook as cb
from ..functions import normalize_province, normalize_regency, percent_label
from .rows import cohort_condition
from .tabulate import ordered_with_total


def working(df: DataFrame) -> DataFrame:
    return df.where(cohort_condition(cb.WORKING))


def province_distribution(df: DataFrame, province: str = "province", total_label: str = "TOTAL") -> DataFrame:
    """Working graduates per province (as stored) with share, largest first, then the total."""
    counts = working(df).where(F.col(province).isNotNull()).groupBy(F.col(province).alias("province")).agg(
        F.count(F.lit(1)).alias("n"))
    return ordered_with_total(counts, "province", total_label)


def regency_distribution(df: DataFrame, province: str = "province", city: str = "city",
                         home: str = cb.HOME_PROVINCE, total_label: str = cb.HOME_TOTAL_LABEL) -> DataFrame:
    """Working graduates of the home province per city (as stored), then the home total."""
    rows = working(df).where(F.coalesce(F.col(province) == home, F.lit(False)) & F.col(city).isNotNull())
    counts = rows.groupBy(F.col(city).alias("city")).agg(F.count(F.lit(1)).alias("n"))
    return ordered_with_total(counts, "city", total_label)


def distributions(df: DataFrame, province: str = "province", city: str = "city", home: str = cb.HOME_PROVINCE,
                  province_total: str = "TOTAL", home_total: str = cb.HOME_TOTAL_LABEL) -> tuple[DataFrame, DataFrame]:
    """(``province_distribution``, ``regency_distribution``) from one count of working
    graduates per (province, city): both tables read the same aggregate, so the rows are
    scanned and deduplicated once when a job needs both."""
    pairs = working(df).where(F.col(province).isNotNull()).groupBy(
        F.col(province).alias("province"), F.col(city).alias("city")).agg(F.count(F.lit(1)).alias("n"))
    provinces = pairs.groupBy("province").agg(F.sum("n").alias("n"))
    cities = pairs.where((F.col("province") == home) & F.col("city").isNotNull()).groupBy("city").agg(
        F.sum("n").alias("n"))
    return (ordered_with_total(provinces, "province", province_total),
            ordered_with_total(cities, "city", home_total))


def province_counts(df: DataFrame, province: str = "province") -> DataFrame:
    """Working graduates per normalised province name (``name``, ``n``)."""
    norm = normalize_province(F.col(province))
    return working(df).where(norm.isNotNull()).groupBy(norm.alias("name")).agg(
        F.count(F.lit(1)).cast("bigint").alias("n"))


def regency_counts(df: DataFrame, province: str = "province", city: str = "city",
                   home: str = cb.HOME_PROVINCE) -> DataFrame:
    """Working graduates of the home province per normalised city name, re-summed per name."""
    norm = normalize_regency(F.col(city))
    rows = working(df).where(F.coalesce(F.col(province) == home, F.lit(False)) & norm.isNotNull())
    return rows.groupBy(norm.alias("name")).agg(F.count(F.lit(1)).cast("bigint").alias("n"))


def province_coverage(counts: DataFrame, boundaries: DataFrame, level: str = "province") -> DataFrame:
    """Every boundary of ``level`` with its count (0 without answers); unmatched counts are lost."""
    regions = boundaries.where(F.col("level") == level).select("ordinal", "name")
    return regions.join(counts, "name", "left").select(
        F.col("ordinal").cast("int").alias("ordinal"), "name", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"))


def complete_dimension(boundaries: DataFrame, level: str = "regency", required: str = cb.CAPITAL) -> DataFrame:
    """One row per region name (smallest ordinal wins), plus ``required`` if it is missing.

    The added row has null ordinal and geometry and ``added`` true.
    """
    regions = boundaries.where(F.col("level") == level)
    first = regions.groupBy("name").agg(F.min_by(F.struct("ordinal", "geometry"), F.col("ordinal")).alias("_r")).select(
        F.col("_r.ordinal").cast("int").alias("ordinal"), "name", F.col("_r.geometry").alias("geometry"),
        F.lit(False).alias("added"))
    wanted = boundaries.sparkSession.createDataFrame([(required,)], "name string")
    missing = wanted.join(first, "name", "left_anti").select(
        F.lit(None).cast("int").alias("ordinal"), "name", F.lit(None).cast("string").alias("geometry"),
        F.lit(True).alias("added"))
    return first.unionByName(missing)


def regency_coverage(counts: DataFrame, regions: DataFrame, total: int = 0, capital: str = cb.CAPITAL) -> DataFrame:
    """Regions with their counts (0 without answers), share of ``total`` (or, when it is 0, of
    every count, matched or not), a one-decimal label, the capital flagged and last.

    A full join of regions and counts lets one window sum all counts, matched
    or not, without a separate total job.
    """
    both = regions.select("name", F.lit(True).alias("_region")).join(
        counts.select("name", F.col("n").alias("_n")), "name", "full")
    t = F.lit(total) if total else F.coalesce(F.sum("_n").over(Window.partitionBy()), F.lit(0))
    rows = both.select("name", "_region", F.coalesce(F.col("_n"), F.lit(0)).cast("bigint").alias("n"),
                       t.cast("double").alias("_t")).where(F.col("_region"))
    share = F.when(F.col("_t") != 0, F.col("n") / F.col("_t") * 100.0).otherwise(F.lit(0.0))
    is_capital = F.col("name") == capital
    return rows.select(
        "name", "n", share.alias("share"), percent_label(share, 1).alias("label"), is_capital.alias("is_capital"),
        F.row_number().over(Window.orderBy(is_capital.cast("int"), F.desc("n"), F.asc("name"))).cast("int")
        .alias("row_order"),
    )


def geocode_exact(counts: DataFrame, gazetteer: DataFrame, name: str, level: str) -> DataFrame:
    """Coordinates of each count by exact, case-sensitive name; unmatched names are dropped."""
    return counts.select(F.col(name).alias("name"), "n").join(
        gazetteer.select("name", "lat", "lon"), "name", "inner").select(
        F.lit(level).alias("level"), "name", "n", "lat", "lon")


def _parts(side: DataFrame, other: DataFrame) -> DataFrame:
    """``side`` with every substring (``_part``) of its ``_low`` names, in lengths that ``_low`` names of ``other`` have.

    There are no more such lengths than the longest name has characters.
    """
    lengths = other.agg(F.collect_set(F.length("_low")).alias("lengths")).scalar()
    pieces = F.transform(F.sequence(F.lit(1), F.length("_low") - F.col("_size") + 1),
                         lambda i: F.substring("_low", i, F.col("_size")))
    return (side.select("*", F.explode(lengths).alias("_size")).where(F.col("_size") <= F.length("_low"))
            .select(*side.columns, F.explode(F.array_distinct(pieces)).alias("_part")))


def geocode_fuzzy(counts: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Match each count name to a gazetteer place: the exact name if listed, else the first
    listed place where either lower-cased name contains the other; else the name is dropped.

    Containment is found by equality joins: the substrings of one side, in lengths
    that names of the other side have, against the other side's whole names. Then
    ``min_by`` over ``(not exact, ordinal)`` per name keeps the best place.
    """
    places = gazetteer.select("name", "lat", "lon", "ordinal")
    c, g = counts.select("*", F.lower("name").alias("_low")), places.select("*", F.lower("name").alias("_low"))
    cols = [F.col("c.name").alias("name"), F.col("c.n").alias("n"), F.col("g.name").alias("place"),
            F.col("g.lat").alias("lat"), F.col("g.lon").alias("lon"),
            (F.col("c.name") == F.col("g.name")).alias("exact"), F.col("g.ordinal").alias("ordinal")]
    held = _parts(c, g).alias("c").join(g.alias("g"), F.col("c._part") == F.col("g._low")).select(*cols)
    holding = c.alias("c").join(_parts(g, c).alias("g"), F.col("c._low") == F.col("g._part")).select(*cols)
    best = held.unionByName(holding).groupBy("name", "n").agg(
        F.min_by(F.struct("place", "lat", "lon", "exact"), F.struct((~F.col("exact")).alias("x"), "ordinal")).alias("_b"))
    return best.select("name", "n", "_b.place", "_b.lat", "_b.lon", "_b.exact")


def density(n: Column | str = "n", within=()) -> Column:
    """Min-max density of a count over the frame (or ``within`` groups); 1 when constant."""
    n = F.col(n) if isinstance(n, str) else n
    w = Window.partitionBy(*within)
    mn, mx = F.min(n).over(w), F.max(n).over(w)
    return F.when(mx == mn, F.lit(1.0)).otherwise((n - mn).cast("double") / (mx - mn))


def ramp_colour(d: Column, low=cb.MARKER_COLOUR_LOW, high=cb.MARKER_COLOUR_HIGH, steps: int = 256) -> Column:
    """``#rrggbb`` of a density on a ``steps``-step colour ramp from ``low`` to ``high``."""
    t = F.least(F.floor(d * steps), F.lit(steps - 1)) / float(steps - 1)
    parts = [F.lpad(F.lower(F.hex(F.rint(F.lit(float(a)) + F.lit(float(b - a)) * t).cast("int"))), 2, "0")
             for a, b in zip(low, high)]
    return F.concat(F.lit("#"), *parts)


def marker_metrics(province_rows: DataFrame, regency_rows: DataFrame, matched: DataFrame) -> DataFrame:
    """Marker density, radius, label flag and colour per place, computed over every counted
    place of a level before coordinates are matched; then only ``matched`` places are kept."""
    sized = province_rows.select(F.lit("province").alias("level"), F.col("province").alias("name"), "n").unionByName(
        regency_rows.select(F.lit("regency").alias("level"), F.col("city").alias("name"), "n"))
    is_prov = F.col("level") == "province"
    d = density("n", within=["level"])
    metrics = sized.select(
        "level", "name", "n", d.alias("density"),
        (F.lit(5.0) + F.col("n") / F.when(is_prov, 5.0).otherwise(3.0)).alias("radius"),
        (F.col("n") > F.when(is_prov, 10).otherwise(5)).alias("labelled"),
    ).withColumn("colour", ramp_colour(F.col("density")))
    return metrics.join(matched.select("level", "name", "lat", "lon"), ["level", "name"], "inner").select(
        "level", "name", "n", "density", "radius", "labelled", "colour", "lat", "lon")


def bubble_scale(points: DataFrame, lo: float = 50.0, hi: float = 1000.0, constant: float = 300.0) -> DataFrame:
    """Scale matched counts to sizes between ``lo`` and ``hi``; ``constant`` when all are equal."""
    w = Window.partitionBy()
    mn, mx = F.min("n").over(w), F.max("n").over(w)
    size = F.when(mx == mn, F.lit(constant)).otherwise(
        F.lit(lo) + (F.col("n") - mn).cast("double") / (mx - mn) * F.lit(hi - lo))
    return points.select("name", "n", size.alias("size"))
