"""Comparisons over scored markets: lending momentum, neighbours, revisions and score weights."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketscope.config import DOCUMENTED_OPPORTUNITY_WEIGHTS, OpportunityWeights
from marketscope.functions.numeric import decimal_blend, round_ratio, safe_ratio, unscaled
from marketscope.operators.exploration import with_forward_targets
from marketscope.operators.growth import PEER_KEY, SERIES_KEY
from marketscope.operators.loans import gazetteer_counties
from marketscope.operators.mart import opportunity_tier_entry
from marketscope.session import store

MARKET_PERIOD = (*SERIES_KEY, "period_id")
EARTH_RADIUS_KM = 6371.0
#: The published score, and the blend described for a later version.
WEIGHT_SETS = (("published", OpportunityWeights().final), ("documented", DOCUMENTED_OPPORTUNITY_WEIGHTS.final))


def panel_ratios(staged: DataFrame) -> DataFrame:
    """Employment and wages per establishment and wages per employee; NULL unless the divisor is positive."""
    estabs, employment, wages = F.col("qtrly_estabs"), F.col("avg_monthly_employment"), F.col("total_qtrly_wages")
    return staged.select(
        *SERIES_KEY, "year", "quarter", "period_id",
        F.concat(F.col("year").cast("string"), F.lit(" Q"), F.col("quarter").cast("string")).alias("period_label"),
        safe_ratio(employment, estabs).alias("employment_per_establishment"),
        safe_ratio(wages, estabs).alias("wages_per_establishment"),
        safe_ratio(wages, employment).alias("wages_per_employee"),
    )


def top_per_state(mart: DataFrame, k: int) -> DataFrame:
    """The ``k`` rows of each state with the highest final score, numbered from 1."""
    order = [F.col("final_opportunity_score").desc_nulls_last(), "county_fips", "qcew_industry_code"]
    place = F.row_number().over(Window.partitionBy("state_fips").orderBy(*order))
    return mart.withColumn("rank_in_state", place).where(F.col("rank_in_state") <= k)


def _symmetric_change(now: Column, before: Column) -> Column:
    """``200 * (now - before) / (|now| + |before|)`` on whole numbers, to 6 places; 0 when both are 0."""
    size = F.abs(now) + F.abs(before)
    return F.when(size == 0, F.lit(0.0)).otherwise(round_ratio((now - before) * F.lit(200), size, 6))


def lending_momentum(scores: DataFrame, lending: DataFrame) -> DataFrame:
    """Whether lending speeds up in each scored market: its last four quarters against the four before.

    Scored quarters and lending quarters are laid on one time line per market, so a range of quarters
    sums what was lent in it and quarters without loans count as 0. Sums are NULL, and the score is 50,
    where the eight quarters reach beyond the quarters that have any lending.
    """
    nothing = F.lit(0).cast("decimal(38,2)")
    asked = scores.select(*MARKET_PERIOD).distinct().withColumns({
        "_loans": F.lit(0).cast("bigint"), "_gross": nothing, "_asked": F.lit(True)})
    lent = lending.select(
        *MARKET_PERIOD, F.col("sba_loan_count").alias("_loans"),
        F.coalesce("sba_gross_approval_amount", nothing).alias("_gross"), F.lit(False).alias("_asked"))
    line = Window.partitionBy(*SERIES_KEY).orderBy("period_id")
    now, before = line.rangeBetween(-3, 0), line.rangeBetween(-7, -4)
    first, last = lending.agg(F.min("period_id")).scalar(), lending.agg(F.max("period_id")).scalar()
    known = (F.col("period_id") - 7 >= first) & (F.col("period_id") <= last)
    sums = {
        f"{name}{suffix}": F.coalesce(F.sum(f"_{name}").over(frame), F.lit(0)).cast(kind)
        for name, kind in (("loans", "bigint"), ("gross", "decimal(38,2)"))
        for suffix, frame in (("_4q", now), ("_prev_4q", before))
    }
    df = asked.unionByName(lent).withColumns(sums).where("_asked")
    df = df.withColumn("_known", F.coalesce(known, F.lit(False)))
    df = df.withColumns({name: F.when(F.col("_known"), F.col(name)) for name in sums})
    df = df.withColumns({
        "loan_change": _symmetric_change(F.col("loans_4q"), F.col("loans_prev_4q")),
        "gross_change": _symmetric_change(unscaled(F.col("gross_4q"), 2), unscaled(F.col("gross_prev_4q"), 2)),
    })
    df = df.withColumns({name: F.when(F.col("_known"), F.col(name)) for name in ("loan_change", "gross_change")})
    peers = Window.partitionBy(*PEER_KEY, "_known")
    others = F.count(F.lit(1)).over(peers) - 1

    def percent_rank(name: str) -> Column:
        return F.try_divide(F.lit(100.0) * (F.rank().over(peers.orderBy(name)) - 1), others)

    blend = F.lit(0.6) * percent_rank("loan_change") + F.lit(0.4) * percent_rank("gross_change")
    score = F.when(F.col("_known"), F.coalesce(blend, F.lit(50.0))).otherwise(F.lit(50.0))
    return df.withColumn("lending_momentum_score", score).select(
        *MARKET_PERIOD, "loans_4q", "loans_prev_4q", "gross_4q", "gross_prev_4q", "loan_change", "gross_change",
        "lending_momentum_score")


def _distance_km(lat: Column, lon: Column, other_lat: Column, other_lon: Column) -> Column:
    """Great-circle distance of points given in radians."""
    half = F.pow(F.sin((other_lat - lat) / 2), 2) + F.cos(lat) * F.cos(other_lat) * F.pow(F.sin((other_lon - lon) / 2), 2)
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.sqrt(F.least(half, F.lit(1.0))))


def measured_neighbors(points: DataFrame, k: int) -> DataFrame:
    """Distances from each market to others of its sector, its ``k`` nearest among them.

    Points that follow one another on a curve through the map lie close together, so the distance to
    the k-th of a point's companions there bounds its search. It then measures only the points in
    the cells that this reach touches, at most eight of a cubic grid whose cells are about as large.
    """
    market = ("qcew_industry_code", "county_fips")
    at = F.col("at")

    def km_to(other: Column) -> Column:
        return _distance_km(at["lat"], at["lon"], other["lat"], other["lon"])

    def curve_digits(angle: Column) -> Column:
        # Binary digits read in base 4 leave room for those of the other angle in between.
        return F.conv(F.bin(F.floor((angle + F.lit(math.pi)) * F.lit(2.0**17))), 4, 10).cast("bigint")

    curve = Window.partitionBy("qcew_industry_code").orderBy(
        curve_digits(at["lat"]) * 2 + curve_digits(at["lon"]), "county_fips").rowsBetween(-k, k)
    companions = F.array_sort(F.transform("_companions", km_to))  # the first is the point itself
    # A few metres more than the bound, for rounding; without k companions, the whole earth.
    reach = F.coalesce(F.get(companions, F.lit(k)) / F.lit(EARTH_RADIUS_KM) + F.lit(1e-6), F.lit(4.0))
    axes = F.array(F.cos(at["lat"]) * F.cos(at["lon"]), F.cos(at["lat"]) * F.sin(at["lon"]), F.sin(at["lat"]))
    searches = (
        points.withColumn("_companions", F.collect_list("at").over(curve))
        .select(*market, "at", axes.alias("_axes"), reach.alias("_reach"))
        .withColumn("_level", F.greatest(F.floor(F.log2(F.lit(2.0) / F.col("_reach"))), F.lit(0)).cast("int"))
    )

    def cell(shift, axis: int) -> Column:
        """Cells of level n have sides of 4 / 2**n earth radii, so level 0 is one cell."""
        place = F.least(F.greatest(F.col("_axes")[axis] + shift, F.lit(-1.0)), F.lit(1.0))
        return F.floor((place + 1) * F.pow(F.lit(2.0), F.col("_level") - 2))

    sides = (-F.col("_reach"), F.col("_reach"))
    touched = F.array_distinct(F.array(*[
        F.struct(cell(x, 0).alias("x"), cell(y, 1).alias("y"), cell(z, 2).alias("z")) for x in sides for y in sides for z in sides]))
    # Of counties at one place, only the first k + 1 can be among anyone's k nearest.
    same_place = Window.partitionBy("qcew_industry_code", "at").orderBy("county_fips")
    levels = searches.select("qcew_industry_code", "_level").distinct()
    held = (
        points.withColumn("_place", F.row_number().over(same_place)).where(F.col("_place") <= k + 1)
        .withColumn("_axes", axes).join(F.broadcast(levels), "qcew_industry_code")
        .select("qcew_industry_code", "_level", F.struct(*[cell(0.0, i).alias(n) for i, n in enumerate("xyz")]).alias("_cell"),
                F.col("county_fips").alias("_county"), F.col("at").alias("_at"), "score")
    )
    return (
        searches.select(*market, "at", "_level", F.explode(touched).alias("_cell"))
        .join(held, ["qcew_industry_code", "_level", "_cell"]).where(F.col("_county") != F.col("county_fips"))
        .select(*market, km_to(F.col("_at")).alias("km"), F.col("_county").alias("county"), "score")
    )


def neighbor_comparison(latest: DataFrame, gazetteer: DataFrame, k: int = 5) -> DataFrame:
    """Each market's final score against the same sector in its ``k`` nearest counties."""
    markets = latest.groupBy("county_fips", "qcew_industry_code").agg(
        F.max("final_opportunity_score").alias("final_opportunity_score"))
    places = (
        gazetteer_counties(gazetteer, "intptlat", "intptlong")
        .where("intptlat BETWEEN -90 AND 90 AND intptlong BETWEEN -180 AND 180")
        .groupBy("county_fips")
        .agg(F.min_by(F.struct(F.radians("intptlat").alias("lat"), F.radians("intptlong").alias("lon")), "geoid").alias("at"))
    )
    points = store(markets.join(F.broadcast(places), "county_fips").withColumnRenamed("final_opportunity_score", "score"), "market-places")
    market = ["county_fips", "qcew_industry_code"]
    place = F.row_number().over(Window.partitionBy(*market).orderBy("km", "county"))
    near = measured_neighbors(points, k).withColumn("_place", place).where(F.col("_place") <= k).groupBy(*market).agg(
        F.array_sort(F.collect_list(F.struct("km", "county", "score"))).alias("near"))
    df = markets.join(near, market, "left")
    df = df.withColumn("near", F.coalesce("near", F.array().cast("array<struct<km:double,county:string,score:double>>")))
    own, nearest = F.col("final_opportunity_score"), F.try_element_at("near", F.lit(1))
    total = F.aggregate("near", F.lit(0.0), lambda acc, p: acc + p["score"])
    df = df.withColumn("neighbor_mean_score", F.try_divide(total, F.size("near")))
    return df.select(
        "county_fips", "qcew_industry_code", own, F.size("near").alias("neighbor_count"),
        nearest["county"].alias("nearest_county_fips"), nearest["km"].alias("nearest_km"), "neighbor_mean_score",
        (own - F.col("neighbor_mean_score")).alias("score_gap"),
        F.size(F.filter("near", lambda p: p["score"] > own)).alias("neighbors_above"))


def revision_impact(before: DataFrame, after: DataFrame) -> DataFrame:
    """Markets whose establishments, wages or final score differ between two builds of the mart.

    Both builds are aggregated by market in one shuffle, so markets of either side are kept and NULL
    keys match. Of repeated rows the greatest values count, and the tier of the greatest final score.
    """
    values = ("qtrly_estabs", "total_qtrly_wages", "final_opportunity_score", "opportunity_tier")
    both = before.select(*MARKET_PERIOD, *values, F.lit("before").alias("_build")).unionByName(
        after.select(*MARKET_PERIOD, *values, F.lit("after").alias("_build")))
    numbers = (("estabs", "qtrly_estabs"), ("wages", "total_qtrly_wages"), ("final_score", "final_opportunity_score"))
    aggs = []
    for build in ("before", "after"):
        mine = F.col("_build") == build
        aggs += [F.max(F.when(mine, F.col(col))).alias(f"{name}_{build}") for name, col in numbers]
        aggs += [
            F.max_by("opportunity_tier", F.when(mine, F.col("final_opportunity_score"))).alias(f"tier_{build}"),
            F.count(F.when(mine, F.lit(1))).alias(f"_rows_{build}"),
        ]
    df = both.groupBy(*MARKET_PERIOD).agg(*aggs)

    def differs(name: str) -> Column:
        return ~F.col(f"{name}_before").eqNullSafe(F.col(f"{name}_after"))

    revised = differs("estabs") | differs("wages")
    change = (
        F.when(F.col("_rows_before") == 0, "added").when(F.col("_rows_after") == 0, "removed")
        .when(revised, "revised").otherwise("score_only")
    )
    return df.where(revised | differs("final_score")).select(
        *MARKET_PERIOD, change.alias("change"),
        *[f"{name}_{build}" for name in ("estabs", "wages", "final_score", "tier") for build in ("before", "after")],
        F.coalesce(F.col("tier_before") != F.col("tier_after"), F.lit(False)).alias("tier_changed"))


def _centered_rank(group: list, value: str) -> Column:
    """Average rank of ``value`` within ``group``, less the group's mean rank."""
    ties = F.count(F.lit(1)).over(Window.partitionBy(*group, value))
    rank = F.rank().over(Window.partitionBy(*group).orderBy(value)) + (ties - 1) / F.lit(2.0)
    return rank - (F.count(F.lit(1)).over(Window.partitionBy(*group)) + 1) / F.lit(2.0)


def _correlation(x: str, y: str, rows: str | None = None) -> Column:
    """Correlation of two centered columns over the rows flagged by ``rows`` (default: all); NULL without variance."""
    def total(a, b):
        product = F.col(a) * F.col(b)
        return F.sum(F.when(F.col(rows), product) if rows else product)

    return F.try_divide(total(x, y), F.sqrt(total(x, x)) * F.sqrt(total(y, y)))


def weight_comparison(mart: DataFrame, top: int = 25) -> DataFrame:
    """Rankings, tiers and later growth per quarter under each set of score weights.

    A quarter holds at most one market per county code and sector, which bounds its windows.
    """
    scored = F.array(*[
        F.struct(F.lit(name).alias("weight_set"), decimal_blend([(F.col(c), w) for c, w in weights], 50.0).alias("score"))
        for name, weights in WEIGHT_SETS
    ])
    published = decimal_blend([(F.col(c), w) for c, w in WEIGHT_SETS[0][1]], 50.0)
    df = with_forward_targets(mart).select(*MARKET_PERIOD, "next4_pct", published.alias("published"), F.inline(scored))
    group = ["weight_set", "period_id"]
    later = [*group, "_later"]

    def place(score: str) -> Column:
        return F.row_number().over(Window.partitionBy(*group).orderBy(F.col(score).desc(), *SERIES_KEY))

    df = df.withColumn("_later", F.col("next4_pct").isNotNull()).withColumns({
        "_place": place("score"), "_published_place": place("published"),
        "_rank": _centered_rank(group, "score"), "_published_rank": _centered_rank(group, "published"),
        "_later_rank": _centered_rank(later, "score"), "_growth_rank": _centered_rank(later, "next4_pct"),
    })
    market = F.struct(*SERIES_KEY)
    shared = F.array_intersect(
        F.collect_set(F.when(F.col("_place") <= top, market)), F.collect_set(F.when(F.col("_published_place") <= top, market)))
    return df.groupBy(*group).agg(
        F.count(F.lit(1)).alias("markets"),
        F.count(F.when(F.col("score") >= 70, F.lit(1))).alias("high_or_better"),
        F.avg("score").alias("mean_score"),
        F.count(F.when(opportunity_tier_entry(F.col("score"), 1) != opportunity_tier_entry(F.col("published"), 1), F.lit(1))).alias("tier_changes"),
        F.size(shared).alias("top25_shared"),
        _correlation("_rank", "_published_rank").alias("spearman_published"),
        _correlation("_later_rank", "_growth_rank", "_later").alias("spearman_next4"),
    )
