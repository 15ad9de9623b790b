"""What the cleaned sales say about the property market: deeds, price level, assessments, owners.

A deed may cover several parcels, which repeat its price and date; so everything that counts
or compares prices starts from ``deeds``. Deeds, parcels and properties are compared
ignoring letter case and accents. One of them may hold a large share of the sales: each
is reduced by aggregates that are partial on every executor, or spread over ranges.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablecraft.functions.arithmetic import percentage
from tablecraft.functions.folding import comparison_keys
from tablecraft.functions.text import whole_dollars
from tablecraft.functions.util import collated, quote
from tablecraft.operators.aggregates import first_present
from tablecraft.operators.stats import group_medians
from tablecraft.operators.windows import previous_in_group
from tablecraft.sources.tables import materialize

PROPERTY = ["ParcelID", "Property_Address", "Property_City"]


def deeds(clean: DataFrame, keep: Sequence[str] = (), single: bool = False) -> DataFrame:
    """One row per deed of the cleaned sales: those with an equal LegalReference.

    A sale without one is a deed of its own. Columns: ``UniqueID`` (the lowest), ``LegalReference``
    and the columns in ``keep`` as on that sale; ``DateSale`` and ``price`` (whole dollars), each
    from the lowest UniqueID that has one; ``prices``, the number of different prices (above 1
    when the records disagree); ``parcels``, the number of different parcels; ``records``.

    With ``single`` only the deeds of one parcel. They are those whose least and greatest parcel are
    equal, which takes one shuffle less than counting the different ones.
    """
    plain, other = comparison_keys("LegalReference")
    # Named first, as a plan repeats the whole expression wherever it shows an unnamed one.
    named = clean.withColumns({
        "_plain": plain,
        "_other": other,
        "_own": F.when(F.col("LegalReference").isNull(), F.col("UniqueID")),
        "_parcel": F.when(F.col("ParcelID").isNotNull(), F.struct(*comparison_keys("ParcelID"))),
        "_price": whole_dollars("SalePrice"),
    })
    one = F.when(F.min("_parcel") == F.max("_parcel"), 1).cast("bigint")
    grouped = named.groupBy("_plain", "_other", "_own").agg(
        F.min(F.struct("UniqueID", "LegalReference", *map(quote, keep))).alias("_first"),
        first_present("DateSale", "UniqueID").alias("DateSale"),
        first_present("_price", "UniqueID").alias("price"),
        F.count_distinct("_price").alias("prices"),
        (one if single else F.count_distinct("_parcel")).alias("parcels"),
        F.count("*").alias("records"),
    )
    grouped = grouped.filter("parcels = 1") if single else grouped
    kept = [F.col(f"_first.{quote(c)}").alias(c) for c in keep]
    return grouped.select("_first.UniqueID", "_first.LegalReference", "DateSale", "price", "prices", "parcels", "records", *kept)


def single_property_deeds(clean: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """The deeds whose price is that of one parcel on one day."""
    return deeds(clean, keep, single=True).filter("DateSale IS NOT NULL AND price > 0")


def _property_key() -> Column:
    """A property's parcel and address without white space, to be compared ignoring case and accents."""
    # No part holds a line feed once white space is gone. A missing part differs from an empty one.
    parts = [F.coalesce(F.concat(F.lit("\n"), F.regexp_replace(c, r"\s+", "")), F.lit("")) for c in PROPERTY]
    return F.concat_ws("\n", *parts)


def property_deeds(clean: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """The deeds of one parcel with an address: UniqueID, DateSale, price, ``keep`` and ``property``, their key."""
    columns = list(dict.fromkeys([*PROPERTY, *keep]))
    found = single_property_deeds(clean, columns).filter(F.col("Property_Address").isNotNull())
    return found.select("UniqueID", "DateSale", "price", _property_key().alias("property"), *map(quote, keep))


def yearly_levels(pairs: Iterable[tuple[int, int, int, float]]) -> dict[int, float | None]:
    """The level of each year that fits the pairs (earlier year, later year, how many, sum of log changes) best.

    Least squares over all pairs, with the earliest year at 0. All levels are missing if the
    pairs don't connect the years, as then several choices fit equally well.
    """
    pairs = list(pairs)
    years = sorted({y for earlier, later, *_ in pairs for y in (earlier, later)})
    place = {y: i for i, y in enumerate(years)}
    links, changes = np.zeros((len(years), len(years))), np.zeros(len(years))
    for earlier, later, n, change in pairs:
        a, b = place[earlier], place[later]
        links[[a, b], [a, b]] += n
        links[[a, b], [b, a]] -= n
        changes[b] += change
        changes[a] -= change
    reached, size = set(years[:1]), -1
    while len(reached) > size:
        size = len(reached)
        reached |= {y for earlier, later, *_ in pairs if reached & {earlier, later} for y in (earlier, later)}
    if size < len(years):
        return dict.fromkeys(years)
    levels = np.linalg.solve(links[1:, 1:], changes[1:]) if len(years) > 1 else []
    return dict(zip(years, [0.0, *map(float, levels)]))


def price_index(property_sales: DataFrame) -> DataFrame:
    """(year, price_index, pairs) from each property's neighbouring sales in different years.

    ``property_sales`` is the result of ``property_deeds``. The first year is 100. Spark adds up the
    pairs by their two years; that table has a row for each pair of years, and the levels are
    solved from it on the driver.
    """
    sales = property_sales.select("property", "UniqueID", "DateSale", "price")
    paired = previous_in_group(sales, "property", ["DateSale", "UniqueID"], ["DateSale", "price"])
    years = [F.year("previous_DateSale").alias("earlier"), F.year("DateSale").alias("later")]
    change = F.log(F.col("price") / F.col("previous_price"))
    sums = paired.filter(years[0] < years[1]).groupBy(*years).agg(F.count("*").alias("n"), F.sum(change).alias("change"))
    sums = [tuple(r) for r in sums.collect()]
    rows = [
        (year, None if level is None else 100 * float(np.exp(level)), sum(n for a, b, n, _ in sums if year in (a, b)))
        for year, level in yearly_levels(sums).items()
    ]
    return property_sales.sparkSession.createDataFrame(rows, "year int, price_index double, pairs long").orderBy("year")


def current_values(property_sales: DataFrame, index: DataFrame) -> DataFrame:
    """Each property's last sale, with its price carried forward to the latest year of the ``index``.

    ``property_sales`` is the result of ``property_deeds`` that keeps the parcel, address and
    TotalValue. ``current_value`` is missing if a year's index is.
    """
    last = property_sales.groupBy(collated("property").alias("_property")).agg(
        F.max(F.struct("DateSale", "UniqueID", "price", *PROPERTY, "TotalValue")).alias("_last")
    )
    latest = F.lit(index.agg(F.max_by("price_index", "year")).first()[0]).cast("double")
    levels = index.select(F.col("year").alias("_year"), F.col("price_index").alias("_then"))
    sold = last.select("_last.*").join(F.broadcast(levels), F.year("DateSale") == F.col("_year"), "left")  # a row for each year
    value = F.col("price") * latest / F.col("_then")
    return sold.select("UniqueID", *PROPERTY, "DateSale", "price", "TotalValue", value.alias("current_value"))


def assessment_ratios(clean: DataFrame) -> DataFrame:
    """How the assessed values compare with the prices paid, per sale year and tax district.

    ``clean`` must have kept TaxDistrict. Columns: ``sales``; ``median_ratio`` of assessed value to
    price; ``dispersion``, the mean distance from it in percent of it; ``price_bias``, the mean
    ratio over that of the sums (above 1 when dear properties are assessed low).
    """
    sold = single_property_deeds(clean, ["TotalValue", "TaxDistrict"]).filter("TotalValue > 0 AND NOT isnan(TotalValue)")
    group = ["year", "TaxDistrict"]
    value = F.col("TotalValue").cast("double")
    sold = sold.select(F.year("DateSale").alias("year"), "TaxDistrict", value.alias("value"), "price", (value / F.col("price")).alias("ratio"))
    sold = materialize(sold, "assessed-deeds")  # read for the medians and again for the distance from them
    medians = group_medians(sold, group, "ratio", "median_ratio")
    medians = medians.select(F.col("year").alias("_year"), F.col("TaxDistrict").alias("_district"), "median_ratio")
    joined = sold.join(medians, (F.col("year") == F.col("_year")) & F.col("TaxDistrict").eqNullSafe(F.col("_district")))
    away = F.abs(F.col("ratio") - F.col("median_ratio"))
    return joined.groupBy(*group).agg(
        F.count("*").alias("sales"),
        F.first("median_ratio").alias("median_ratio"),
        (F.avg(away) / F.first("median_ratio") * 100).alias("dispersion"),
        (F.avg("ratio") / (F.sum("value") / F.sum("price"))).alias("price_bias"),
    ).orderBy("year", F.asc_nulls_first("TaxDistrict"))


def absentee_owners(clean: DataFrame, home_state: str = "TN") -> DataFrame:
    """Properties per city by where their owners live.

    A property's owner is that of its highest UniqueID with an owner address. Columns: ``city`` (in
    capitals), ``properties``, then those ``owner_occupied``, ``in_state``, ``out_of_state`` and ``unknown``,
    and ``absentee_percentage``, the share of known owners who live elsewhere.
    """
    owner = F.when(F.col("Owner_Address") != "", F.struct("UniqueID", "Owner_Address", "Owner_City", "Owner_State"))
    found = clean.groupBy(collated(_property_key()).alias("_property")).agg(
        F.max(owner).alias("owner"), F.min(F.struct("UniqueID", "Property_Address", "Property_City")).alias("home")
    )
    same = lambda part: collated(F.regexp_replace(f"owner.Owner_{part}", r"\s+", "")) == collated(
        F.regexp_replace(f"home.Property_{part}", r"\s+", "")
    )
    state = F.upper(F.substring_index("owner.Owner_State", ",", -1))
    kind = (
        F.when(same("Address") & same("City"), "owner_occupied")
        .when(state == home_state, "in_state")
        .when(state.rlike(r"^[A-Z]{2}\z"), "out_of_state")
        .otherwise("unknown")
    )
    city = F.when(F.col("home.Property_Address") != "", F.trim(F.upper("home.Property_City")))
    kinds = ["owner_occupied", "in_state", "out_of_state", "unknown"]
    counted = found.select(city.alias("city"), kind.alias("kind")).groupBy("city").agg(
        F.count("*").alias("properties"), *[F.count_if(F.col("kind") == k).alias(k) for k in kinds]
    )
    absent = percentage(F.col("in_state") + F.col("out_of_state"), F.col("properties") - F.col("unknown"))
    return counted.withColumn("absentee_percentage", absent)
