"""Specification SQL (DuckDB dialect) stating what the property market jobs return.

The tests run these statements over the same tables and compare them with the Spark jobs.
"""

from tablecraft.plans.property_sales_sql import PROPERTY_SALES_CLEANING, _ci

_DIGITS = "replace(replace(SalePrice, '$', ''), ',', '')"

_DEEDS = f"""
clean AS ({PROPERTY_SALES_CLEANING}),
priced AS (SELECT *, CASE WHEN regexp_full_match({_DIGITS}, '[0-9]{{1,18}}') THEN CAST({_DIGITS} AS BIGINT) END AS price,
    COALESCE('reference ' || {_ci('LegalReference')}, 'sale ' || UniqueID) AS deed
  FROM clean),
deeds AS (SELECT MIN(UniqueID) AS UniqueID, arg_min(LegalReference, UniqueID) AS LegalReference,
    arg_min(DateSale, UniqueID) FILTER (WHERE DateSale IS NOT NULL) AS DateSale,
    arg_min(price, UniqueID) FILTER (WHERE price IS NOT NULL) AS price, COUNT(DISTINCT price) AS prices,
    COUNT(DISTINCT {_ci('ParcelID')}) AS parcels, COUNT(*) AS records
  FROM priced GROUP BY deed)"""

DEED_SALES = f"WITH {_DEEDS} SELECT * FROM deeds"

ASSESSMENT_RATIO_STUDY = f"""
WITH {_DEEDS},
assessed AS (SELECT DISTINCT UniqueID, TaxDistrict, CAST(TotalValue AS DOUBLE) AS value FROM parcel_sales),
sold AS (SELECT CAST(year(DateSale) AS INTEGER) AS year, TaxDistrict, value, price, value / price AS ratio
  FROM deeds JOIN assessed USING (UniqueID)
  WHERE parcels = 1 AND DateSale IS NOT NULL AND price > 0 AND value > 0 AND NOT isnan(value)),
medians AS (SELECT *, MEDIAN(ratio) OVER (PARTITION BY year, TaxDistrict) AS median_ratio FROM sold)
SELECT year, TaxDistrict, COUNT(*) AS sales, ANY_VALUE(median_ratio) AS median_ratio,
  AVG(abs(ratio - median_ratio)) / ANY_VALUE(median_ratio) * 100 AS dispersion,
  AVG(ratio) / (SUM(value) / SUM(price)) AS price_bias
FROM medians GROUP BY year, TaxDistrict ORDER BY year, TaxDistrict NULLS FIRST"""


def _plain(x: str) -> str:
    """Text without white space, case and accents."""
    return _ci(f"regexp_replace({x}, '\\s+', '', 'g')")


ABSENTEE_OWNERS = f"""
WITH clean AS ({PROPERTY_SALES_CLEANING}),
keyed AS (SELECT *, {_plain('ParcelID')} AS k1, {_plain('Property_Address')} AS k2, {_plain('Property_City')} AS k3 FROM clean),
owners AS (SELECT k1, k2, k3, arg_min(Property_City, UniqueID) AS city, arg_min(Property_Address, UniqueID) AS address,
    max_by({{'a': Owner_Address, 'c': Owner_City, 's': Owner_State}}, UniqueID) FILTER (WHERE Owner_Address <> '') AS o
  FROM keyed GROUP BY k1, k2, k3),
states AS (SELECT *, upper(string_split(o.s, ',')[-1]) AS state FROM owners),
kinds AS (SELECT CASE WHEN address <> '' THEN trim(upper(city)) END AS city,
    CASE WHEN {_plain('o.a')} = k2 AND {_plain('o.c')} = k3 THEN 'owner_occupied' WHEN state = 'TN' THEN 'in_state'
         WHEN regexp_full_match(state, '[A-Z]{{2}}') THEN 'out_of_state' ELSE 'unknown' END AS kind
  FROM states)
SELECT city, COUNT(*) AS properties, COUNT(*) FILTER (kind = 'owner_occupied') AS owner_occupied,
  COUNT(*) FILTER (kind = 'in_state') AS in_state, COUNT(*) FILTER (kind = 'out_of_state') AS out_of_state,
  COUNT(*) FILTER (kind = 'unknown') AS unknown,
  (COUNT(*) FILTER (kind IN ('in_state', 'out_of_state')) / NULLIF(COUNT(*) FILTER (kind <> 'unknown'), 0)) * 100
    AS absentee_percentage
FROM kinds GROUP BY city"""
