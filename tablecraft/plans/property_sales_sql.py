"""Specification SQL (DuckDB dialect) stating what each property-sale job returns.

Views: ``parcel_sales`` and ``housing_export_lines``. Comparisons that ignore case and
accents use lower(strip_accents(...)). The tests run these statements against the
Spark jobs.
"""

from tablecraft.plans.profile_sql import corr_pairs_sorted_sql, null_profile_sql, schema_profile_sql


def _ci(x: str) -> str:
    return f"lower(strip_accents({x}))"


SALE_DATE = """CASE WHEN regexp_full_match(SaleDate, '[A-Za-z]+ [0-9]{1,2}, [0-9]{4}')
  THEN CAST(try_strptime(SaleDate, '%B %d, %Y') AS DATE) END"""

RAW_COLUMNS = (
    "UniqueID, ParcelID, LandUse, PropertyAddress, SaleDate, SalePrice, LegalReference, SoldAsVacant, "
    "OwnerName, OwnerAddress, Acreage, TaxDistrict, LandValue, BuildingValue, TotalValue, YearBuilt, "
    "Bedrooms, FullBath, HalfBath"
)

SALE_DATE_STANDARDIZE = f"SELECT UniqueID, SaleDate, {SALE_DATE} AS DateSale FROM parcel_sales"

SALE_DATE_REJECTS = f"SELECT SaleDate, COUNT(*) AS n FROM parcel_sales WHERE ({SALE_DATE}) IS NULL GROUP BY SaleDate"

NULL_PROPERTY_ADDRESSES = f"SELECT {RAW_COLUMNS} FROM parcel_sales WHERE PropertyAddress IS NULL"

PROPERTY_ADDRESS_CANDIDATES = f"""
SELECT x.UniqueID AS x_UniqueID, x.ParcelID AS x_ParcelID, x.PropertyAddress AS x_PropertyAddress,
  y.UniqueID AS y_UniqueID, y.ParcelID AS y_ParcelID, y.PropertyAddress AS y_PropertyAddress,
  COALESCE(x.PropertyAddress, y.PropertyAddress) AS filled_address
FROM parcel_sales x JOIN parcel_sales y
  ON {_ci('x.ParcelID')} = {_ci('y.ParcelID')} AND x.UniqueID <> y.UniqueID
WHERE x.PropertyAddress IS NULL"""

PROPERTY_ADDRESS_OPTIONS = f"""
SELECT MIN(ParcelID) AS ParcelID, COUNT(*) FILTER (PropertyAddress IS NULL) AS sales_without,
  COUNT(PropertyAddress) AS sales_with, COUNT(DISTINCT PropertyAddress) AS distinct_addresses,
  (ARRAY_AGG(PropertyAddress ORDER BY UniqueID NULLS FIRST, PropertyAddress)
    FILTER (PropertyAddress IS NOT NULL))[1] AS first_address
FROM parcel_sales WHERE ParcelID IS NOT NULL
GROUP BY {_ci('ParcelID')} HAVING COUNT(*) > COUNT(PropertyAddress)"""


def _filled(source: str) -> str:
    """Rows of ``source`` with the sibling fill applied, plus was_null."""
    return f"""SELECT s.* REPLACE (COALESCE(s.PropertyAddress, d.addr) AS PropertyAddress),
    s.PropertyAddress IS NULL AS was_null
  FROM {source} s LEFT JOIN (
    SELECT {_ci('ParcelID')} AS k, arg_min(PropertyAddress, UniqueID) AS addr FROM {source}
    WHERE PropertyAddress IS NOT NULL AND ParcelID IS NOT NULL GROUP BY 1) d
  ON {_ci('s.ParcelID')} = d.k"""


PROPERTY_ADDRESS_FILL = f"SELECT {RAW_COLUMNS} FROM ({_filled('parcel_sales')})"

ADDRESS_FILL_COVERAGE = f"""
WITH f AS ({_filled('parcel_sales')})
SELECT COUNT(*) AS sale_rows, COUNT(*) FILTER (WHERE was_null) AS null_before,
  COUNT(*) FILTER (WHERE PropertyAddress IS NULL) AS null_after,
  COUNT(*) FILTER (WHERE was_null) - COUNT(*) FILTER (WHERE PropertyAddress IS NULL) AS filled,
  COUNT(DISTINCT {_ci('ParcelID')}) FILTER (WHERE PropertyAddress IS NULL) AS parcels_unfilled
FROM f"""


def _before_comma(x: str) -> str:
    return f"CASE WHEN strpos({x}, ',') = 0 THEN '' ELSE substr({x}, 1, strpos({x}, ',') - 1) END"


def _after_comma(x: str) -> str:
    return f"CASE WHEN strpos({x}, ',') = 0 THEN {x} ELSE substr({x}, strpos({x}, ',') + 1) END"


def _second_field(x: str) -> str:
    return f"CASE WHEN strpos({x}, ',') = 0 THEN {x} ELSE split_part({x}, ',', 2) END"


def _after_last_space(x: str) -> str:
    return f"string_split({x}, ' ')[-1]"


PROPERTY_ADDRESS_SPLIT = f"""
SELECT UniqueID, PropertyAddress, {_before_comma('PropertyAddress')} AS Property_Address,
  {_after_comma('PropertyAddress')} AS Property_City FROM parcel_sales"""

OWNER_ADDRESS_SPLIT = f"""
SELECT UniqueID, OwnerAddress, {_before_comma('OwnerAddress')} AS Owner_Address,
  {_second_field('OwnerAddress')} AS Owner_City, {_after_last_space('OwnerAddress')} AS Owner_State
FROM parcel_sales"""

_RECODE = f"""CASE WHEN {_ci('SoldAsVacant')} = 'y' THEN 'YES' WHEN {_ci('SoldAsVacant')} = 'n' THEN 'No'
  ELSE SoldAsVacant END"""

SOLD_AS_VACANT_RECODE = f"""
SELECT SoldAsVacant, {_RECODE} AS recoded, COUNT(*) AS n FROM parcel_sales GROUP BY SoldAsVacant"""

_NUMBERED = f"""SELECT *, CAST(ROW_NUMBER() OVER (PARTITION BY {_ci('ParcelID')}, {_ci('PropertyAddress')},
    {_ci('SaleDate')}, {_ci('SalePrice')}, {_ci('LegalReference')} ORDER BY UniqueID) AS INTEGER) AS row_num
  FROM parcel_sales"""

SALE_DUPLICATES = f"""
SELECT * FROM ({_NUMBERED}) WHERE row_num > 1 ORDER BY PropertyAddress NULLS FIRST"""

SALE_DUPLICATES_DELETE_BY_ID = f"""
SELECT {RAW_COLUMNS} FROM parcel_sales p
WHERE NOT EXISTS (SELECT 1 FROM ({_NUMBERED}) s WHERE s.row_num > 1 AND s.UniqueID = p.UniqueID)"""


def cleaned(source: str) -> str:
    """The 21-column cleaning of ``source`` (a table or subquery with the raw columns)."""
    return f"""
WITH dated AS (SELECT * EXCLUDE (SaleDate, TaxDistrict), {SALE_DATE} AS DateSale FROM {source}),
filled AS ({_filled('dated')}),
ranked AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY {_ci('ParcelID')}, {_ci('PropertyAddress')}, DateSale,
    {_ci('SalePrice')}, {_ci('LegalReference')} ORDER BY UniqueID) AS rn FROM filled)
SELECT UniqueID, ParcelID, LandUse, SalePrice, LegalReference, {_RECODE} AS SoldAsVacant, OwnerName,
  Acreage, LandValue, BuildingValue, TotalValue, YearBuilt, Bedrooms, FullBath, HalfBath, DateSale,
  {_before_comma('PropertyAddress')} AS Property_Address, {_after_comma('PropertyAddress')} AS Property_City,
  {_before_comma('OwnerAddress')} AS Owner_Address, {_second_field('OwnerAddress')} AS Owner_City,
  {_after_last_space('OwnerAddress')} AS Owner_State
FROM ranked WHERE rn = 1"""


PROPERTY_SALES_CLEANING = cleaned("parcel_sales")

CLEANED_SALES_BY_CITY = f"""
SELECT Property_City, COUNT(*) AS sales, MIN(DateSale) AS first_sale, MAX(DateSale) AS last_sale
FROM ({PROPERTY_SALES_CLEANING}) GROUP BY Property_City
ORDER BY sales DESC, Property_City NULLS FIRST"""

# Export lines: fields by regular expression, then the NULL and quote rules.
_FIELDS = """list_transform(
    regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1),
    lambda f: {'quoted': length(f) >= 2 AND starts_with(f, '"') AND ends_with(f, '"'),
          'value': CASE WHEN length(f) >= 2 AND starts_with(f, '"') AND ends_with(f, '"')
                        THEN replace(substr(f, 2, length(f) - 2), '""', '"')
                        WHEN f = '' OR f = '\\N' THEN NULL ELSE f END})"""

_DEC = "'[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)'"

_NUMERIC_POSITIONS = [1, 11, 13, 14, 15, 16, 17, 18, 19]

_DATA_LINES = f"""
lines AS (SELECT file_name, line_no,
    CASE WHEN ends_with(line, chr(13)) THEN substr(line, 1, length(line) - 1) ELSE line END AS line
  FROM housing_export_lines),
data AS (SELECT file_name, line_no, line, {_FIELDS} AS fields FROM lines WHERE line_no <> 1 AND line <> ''),
checked AS (SELECT *, CAST(len(fields) AS INTEGER) AS field_count,
    CASE WHEN len(fields) <> 19 THEN 'field_count'
         WHEN {' OR '.join(f"(fields[{p}].value IS NOT NULL AND NOT regexp_full_match(fields[{p}].value, {_DEC}))"
                           for p in _NUMERIC_POSITIONS)} THEN 'number' END AS reason
  FROM data)"""


def _typed_columns() -> str:
    names = RAW_COLUMNS.split(", ")
    out = []
    for i, n in enumerate(names, start=1):
        v = f"fields[{i}].value"
        if i == 1:
            out.append(f"CAST(TRY_CAST({v} AS DECIMAL(38, 6)) AS BIGINT) AS {n}")
        elif i in _NUMERIC_POSITIONS:
            out.append(f"CAST({v} AS FLOAT) AS {n}")
        else:
            out.append(f"{v} AS {n}")
    return ", ".join(out)


PROPERTY_SALES_CSV_LOAD = f"""
WITH {_DATA_LINES}
SELECT file_name, line_no, {_typed_columns()} FROM checked WHERE reason IS NULL"""

PROPERTY_SALES_CSV_REJECTS = f"""
WITH {_DATA_LINES}
SELECT file_name, line_no, line, field_count, reason FROM checked WHERE reason IS NOT NULL"""

EXPORT_CSV_INFERRED_SCHEMA = f"""
WITH {_DATA_LINES},
header AS (SELECT {_FIELDS} AS fields FROM (
    SELECT CASE WHEN ends_with(line, chr(13)) THEN substr(line, 1, length(line) - 1) ELSE line END AS line
    FROM housing_export_lines WHERE line_no = 1 ORDER BY file_name, line LIMIT 1)),
names AS (SELECT CAST(generate_subscripts(fields, 1) AS INTEGER) AS position, unnest(fields).value AS column_name
  FROM header),
cells AS (SELECT CAST(generate_subscripts(fields, 1) AS INTEGER) AS position, unnest(fields) AS f
  FROM checked WHERE field_count = 19),
stats AS (SELECT position, COUNT(*) FILTER (WHERE f.value IS NOT NULL) AS n,
    bool_and(f.value IS NULL OR (NOT f.quoted AND regexp_full_match(f.value, '[+-]?[0-9]+')
                                 AND TRY_CAST(f.value AS BIGINT) IS NOT NULL)) AS is_int,
    bool_and(f.value IS NULL OR (NOT f.quoted AND regexp_full_match(f.value, {_DEC}))) AS is_dec
  FROM cells GROUP BY position)
SELECT names.position, column_name,
  CASE WHEN COALESCE(n, 0) = 0 THEN 'STRING' WHEN is_int THEN 'BIGINT' WHEN is_dec THEN 'DOUBLE' ELSE 'STRING' END
    AS data_type
FROM names LEFT JOIN stats ON names.position = stats.position ORDER BY names.position"""

PROPERTY_SALES_UPSERT = f"""
WITH export AS ({PROPERTY_SALES_CSV_LOAD}),
latest AS (SELECT * FROM export WHERE UniqueID IS NOT NULL
  QUALIFY ROW_NUMBER() OVER (PARTITION BY UniqueID ORDER BY file_name DESC, line_no DESC) = 1)
SELECT {RAW_COLUMNS} FROM latest
UNION ALL
SELECT DISTINCT {RAW_COLUMNS} FROM parcel_sales p
WHERE p.UniqueID IS NOT NULL AND NOT EXISTS (SELECT 1 FROM latest l WHERE l.UniqueID = p.UniqueID)"""

PROPERTY_SALES_REFRESH = cleaned(f"({PROPERTY_SALES_UPSERT})")

# (name, is_floating) of the raw and cleaned sale columns, in table order.
RAW_SALE_COLUMNS = [(c, c in ("Acreage", "LandValue", "BuildingValue", "TotalValue", "YearBuilt", "Bedrooms",
                              "FullBath", "HalfBath")) for c in RAW_COLUMNS.split(", ")]
CLEAN_SALE_COLUMNS = [
    (c, c in ("Acreage", "LandValue", "BuildingValue", "TotalValue", "YearBuilt", "Bedrooms", "FullBath", "HalfBath"))
    for c in ["UniqueID", "ParcelID", "LandUse", "SalePrice", "LegalReference", "SoldAsVacant", "OwnerName",
              "Acreage", "LandValue", "BuildingValue", "TotalValue", "YearBuilt", "Bedrooms", "FullBath",
              "HalfBath", "DateSale", "Property_Address", "Property_City", "Owner_Address", "Owner_City",
              "Owner_State"]
]
NUMERIC_SALE_COLUMNS = [(c, fl) for c, fl in RAW_SALE_COLUMNS if fl or c == "UniqueID"]

PARCEL_SALES_NULL_PROFILE = null_profile_sql("parcel_sales", RAW_SALE_COLUMNS)

PARCEL_SALES_SCHEMA_PROFILE = schema_profile_sql("parcel_sales")

PARCEL_VALUE_CORRELATIONS = corr_pairs_sorted_sql("parcel_sales", NUMERIC_SALE_COLUMNS)

CLEANED_SALES_NULL_PROFILE = null_profile_sql(f"({PROPERTY_SALES_CLEANING})", CLEAN_SALE_COLUMNS)

SALE_PRICE_BY_YEAR = f"""
WITH c AS ({PROPERTY_SALES_CLEANING}),
p AS (SELECT year(DateSale) AS sale_year,
        CASE WHEN regexp_full_match(SalePrice, '\\$?[0-9]{{1,3}}(,?[0-9]{{3}})*')
             THEN TRY_CAST(regexp_replace(SalePrice, '[$,]', '', 'g') AS BIGINT) END AS price
      FROM c)
SELECT CAST(sale_year AS INTEGER) AS sale_year, COUNT(*) AS sales, COUNT(price) AS priced_sales,
  CAST(SUM(price) AS BIGINT) AS total_price, AVG(price) AS mean_price, MIN(price) AS min_price,
  MAX(price) AS max_price
FROM p GROUP BY sale_year ORDER BY sale_year NULLS FIRST"""

PARCEL_SALE_HISTORY = f"""
WITH c AS ({PROPERTY_SALES_CLEANING}),
p AS (SELECT ParcelID, UniqueID, DateSale,
        CASE WHEN regexp_full_match(SalePrice, '\\$?[0-9]{{1,3}}(,?[0-9]{{3}})*')
             THEN TRY_CAST(regexp_replace(SalePrice, '[$,]', '', 'g') AS BIGINT) END AS price
      FROM c WHERE DateSale IS NOT NULL),
h AS (SELECT *, LAG(DateSale) OVER w AS previous_sale_date, LAG(price) OVER w AS previous_price
      FROM p WINDOW w AS (PARTITION BY {_ci('ParcelID')} ORDER BY DateSale, UniqueID))
SELECT ParcelID, UniqueID, DateSale, price, previous_sale_date, previous_price,
  CAST(datediff('day', previous_sale_date, DateSale) AS INTEGER) AS days_since_previous,
  price - previous_price AS price_change
FROM h ORDER BY ParcelID, DateSale, UniqueID"""

PROPERTY_ADDRESS_DONORS = f"""
SELECT arg_min(ParcelID, UniqueID) AS ParcelID, COUNT(*) FILTER (PropertyAddress IS NULL) AS lacking,
  COUNT(PropertyAddress) AS having, COUNT(DISTINCT {_ci('PropertyAddress')}) AS addresses,
  arg_min(PropertyAddress, UniqueID) FILTER (WHERE PropertyAddress IS NOT NULL) AS fill_address
FROM parcel_sales GROUP BY {_ci('ParcelID')} HAVING COUNT(*) > COUNT(PropertyAddress)"""

# What stands for a missing value in an untyped read, beside an empty field.
_MARKERS = (
    "'\\N', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', "
    "'NULL', 'NaN', 'None', 'n/a', 'nan', 'null', ''"
)


def _untyped_columns() -> str:
    kinds = {p: "DOUBLE" for p in _NUMERIC_POSITIONS} | {1: "BIGINT"}
    names = RAW_COLUMNS.split(", ")
    return ", ".join(f"CAST(v[{i}] AS {kinds[i]}) AS {n}" if i in kinds else f"v[{i}] AS {n}" for i, n in enumerate(names, 1))


EXPORT_CSV_UNTYPED_LOAD = f"""
WITH {_DATA_LINES},
present AS (SELECT file_name, line_no, list_transform(fields, lambda f: CASE WHEN f.value NOT IN ({_MARKERS}) THEN f.value END) AS v
  FROM data WHERE len(fields) = 19)
SELECT file_name, line_no, {_untyped_columns()} FROM present
WHERE (v[1] IS NULL OR regexp_full_match(v[1], '[+-]?[0-9]+'))
  AND {' AND '.join(f'(v[{p}] IS NULL OR regexp_full_match(v[{p}], {_DEC}))' for p in _NUMERIC_POSITIONS[1:])}"""

PROPERTY_SALES_CHANGES = f"""
WITH b AS ({PROPERTY_SALES_CLEANING}), a AS ({PROPERTY_SALES_REFRESH}),
compared AS (SELECT COALESCE(b.UniqueID, a.UniqueID) AS UniqueID,
    CASE WHEN b.UniqueID IS NULL THEN 'added' WHEN a.UniqueID IS NULL THEN 'removed' ELSE 'changed' END AS change,
    concat_ws(',', {', '.join(f"CASE WHEN a.{c} IS DISTINCT FROM b.{c} THEN '{c}' END" for c, _ in CLEAN_SALE_COLUMNS[1:])}) AS names
  FROM b FULL JOIN a ON a.UniqueID = b.UniqueID)
SELECT UniqueID, change, CASE WHEN change = 'changed' THEN names END AS changed_columns
FROM compared WHERE change <> 'changed' OR names <> ''"""
