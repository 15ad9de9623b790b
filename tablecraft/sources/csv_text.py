"""CSV reading: Spark's file reader for plain files, and a line parser for exports held as rows.

Export files arrive as one row per line (file_name, line_no, line). Each line is split
into fields with one regular expression and higher-order functions, all JVM-side, so
parsing is a narrow projection over any number of files with no shuffle. Bad lines are
kept with a reason instead of failing the load.

Field rules: comma-separated; a field enclosed in double quotes may hold commas and a
doubled quote stands for one quote; an unquoted empty field and ``\\N`` are NULL; a
quoted empty field is ''. Text is kept exactly as written.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, FloatType, LongType, StringType, StructField, StructType

from tablecraft.functions.util import quote

# One field per match, each led by a comma (the line is given a leading comma first).
# Possessive quantifiers keep long quoted fields from exhausting the stack. A quoted part that
# something follows before the next comma isn't a quoted field and stays as written.
FIELD_PATTERN = r',("[^"]*+(?:""[^"]*+)*+"(?=,|$)|[^,]*)'
# Optionally signed integer and plain decimal number.
INTEGER_PATTERN = r"^[+-]?[0-9]+$"
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
# The NULL marker of the exports.
NULL_MARKER = "\\N"

# What stands for a missing value in a file that is read without declared types.
MISSING_MARKERS = [
    "", "\\N", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA",
    "NULL", "NaN", "None", "n/a", "nan", "null",
]

# The declared 19-column sale layout, bound to the fields by position.
SALE_SCHEMA = StructType(
    [
        StructField("UniqueID", LongType()),
        StructField("ParcelID", StringType()),
        StructField("LandUse", StringType()),
        StructField("PropertyAddress", StringType()),
        StructField("SaleDate", StringType()),
        StructField("SalePrice", StringType()),
        StructField("LegalReference", StringType()),
        StructField("SoldAsVacant", StringType()),
        StructField("OwnerName", StringType()),
        StructField("OwnerAddress", StringType()),
        StructField("Acreage", FloatType()),
        StructField("TaxDistrict", StringType()),
        StructField("LandValue", FloatType()),
        StructField("BuildingValue", FloatType()),
        StructField("TotalValue", FloatType()),
        StructField("YearBuilt", FloatType()),
        StructField("Bedrooms", FloatType()),
        StructField("FullBath", FloatType()),
        StructField("HalfBath", FloatType()),
    ]
)


def load_csv_typed(spark: SparkSession, path: str, schema: StructType, null_value: str = NULL_MARKER) -> DataFrame:
    """Read CSV files into a declared schema, skipping one header line per file.

    Quotes are doubled inside quoted fields, so ``escape`` is the quote itself.
    """
    return spark.read.csv(
        path, schema=schema, header=True, quote='"', escape='"', nullValue=null_value, mode="FAILFAST"
    )


def load_csv_inferred(spark: SparkSession, path: str, missing: Sequence[str] = MISSING_MARKERS) -> DataFrame:
    """Read CSV files with names from the header and inferred types; dates stay text.

    Fields that are empty or one of the markers in ``missing`` are NULL, so a column of numbers
    with gaps stays numeric. The reader knows a single marker only, so columns that it takes
    for text are looked at once more without the others.

    When the reader infers a date or timestamp column, the files are read with the
    inferred schema except that column as text, so it keeps its original spelling.
    """
    read = spark.read.option("preferDate", "false").option("escape", '"').option("header", True)
    found = read.csv(path, inferSchema=True)
    temporal = {"date", "timestamp", "timestamp_ntz"}
    if any(f.dataType.typeName() in temporal for f in found.schema.fields):
        kept = [StructField(f.name, StringType() if f.dataType.typeName() in temporal else f.dataType) for f in found.schema]
        found = read.csv(path, schema=StructType(kept))
    present = {}
    for f in found.schema.fields:
        c = F.col(quote(f.name))
        if isinstance(f.dataType, StringType):
            present[f.name] = F.when(~c.isin(*missing), c)
        elif f.dataType.typeName() in ("double", "float"):
            present[f.name] = F.when(~F.isnan(c), c)
    text = [f.name for f in found.schema.fields if isinstance(f.dataType, StringType)]
    if text:
        fits = lambda c: c.rlike(INTEGER_PATTERN) & c.try_cast("bigint").isNotNull()
        whole = [F.bool_and(F.when(present[n].isNotNull(), fits(present[n]))) for n in text]
        decimal = [F.bool_and(present[n].rlike(DECIMAL_PATTERN)) for n in text]
        checks = found.agg(F.array(*whole).alias("whole"), F.array(*decimal).alias("decimal")).first()
        for name, is_whole, is_decimal in zip(text, checks["whole"], checks["decimal"]):  # NULL if there is no value
            if is_whole or is_decimal:
                present[name] = present[name].try_cast("bigint" if is_whole else "double")
    return found.select(*[present.get(c, F.col(quote(c))).alias(c) for c in found.columns])


def split_csv_fields(line: Column) -> Column:
    """array<struct<quoted, value>> of the fields of a CSV line (NULL rules applied)."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(FIELD_PATTERN), 1)

    def field(f: Column) -> Column:
        quoted = (F.length(f) >= 2) & f.startswith('"') & f.endswith('"')
        inner = F.replace(f.substr(F.lit(2), F.length(f) - 2), F.lit('""'), F.lit('"'))
        value = F.when(quoted, inner).when((f == "") | (f == NULL_MARKER), F.lit(None)).otherwise(f)
        return F.struct(quoted.alias("quoted"), value.alias("value"))

    return F.transform(raw, field)


def export_data_lines(lines: DataFrame) -> DataFrame:
    """Data lines of the exports: trailing CR removed, header (line 1) and blank lines dropped.

    Adds ``fields`` (see ``split_csv_fields``) and ``field_count``.
    """
    text = F.when(F.col("line").endswith("\r"), F.expr("substr(line, 1, length(line) - 1)")).otherwise(F.col("line"))
    cleaned = lines.select("file_name", "line_no", text.alias("line"))
    data = cleaned.filter((F.col("line_no") != 1) & (F.col("line") != ""))
    fields = split_csv_fields(F.col("line"))
    return data.select("file_name", "line_no", "line", fields.alias("fields")).withColumn(
        "field_count", F.size("fields").cast("int")
    )


def _is_numeric_type(t: DataType) -> bool:
    return isinstance(t, (LongType, FloatType))


def check_lines(data: DataFrame, schema: StructType = SALE_SCHEMA) -> DataFrame:
    """Add ``reason``: 'field_count', 'number' or NULL for a good line."""
    numeric_bad = F.lit(False)
    for i, f in enumerate(schema.fields):
        if _is_numeric_type(f.dataType):
            v = F.col("fields")[i]["value"]
            numeric_bad = numeric_bad | (v.isNotNull() & ~v.rlike(DECIMAL_PATTERN))
    reason = (
        F.when(F.col("field_count") != len(schema.fields), F.lit("field_count"))
        .when(numeric_bad, F.lit("number"))
    )
    return data.withColumn("reason", reason)


def _typed(value: Column, t: DataType) -> Column:
    if isinstance(t, LongType):
        return F.when(value.rlike(INTEGER_PATTERN), value.try_cast("bigint")).otherwise(
            value.try_cast("decimal(38,6)").try_cast("bigint")
        )
    if isinstance(t, FloatType):
        return value.try_cast("float")
    return value


def typed_rows(checked: DataFrame, schema: StructType = SALE_SCHEMA) -> DataFrame:
    """Good lines as typed rows: file_name, line_no, then the schema's columns."""
    good = checked.filter(F.col("reason").isNull())
    cols = [_typed(F.col("fields")[i]["value"], f.dataType).alias(f.name) for i, f in enumerate(schema.fields)]
    return good.select("file_name", "line_no", *cols)


def rejected_lines(checked: DataFrame) -> DataFrame:
    """Bad lines with the reason they were set aside."""
    return checked.filter(F.col("reason").isNotNull()).select("file_name", "line_no", "line", "field_count", "reason")


def parse_export_lines(lines: DataFrame, schema: StructType = SALE_SCHEMA) -> tuple[DataFrame, DataFrame]:
    """(good typed rows, rejected lines) of export lines under the declared schema."""
    checked = check_lines(export_data_lines(lines), schema)
    return typed_rows(checked, schema), rejected_lines(checked)


def untyped_rows(lines: DataFrame, schema: StructType = SALE_SCHEMA, missing: Sequence[str] = MISSING_MARKERS) -> DataFrame:
    """Rows of export lines as a read without declared types gives them.

    A field that is one of the markers in ``missing``, quoted or not, is NULL. The numbers of
    ``schema`` are BIGINT or DOUBLE and all other columns text as written. Lines with another
    number of fields, or with other text in a numeric column, are left out.
    """
    data = export_data_lines(lines).filter(F.col("field_count") == len(schema.fields))
    good, columns = F.lit(True), []
    for i, f in enumerate(schema.fields):
        value = F.get("fields", F.lit(i))["value"]
        value = F.when(~value.isin(*missing), value)
        if _is_numeric_type(f.dataType):
            whole = isinstance(f.dataType, LongType)
            number = F.when(value.rlike(INTEGER_PATTERN if whole else DECIMAL_PATTERN), value.try_cast("bigint" if whole else "double"))
            good = good & (value.isNull() | number.isNotNull())
            value = number
        columns.append(value.alias(f.name))
    return data.filter(good).select("file_name", "line_no", *columns)


def infer_csv_schema(lines: DataFrame, expected_fields: int | None = None) -> DataFrame:
    """(position, column_name, data_type) inferred from the values of export lines.

    Counts only lines with as many fields as the header (or ``expected_fields``). A
    column is BIGINT if every non-NULL field is an unquoted 64-bit integer, else DOUBLE
    if every one is an unquoted decimal number, else STRING (also with no value at all).
    Names come from the header of the first file by name.
    """
    header = (
        lines.filter(F.col("line_no") == 1)
        .groupBy()
        .agg(F.min(F.struct("file_name", "line")).alias("_h"))
        .select(F.regexp_replace("_h.line", "\r$", "").alias("line"))
        .select(F.posexplode(split_csv_fields(F.col("line"))).alias("pos", "field"))
        .select((F.col("pos") + 1).cast("int").alias("position"), F.col("field.value").alias("column_name"))
    )
    width = header.groupBy().agg(F.max("position").alias("_w"))
    data = export_data_lines(lines)
    if expected_fields is not None:
        data = data.filter(F.col("field_count") == expected_fields)
    else:
        data = data.join(width, data["field_count"] == width["_w"], "left_semi")
    cells = data.select(F.posexplode("fields").alias("pos", "field")).select(
        (F.col("pos") + 1).cast("int").alias("position"), "field.quoted", "field.value"
    )
    v, quoted = F.col("value"), F.col("quoted")
    present = v.isNotNull()
    is_int = ~quoted & v.rlike(INTEGER_PATTERN) & v.try_cast("bigint").isNotNull()
    is_dec = ~quoted & v.rlike(DECIMAL_PATTERN)
    stats = cells.groupBy("position").agg(
        F.count_if(present).alias("_n"),
        F.bool_and(~present | is_int).alias("_int"),
        F.bool_and(~present | is_dec).alias("_dec"),
    )
    joined = header.join(stats, "position", "left")
    data_type = (
        F.when(F.coalesce(F.col("_n"), F.lit(0)) == 0, F.lit("STRING"))
        .when(F.col("_int"), F.lit("BIGINT"))
        .when(F.col("_dec"), F.lit("DOUBLE"))
        .otherwise(F.lit("STRING"))
    )
    return joined.select("position", "column_name", data_type.alias("data_type")).orderBy("position")
