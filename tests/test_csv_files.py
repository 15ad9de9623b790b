"""CSV file readers: typed load with the export rules, inferred load, and a round trip."""

from __future__ import annotations

from pyspark.sql import functions as F
from pyspark.sql.types import FloatType, LongType, StringType, StructField, StructType

from tablecraft.sources.csv_text import load_csv_inferred, load_csv_typed, parse_export_lines


def test_typed_load_field_rules(spark, tmp_path):
    # A made-up export file: header, then fields covering every NULL and quoting rule.
    path = tmp_path / "sales.csv"
    path.write_text('id,name,note,size\n1,,"",\\N\n2,NULL,"a ""q"", b",2.5\n', encoding="utf-8")
    schema = StructType(
        [
            StructField("id", LongType()),
            StructField("name", StringType()),
            StructField("note", StringType()),
            StructField("size", FloatType()),
        ]
    )
    rows = [tuple(r) for r in load_csv_typed(spark, str(path), schema).orderBy("id").collect()]
    assert rows == [(1, None, "", None), (2, "NULL", 'a "q", b', 2.5)]


def test_inferred_load_keeps_dates_as_text(spark, tmp_path):
    # Made-up film rows.
    path = tmp_path / "films.csv"
    path.write_text('name,year,released,score\nA,1980,"June 13, 1980 (X)",7.5\nB,1981,1981-02-01,6\n')
    df = load_csv_inferred(spark, str(path))
    assert dict(df.dtypes) == {"name": "string", "year": "int", "released": "string", "score": "double"}


def test_export_file_round_trip(spark, tmp_path):
    """Lines written as a file and read by the typed file reader give the parsed export rows."""
    header = ",".join(f"c{i}" for i in range(19))
    # Made-up sale lines (all good, so both readers keep every line).
    lines = [
        '1,P1,L,"1 A ST, X","April 9, 2013",100,R1,No,"O, ""N""",\\N,0.5,D,1,2,3,1990,2,1,0',
        "2,P2,L,2 B ST,TBD,$1,R2,Y,\\N,\\N,\\N,\\N,\\N,\\N,\\N,\\N,\\N,\\N,\\N",
    ]
    path = tmp_path / "export.csv"
    path.write_text("\n".join([header, *lines]) + "\n", encoding="utf-8")
    table = spark.createDataFrame(
        [("export.csv", i + 1, t) for i, t in enumerate([header, *lines])], "file_name string, line_no bigint, line string"
    )
    good, bad = parse_export_lines(table)
    assert bad.count() == 0
    schema = StructType([StructField(f.name, f.dataType) for f in good.schema.fields[2:]])
    from_file = load_csv_typed(spark, str(path), schema)
    parsed = good.drop("file_name", "line_no")
    assert parsed.exceptAll(from_file).count() == 0 and from_file.exceptAll(parsed).count() == 0
    assert from_file.filter(F.col("OwnerName") == 'O, "N"').count() == 1


def test_inferred_load_rereads_timestamps_as_text(spark, tmp_path):
    # Made-up rows whose second column looks like timestamps.
    path = tmp_path / "stamps.csv"
    path.write_text("name,seen\nA,2020-01-01 10:00:00\nB,2021-05-06 11:30:00\n")
    df = load_csv_inferred(spark, str(path))
    assert dict(df.dtypes)["seen"] == "string"
    assert [r["seen"] for r in df.orderBy("name").collect()] == ["2020-01-01 10:00:00", "2021-05-06 11:30:00"]
