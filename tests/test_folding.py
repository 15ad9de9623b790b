"""Comparison keys must agree with the collation that they stand for, on every character."""

from __future__ import annotations

from pyspark.sql import functions as F

from tablecraft.functions.folding import _equivalents, comparison_keys
from tablecraft.functions.util import collated
from tablecraft.operators.windows import remove_duplicates
from tablecraft.plans.property_market import deeds


def classes(df, *keys):
    """The lowest id of each group of texts, for every id."""
    grouped = df.groupBy(*[k.alias(f"k{i}") for i, k in enumerate(keys)]).agg(F.collect_list("id").alias("ids"))
    return grouped.select(F.explode("ids").alias("id"), F.array_min("ids").alias("lowest"))


def test_keys_group_all_characters_as_the_collation_does(spark):
    characters = [chr(i) for i in range(0x30000) if not 0xD800 <= i < 0xE000] + [chr(i) for i in range(0xE0000, 0xE0200)]
    words = ["", None, "ss", "ae", "1 Elm St", "1 ELM\u00a0ST", "e\u0301lan", "\u00c9LAN", "Stra\u00dfe", "STRASSE", "\u041c\u0418\u0420 1", "\u043c\u0438\u0440 1", "a\nb", "A\nB", "a\n", "a"]
    texts = spark.createDataFrame(list(enumerate([*characters, *words])), "id long, text string")
    ours, collation = classes(texts, *comparison_keys("text")), classes(texts, collated("text"))
    assert ours.exceptAll(collation).take(5) == [] and ours.count() == len(characters) + len(words)


def test_texts_are_not_sorted_under_a_collation(spark):
    """Groups of plain texts are found as bytes, and a text in another script still meets its equal."""
    rows = [(3, "\u00c9lan", "1"), (2, "ELAN", "1"), (5, "\u041c\u0438\u0440", "1"), (4, "\u043c\u0418\u0440", "1"), (6, None, "1")]
    table = spark.createDataFrame(rows, "UniqueID long, LegalReference string, SalePrice string")
    kept = remove_duplicates(table, ["LegalReference", "SalePrice"], "UniqueID")
    assert sorted(r["UniqueID"] for r in kept.collect()) == [2, 4, 6]
    found = deeds(table.selectExpr("*", "LegalReference AS ParcelID", "DATE'2020-01-01' AS DateSale"))
    assert sorted((r["UniqueID"], r["parcels"], r["records"]) for r in found.collect()) == [(2, 1, 2), (4, 1, 2), (6, 0, 1)]
    for df in (kept, found):
        plan = df._jdf.queryExecution().optimizedPlan().toString()
        assert "collate(LegalReference" not in plan


def test_plans_show_the_table_of_characters_few_times(spark):
    """It has thousands of characters, and the driver keeps the text of every plan."""
    table = spark.createDataFrame([("\u00c9lan",)], "text string")
    keys = [key.alias(f"k{i}") for i, key in enumerate(comparison_keys("text"))]
    shown = table.select(*keys)._jdf.queryExecution().analyzed().toString()
    assert 0 < shown.count(_equivalents()[0][100:200]) <= 3
