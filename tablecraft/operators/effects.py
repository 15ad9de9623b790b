"""What each of several names on a row adds to a value, when the names occur together."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablecraft.functions.util import quote
from tablecraft.sources.tables import materialize


def joint_effects(
    df: DataFrame, roles: Sequence[str], y: str, penalty: float = 5.0, tolerance: float = 1e-11, most_steps: int = 500
) -> DataFrame:
    """One effect for each name in the columns ``roles``: role, name, rows and effect.

    The effects minimise the squared distances between ``y`` and the sum of a row's effects,
    plus ``penalty`` times the squared effects. A NULL name has no effect, rows with a NULL
    ``y`` take no part, and the same name in two columns counts as two.

    The effect of a name with a single row follows from the others on that row. So these names are
    left out at first, for which their rows weigh less, and get their effects at the end. The
    names with several rows are solved by conjugate gradients, scaled by their rows' weights,
    until the remaining error is ``tolerance`` of the first one. Each step sends the names'
    values to their rows and the rows' sums back; the names' state is stored in between, and
    only three sums reach the driver. Raises ArithmeticError if ``most_steps`` don't suffice.
    """
    names = F.array(*[F.struct(F.lit(r).alias("role"), F.col(quote(r)).alias("name")) for r in roles])
    rows = df.filter(F.col(quote(y)).isNotNull()).select(F.col(quote(y)).cast("double").alias("y"), names.alias("names"))
    rows = materialize(rows.withColumn("row", F.monotonically_increasing_id()), "effect-rows")
    cells = rows.select("row", "y", F.inline("names")).filter(F.col("name").isNotNull())
    names = materialize(
        cells.groupBy("role", "name").agg(F.count(F.lit(1)).alias("rows")).withColumn("id", F.monotonically_increasing_id()),
        "effect-names",
    )
    lone = (F.col("rows") == 1) & F.lit(penalty > 0)
    on_row = cells.join(names, ["role", "name"]).groupBy("row", "y").agg(  # a name for each role at most
        F.collect_list(F.when(lone, F.col("id"))).alias("lone"), F.collect_list(F.when(~lone, F.col("id"))).alias("shared")
    )
    weight = F.when(F.size("lone") > 0, penalty / (F.size("lone") + penalty)).otherwise(1.0)
    rows = materialize(on_row.withColumn("weight", weight), "effect-links")
    links = rows.select("row", "y", "weight", F.explode("shared").alias("id"))
    totals = links.groupBy("id").agg(F.sum("weight").alias("weight"), F.sum(F.col("weight") * F.col("y")).alias("error"))
    step = (F.col("error") / (F.col("weight") + penalty)).alias("step")
    state = materialize(totals.select("id", "weight", F.lit(0.0).alias("effect"), "error", step), "effects")
    scaled = lambda a, b: F.coalesce(F.sum(F.col(a) * F.col(b) / (F.col("weight") + penalty)), F.lit(0.0))
    left = first = state.agg(scaled("error", "error")).first()[0]
    for _ in range(most_steps):
        if left <= first * tolerance**2:
            shared = state.select("id", "effect")
            known = links.join(shared, "id").groupBy("row").agg(F.sum("effect").alias("known"))
            rest = (F.col("y") - F.coalesce("known", F.lit(0.0))) / (F.size("lone") + penalty)
            alone = rows.filter(F.size("lone") > 0).join(known, "row", "left").select(F.explode("lone").alias("id"), rest.alias("effect"))
            return names.join(shared.union(alone), "id").select("role", "name", "rows", "effect")
        on_rows = links.join(state.select("id", "step"), "id").groupBy("row", "weight")
        on_rows = on_rows.agg((F.sum("step") * F.col("weight")).alias("sum"), F.collect_list("id").alias("ids"))
        back = on_rows.select("sum", F.explode("ids").alias("id")).groupBy("id").agg(F.sum("sum").alias("sum"))
        pulled = state.join(back, "id").withColumn("pull", F.col("sum") + penalty * F.col("step")).drop("sum")
        pulled = materialize(pulled, "effects")
        length = left / pulled.agg(F.sum(F.col("step") * F.col("pull"))).first()[0]
        moved = pulled.select(
            "id", "weight", (F.col("effect") + length * F.col("step")).alias("effect"),
            (F.col("error") - length * F.col("pull")).alias("error"), "step",
        )
        before, left = left, moved.agg(scaled("error", "error")).first()[0]
        turned = F.col("error") / (F.col("weight") + penalty) + (left / before) * F.col("step")
        state = moved.withColumn("step", turned)
    raise ArithmeticError(f"the effects still change after {most_steps} steps")
