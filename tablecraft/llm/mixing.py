"""Mixing overlapping sources to target weights with as few repeated documents as possible."""

from __future__ import annotations

from collections import deque
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablecraft.llm.totals import running_total
from tablecraft.sources.tables import materialize


def capped_shares(sources: DataFrame, total: float, most: float) -> DataFrame:
    """Add ``target``: ``total`` split by ``weight``, but no more than ``most`` times a source's ``size``.

    What a full source can't take is shared by weight among the others, again and again
    until no target is above its limit. If all are full, the rest of ``total`` is left out.
    Each round is one aggregate over the sources, of which there may be any number.
    """
    limit, weight = F.col("size") * F.lit(float(most)), F.col("weight")
    share, full = 0.0, None
    while True:
        is_full = limit <= weight * F.lit(share)
        sums = sources.agg(F.count_if(is_full), F.sum(F.when(is_full, limit)), F.sum(F.when(~is_full, weight))).first()
        if sums[0] == full or not sums[2]:
            break
        full, share = sums[0], max(share, (total - (sums[1] or 0)) / sums[2])
    return sources.withColumn("target", F.least(limit, weight * F.lit(share)))


def route(
    supply: Sequence[int], member_of: Sequence[Sequence[int]], quotas: Sequence[int], passes: int
) -> list[dict[int, int]]:
    """How many tokens each pattern sends to each source: ``flow[pattern][source]``.

    A minimum-cost flow. Pattern p can send ``supply[p]`` tokens once for nothing and again
    for a cost that rises with each pass; a source takes its quota at most. As all costs lie
    on the passes, the cheapest augmenting path always starts in the earliest pass with
    room, so the passes are filled in turn, each by shortest augmenting paths that may
    redirect what earlier ones sent.
    """
    flow: list[dict[int, int]] = [dict.fromkeys(sources, 0) for sources in member_of]
    senders: list[set[int]] = [set() for _ in quotas]
    for p, sources in enumerate(member_of):
        for s in sources:
            senders[s].add(p)
    left = list(quotas)
    for _ in range(passes):
        for p, room in enumerate(supply):
            while room > 0:
                # Breadth-first from p to a source with room, over patterns that can redirect.
                came: dict[int, tuple[int, int | None]] = {}
                reached, queue, end = {p}, deque([(p, None)]), None
                while queue and end is None:
                    at, via = queue.popleft()
                    for s in flow[at]:
                        if s in came:
                            continue
                        came[s] = (at, via)
                        if left[s] > 0:
                            end = s
                            break
                        for q in senders[s]:
                            if q not in reached and flow[q][s] > 0:
                                reached.add(q)
                                queue.append((q, s))
                if end is None:
                    break
                path, s = [], end
                while s is not None:
                    at, via = came[s]
                    path.append((at, s, via))
                    s = via
                sent = min([room, left[end], *(flow[at][via] for at, _, via in path if via is not None)])
                for at, to, via in path:
                    flow[at][to] += sent
                    if via is not None:
                        flow[at][via] -= sent
                left[end] -= sent
                room -= sent
    return flow


def _routes(patterns: DataFrame, quotas: DataFrame, passes: int, max_patterns: int) -> DataFrame:
    """Where the tokens of each pattern go: (for_pattern, supply, ends), ``ends`` being running totals by source.

    A source whose documents belong to no other one takes what it can get of its own pattern.
    Only patterns that share a source with others need ``route``.
    """
    known = quotas.select(F.col("source").alias("s"), F.round("quota").cast("long").alias("quota"))
    shared = patterns.filter(F.size("pattern") > 1).select(F.explode("pattern").alias("o")).distinct()
    single = patterns.filter(F.size("pattern") == 1).withColumn("s0", F.col("pattern")[0])
    alone = single.join(shared, F.col("s0").eqNullSafe(F.col("o")), "left_anti").join(known, F.col("s0").eqNullSafe(F.col("s")))
    end = F.least("quota", F.col("size") * passes)
    ends = F.when(end > 0, F.array(F.struct(end.alias("end"), F.col("s0").alias("source"))))
    plain = alone.select(F.col("pattern").alias("for_pattern"), F.col("size").alias("supply"), ends.alias("ends"))

    tangled = patterns.filter(F.size("pattern") > 1).unionByName(
        single.join(shared, F.col("s0").eqNullSafe(F.col("o")), "left_semi").drop("s0")
    )
    found = tangled.limit(max_patterns + 1).collect()
    if len(found) > max_patterns:
        raise ValueError(f"more than {max_patterns} sets of sources that overlap")
    if not found:
        return plain
    found = sorted(found, key=lambda r: [(s is None, s or "") for s in r["pattern"]])
    wanted = known.join(shared, F.col("s").eqNullSafe(F.col("o"))).collect()  # the sources of these patterns
    wanted = {r["s"]: r["quota"] for r in sorted(wanted, key=lambda r: (r["s"] is None, r["s"] or ""))}
    names = list(wanted)
    number = {name: i for i, name in enumerate(names)}
    member_of = [[number[s] for s in r["pattern"] if s in number] for r in found]
    plan = []
    for r, sent in zip(found, route([r["size"] for r in found], member_of, list(wanted.values()), passes)):
        ends, end = [], 0
        for s, tokens_sent in sent.items():
            end += tokens_sent
            if tokens_sent:
                ends.append((end, names[s]))
        plan.append((r["pattern"], r["size"], ends))
    schema = "for_pattern array<string>, supply long, ends array<struct<end: long, source: string>>"
    return plain.union(patterns.sparkSession.createDataFrame(plan, schema))


def mix_sources(
    df: DataFrame,
    size: str,
    sources: str,
    quotas: DataFrame,
    passes: int = 2,
    seed: int = 0,
    max_patterns: int = 100_000,
) -> DataFrame:
    """Choose documents, some of them repeatedly, so that each source gets its quota of tokens.

    ``quotas`` has the columns ``source`` and ``quota``. ``sources`` is an array column of ``df``: all
    sources that a document belongs to (null is a source of its own). Documents with the same set of sources form a pattern, whose tokens
    ``route`` sends to the quotas. A pattern's documents are laid out in a seeded order, once
    for each pass; consecutive stretches of that line go to its sources, and a document
    goes where its copy begins. Adds ``counted_for``: the sources that take the document, one
    entry per copy, in all at most ``passes``; empty if nobody takes it. A source misses its
    quota by less than one document for each pattern that feeds it.

    Documents without sources, or of missing or no size, are taken by nobody. An empty table
    gives an empty result. There may be any number of sources; only the number of patterns that
    overlap with others is checked against ``max_patterns``, as their flow is solved in one
    place. An input column ``counted_for`` is replaced.
    """
    members = F.array_sort(F.array_distinct(F.coalesce(F.col(f"`{sources}`"), F.array().cast("array<string>"))))
    tokens = F.greatest(F.coalesce(F.col(f"`{size}`").cast("long"), F.lit(0)), F.lit(0))
    work = df.select(F.struct("*").alias("row"), members.alias("pattern"), tokens.alias("size"))
    patterns = materialize(work.groupBy("pattern").agg(F.sum("size").alias("size")), "patterns")
    routed = materialize(_routes(patterns, quotas, passes, max_patterns), "routes")
    order = F.xxhash64(F.lit(seed), F.to_json(F.struct("row")))
    work = running_total(work, [F.col("pattern")], [order], F.col("size"), "before")
    work = work.join(routed, F.col("pattern") == F.col("for_pattern"), "left")
    # A copy belongs to the stretch that holds its middle, so that rounding favours nobody.
    middle = lambda k: F.col("before") + k * F.col("supply") + F.floor(F.col("size") / 2)
    taker = lambda k: F.get(F.filter("ends", lambda e: middle(k) < e.getField("end")), F.lit(0))
    copies = F.transform(F.sequence(F.lit(0), F.lit(passes - 1)), lambda k: taker(k))
    taken = F.when(F.col("size") > 0, F.filter(copies, lambda c: c.isNotNull()))
    counted = F.coalesce(F.transform(taken, lambda c: c.getField("source")), F.array().cast("array<string>"))
    kept = [F.col("row").getField(c).alias(c) for c in df.columns if c != "counted_for"]
    return work.select(*kept, counted.alias("counted_for"))
