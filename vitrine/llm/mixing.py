"""Order documents so that every stretch of them holds the sources in target weights.

The documents of each source are cut into blocks, and the output is a row of slots of
one block each.  With share ``w`` of the slots, a source's ``j``-th block (from 0) is
released at slot ``floor(j / w)`` and due by slot ``ceil((j + 1) / w)``.  Filling each
slot with the released block that is due first is the Pfair schedule: after any number
of slots, each source is less than one block away from its exact share.

Weights are whole numbers, so the schedule repeats after as many slots as they add up
to.  Only that one period is worked out ahead; Spark computes each row's slot from it.
"""

from __future__ import annotations

import heapq

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.session import materialize

#: All sources without a weight of their own share this name.
OTHERS = ""
_BIN_ROWS = 4000


def schedule(weights: dict[str, int]) -> list[str]:
    """The source of each slot of one period: earliest deadline first among released blocks."""
    total = sum(weights.values())
    waiting = [(0, source, 0) for source in weights]  # release, source, block
    due: list[tuple[int, str, int]] = []
    slots = []
    heapq.heapify(waiting)
    for slot in range(total):
        while waiting and waiting[0][0] <= slot:
            _, source, block = heapq.heappop(waiting)
            heapq.heappush(due, (-(-(block + 1) * total // weights[source]), source, block))
        _, source, block = heapq.heappop(due)
        slots.append(source)
        if block + 1 < weights[source]:
            heapq.heappush(waiting, ((block + 1) * total // weights[source], source, block + 1))
    return slots


def _stretches(blocks: dict[str, int], weights: dict[str, int]) -> list[tuple]:
    """Where each source's blocks go, one entry for each stretch between sources running out.

    Entries: source, first and last block of it in the stretch, first slot of the stretch,
    slots in a period, and the source's slots within a period.
    """
    done, start, found = dict.fromkeys(blocks, 0), 0, []
    while left := {s: weights[s] for s in blocks if done[s] < blocks[s]}:
        period, slots = sum(left.values()), {s: [] for s in left}
        for slot, source in enumerate(schedule(left)):
            slots[source].append(slot)

        def slot_of(source: str, block: int, slots=slots, period=period) -> int:
            return block // len(slots[source]) * period + slots[source][block % len(slots[source])]

        end = min(slot_of(s, blocks[s] - done[s] - 1) for s in left)  # here the first source runs out
        for source, own in slots.items():
            count = end // period * len(own) + sum(k <= end % period for k in own)
            found.append((source, done[source], done[source] + count - 1, start, period, own))
            done[source] += count
        start += end + 1
    return found


def balanced_weights(shares: dict[str, float], total: int = 1000) -> dict[str, int]:
    """Whole weights in proportion to the shares, at least 1 each."""
    scale = total / sum(shares.values()) if shares else 0
    return {source: max(1, round(share * scale)) for source, share in shares.items()}


def mix_sources(docs: DataFrame, weights: dict[str, int] | None = None, id_col: str = "doc_id",
                source_col: str = "source", block_rows: int = 32, scheduled: int = 200, seed: int = 0) -> DataFrame:
    """Add to each row its place in a mix that follows the target weights.

    ``weights`` gives whole numbers for named sources; all other sources count as one,
    with the weight of ``OTHERS`` (1 if not given).  Without ``weights``, every source weighs the
    square root of its size, which favours small ones.  The driver schedules the largest
    ``scheduled`` sources, and all smaller ones together as ``OTHERS``; within these, Spark puts
    the blocks in order of their turns, so that each source still gets its own weight.

    Adds ``mix_source`` (the scheduled source), ``mix_slot`` (the block's slot, from 0) and
    ``mix_order`` (by which to sort the rows).  All rows are kept: when a source runs out,
    the others go on in proportion to their weights.  Within a source, rows come in an
    order shuffled by ``seed``.

    Rows with a NULL source count as a source named ``OTHERS``.  NULL and repeated ids are fine; rows
    with equal ids just stand near each other.  Existing columns of the three names
    are replaced.  An empty table gives an empty result.
    """
    source = F.coalesce(F.col(source_col).cast("string"), F.lit(OTHERS))
    each = docs.groupBy(source.alias("_mix_own")).agg(F.count("*").alias("_mix_size"))
    many = False
    if weights is None:
        named = [r["_mix_own"] for r in each.orderBy(F.desc("_mix_size"), "_mix_own").limit(scheduled + 1).collect()]
        many, named = len(named) > scheduled, named[:scheduled]
    else:
        named = list(weights)

    def scheduled_as(name: Column) -> Column:
        return F.when(name.isin(named), name).otherwise(F.lit(OTHERS))

    totals = each.groupBy(scheduled_as(F.col("_mix_own")).alias("source")).agg(
        F.sum("_mix_size").alias("rows"), F.sum(F.sqrt("_mix_size")).alias("share")).collect()  # a row for each scheduled source
    sizes, shares = {r["source"]: r["rows"] for r in totals}, {r["source"]: r["share"] for r in totals}
    weights = balanced_weights(shares) if weights is None else {OTHERS: 1, **weights}
    stretches = _stretches({s: -(-n // block_rows) for s, n in sizes.items()}, weights)

    rows = docs.withColumn("mix_source", scheduled_as(source))
    if many:
        small = _by_turns(rows.filter(F.col("mix_source") == OTHERS).withColumn("_mix_own", source), each,
                          id_col, sizes[OTHERS], shares[OTHERS], block_rows, seed)
        rows = rows.filter(F.col("mix_source") != OTHERS)
    numbered = _shuffled(rows, "mix_source", id_col, sum(sizes.values()), seed)
    if many:
        numbered = numbered.unionByName(small.select(numbered.columns))
    block = F.floor(F.col("_mix_row") / block_rows)
    plan = docs.sparkSession.createDataFrame(
        stretches, "mix_source string, first long, last long, start long, period long, slots array<long>")
    plan = plan.groupBy("mix_source").agg(F.collect_list(F.struct("first", "last", "start", "period", "slots")).alias("_mix_plan"))
    own = F.filter("_mix_plan", lambda p: block.between(p["first"], p["last"]))[0]
    inside, per_period = block - own["first"], F.size(own["slots"])
    slot = (own["start"] + F.floor(inside / per_period) * own["period"]
            + F.element_at(own["slots"], (inside % per_period + 1).cast("int")))
    return (numbered.join(F.broadcast(plan), "mix_source")  # at most one row for each named source
            .withColumn("mix_slot", slot)
            .withColumn("mix_order", F.col("mix_slot") * block_rows + F.col("_mix_row") % block_rows)
            .select(*(c for c in docs.columns if c not in ("mix_source", "mix_slot", "mix_order")),
                    "mix_source", "mix_slot", "mix_order"))


def _shuffled(docs: DataFrame, key: str, id_col: str, rows: int, seed: int) -> DataFrame:
    """Number each source's rows from 0 in shuffled order, in ``_mix_row``; hashes deal them into bins."""
    binned = docs.withColumn("_mix_draw", F.xxhash64(F.lit(seed), id_col)).withColumn(
        "_mix_bin", F.pmod("_mix_draw", F.lit(rows // _BIN_ROWS + 1)))
    return _number_rows(binned, key, ["_mix_draw", id_col]).drop("_mix_draw")


def _by_turns(docs: DataFrame, sizes: DataFrame, id_col: str, rows: int, share: float, block_rows: int, seed: int) -> DataFrame:
    """Number the rows of many small sources from 0, in ``_mix_row``, so that each source keeps to its weight.

    A source of weight ``w`` has its blocks' turns ``1 / w`` apart.  The first one comes after a part of
    that time which depends on the source's name, so that sources of equal size don't come all at once.
    """
    # stored, as rows with equal ids may be numbered differently when a lost task is repeated
    own = materialize(_shuffled(docs, "_mix_own", id_col, rows, seed), "small-sources").withColumnRenamed("_mix_row", "_mix_nth")
    start = F.pmod(F.xxhash64(F.lit(seed), "_mix_own"), F.lit(1 << 20)) / (1 << 20)
    turns = own.join(sizes, "_mix_own").withColumn(
        "_mix_turn", (F.floor(F.col("_mix_nth") / block_rows) + start) / F.sqrt("_mix_size"))
    binned = turns.withColumn("_mix_bin", F.floor(F.col("_mix_turn") * (share * block_rows / _BIN_ROWS)))
    return _number_rows(binned, "mix_source", ["_mix_turn", "_mix_own", "_mix_nth"])


def _number_rows(binned: DataFrame, key: str, order: list[str]) -> DataFrame:
    """Number each key's rows from 0 by ``_mix_bin``, then by ``order``, in ``_mix_row``.

    Bins hold about ``_BIN_ROWS``, so a source of any size is numbered in many tasks; a bin's
    first number is the count of the rows in the source's earlier bins.
    """
    place = F.row_number().over(Window.partitionBy(key, "_mix_bin").orderBy(*order))
    before = F.sum("count").over(Window.partitionBy(key).orderBy("_mix_bin")) - F.col("count")
    offsets = binned.groupBy(key, "_mix_bin").count().select(key, "_mix_bin", before.alias("_mix_before"))
    return (binned.withColumn("_mix_place", place).join(offsets, [key, "_mix_bin"])
            .withColumn("_mix_row", F.col("_mix_before") + F.col("_mix_place") - 1)
            .drop("_mix_bin", "_mix_place", "_mix_before"))


def in_mixed_order(docs: DataFrame, **options) -> DataFrame:
    """The documents themselves, sorted so that they can be read in the order of the mix."""
    return mix_sources(docs, **options).orderBy("mix_order").select(docs.columns)
