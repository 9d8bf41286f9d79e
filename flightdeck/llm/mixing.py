"""Interleave the sources of a corpus at target weights, by Pfair scheduling.

Each source is cut into blocks of equal size, and every slot of the mix takes one block.
In an ideal mix all sources flow at once, each at its weight. Block k of a source may
come as soon as k blocks of it have flowed there (its release), and has to come before
k + 1 have (its deadline). Of the released blocks, the one with the earliest deadline
takes the slot. No block then misses its deadline, so no source is ever a whole block
ahead of the ideal mix or behind it. A source that has run out leaves its share to the
others, and no slot stays empty.

Long stretches of slots are filled in parallel. The fill of a stretch starts some slots
early from a guess at what has been placed by then, and the guess stops mattering after
a few slots. Whether neighbouring stretches agree is checked; if not, they start earlier.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flightdeck.llm.staging import staged

#: Rows numbered together in one task.
ROWS_PER_CELL = 10_000
#: Weights are whole numbers that add up to about this.
WEIGHT_UNITS = 1 << 40
#: Least number of slots filled together, and how many slots earlier their fill starts at first.
STRETCH, LEAD = 1_000, 300


def block_windows(sources: DataFrame, units: int, blocks: int) -> DataFrame:
    """``(pool, block, release, deadline)`` for sources ``(pool, units, blocks)`` with these totals.

    When a source with u units has had k blocks in the ideal mix, one with v units has
    had v * k / u or all it has. The sum over all sources is the slot reached by then.
    """
    chunks = sources.withColumn("chunk", F.explode(F.expr(f"sequence(0L, (blocks - 1) div {ROWS_PER_CELL})")))
    ends = chunks.repartition("pool", "chunk").withColumn("had", F.explode(F.expr(
        f"sequence(chunk * {ROWS_PER_CELL} + 1, least(blocks, (chunk + 1) * {ROWS_PER_CELL}))")))
    ends = ends.withColumn("time", F.col("had") / F.col("units"))
    # A cell holds a fixed ratio of times, and so at most a fixed share of all blocks.
    ends = ends.withColumn("cell", F.floor(F.log("time") * (1 + blocks // ROWS_PER_CELL)))
    over = {"units_over": F.when(F.col("had") == F.col("blocks"), F.col("units")).otherwise(0),
            "blocks_over": F.when(F.col("had") == F.col("blocks"), F.col("blocks")).otherwise(0)}
    ends = ends.withColumns(over)

    earlier = Window.orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    before = ends.groupBy("cell").agg(*(F.sum(c).alias(c) for c in over))
    before = before.select("cell", *(F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"{c}_before") for c in over))
    so_far = Window.partitionBy("cell").orderBy("time")
    ends = ends.withColumns({c: F.sum(c).over(so_far) for c in over}).join(before, "cell")
    flowed = f"CAST(had AS decimal(18, 0)) * CAST({units} - units_over - units_over_before AS decimal(18, 0))"
    ends = ends.withColumn("flowed", F.expr(flowed)).withColumn("rest", F.expr("blocks_over + blocks_over_before"))
    edges = F.expr("""inline(array(
        named_struct('block', had - 1, 'release', NULL, 'deadline', (flowed + units - 1) div units + rest),
        named_struct('block', had, 'release', flowed div units + rest, 'deadline', NULL)))""")
    edges = ends.select("pool", "blocks", edges).where("block < blocks")
    return edges.groupBy("pool", "block").agg(
        F.coalesce(F.max("release"), F.lit(0)).alias("release"), F.max("deadline").alias("deadline"))


def fill_stretches(windows: DataFrame, blocks: int, length: int, lead: int) -> DataFrame:
    """``(pool, block, slot)`` by earliest deadline first, in stretches of ``length`` slots that start ``lead`` slots early."""
    last = (blocks - 1) // length
    start = F.greatest(F.col("stretch") * length - lead, F.lit(0))
    due = windows.groupBy(F.expr(f"(deadline + {lead + length - 1}) div {length}").alias("stretch")).agg(F.count("*").alias("due"))
    due = windows.sparkSession.range(last + 1).withColumnRenamed("id", "stretch").join(due, "stretch", "left")
    # Blocks placed before the start, beyond those that were due by then.
    placed = F.coalesce(F.sum("due").over(Window.orderBy("stretch")), F.lit(0))
    starts = due.select("stretch", start.alias("start"), (start - placed).alias("ahead"))

    stretches = F.expr(f"sequence(release div {length}, least((deadline - 1 + {lead}) div {length}, {last}L))")
    near = windows.withColumn("stretch", F.explode(stretches)).groupBy("stretch")
    near = near.agg(F.array_sort(F.collect_list(F.struct("deadline", "pool", "block", "release"))).alias("waiting"))
    near = near.join(starts, "stretch")

    # In order of deadlines, each block takes the first free slot from its release on. That
    # is the same as giving each slot to the earliest deadline. ``free`` has one letter a slot.
    def place(state: Column, block: Column) -> Column:
        wanted = F.greatest(block["release"] - F.col("start"), F.lit(0)).cast("int") + 1
        done = (block["release"] < F.col("start")) & (state["ahead"] > 0)
        at = F.when(done, 0).otherwise(F.position(F.lit("+"), state["free"], wanted))
        return F.transform(F.array(at), lambda at: F.struct(
            F.when(at > 0, F.overlay(state["free"], F.lit("-"), at)).otherwise(state["free"]).alias("free"),
            F.when(done, state["ahead"] - 1).otherwise(state["ahead"]).alias("ahead"),
            F.array_append(state["places"], at).alias("places")))[0]

    free = F.repeat(F.lit("+"), ((F.col("stretch") + 1) * length - F.col("start")).cast("int"))
    empty = F.struct(free.alias("free"), F.col("ahead"), F.expr("CAST(array() AS array<int>)").alias("places"))
    places = F.aggregate("waiting", empty, place, lambda state: state["places"])
    filled = near.select("stretch", "start", F.explode(F.arrays_zip("waiting", places.alias("place"))).alias("b"))
    filled = filled.select("stretch", "b.waiting.pool", "b.waiting.block", "b.place", (F.col("start") + F.col("b.place") - 1).alias("slot"))
    return filled.where((F.col("place") > 0) & (F.col("slot") >= F.col("stretch") * length)).select("pool", "block", "slot")


def schedule(sources: DataFrame) -> DataFrame:
    """Slot of every block, as ``(pool, block, slot)``, for sources ``(pool, weight, blocks)``.

    One task at a time holds the blocks of a stretch and one more of each source. Weights
    below 2**-40 of the total count as that.
    """
    total = sources.agg(F.sum("weight").alias("weight"), F.count("*").alias("pools")).first()
    units = F.greatest(F.round(F.col("weight") / F.lit(total.weight) * WEIGHT_UNITS).cast("long"), F.lit(1))
    sources = staged(sources.select("pool", units.alias("units"), "blocks"), "mix_sources")
    units, blocks = sources.agg(F.coalesce(F.sum("units"), F.lit(0)), F.coalesce(F.sum("blocks"), F.lit(0))).first()
    if not blocks:
        return sources.select("pool", F.col("blocks").alias("block"), F.col("blocks").alias("slot"))
    windows = staged(block_windows(sources, units, blocks), "mix_windows")
    length, lead = max(STRETCH, total.pools), LEAD
    while True:
        slots = staged(fill_stretches(windows, blocks, length, lead), "mix_slots")
        placed = slots.groupBy("pool", "block").count().agg(F.count("*"), F.max("count")).first()
        if tuple(placed) == (blocks, 1) or lead >= blocks:
            return slots
        lead *= 4


def mix(
    docs: DataFrame,
    weight: Column | None = None,
    source: str = "source",
    size: Column | None = None,
    block_chars: int = 65_536,
) -> DataFrame:
    """Place of every row in a mix of sources at target weights.

    ``size`` is what a row counts for, by default the characters of ``text``. ``weight`` is
    an expression over a source's name ``source`` and its total ``size``; the default is
    the total's power 0.7, which lifts small sources. Returns ``row`` (the input row as a
    struct), ``slot`` (the row's block comes in this slot of the mix), ``block`` (number of
    the block within its source) and ``start`` (size of the source before the row).

    Up to every slot, each source is less than one block away from its share, which is its
    weight among the sources that have blocks left. Every row is placed exactly once; a
    text belongs to the block in which it starts, so a text longer than a block leaves the
    next slots of its source empty. Rows without a source are a source of their
    own, and null texts have size 0. Within a source the order is by a hash of ``doc_id``.
    """
    weight = F.pow("size", F.lit(0.7)) if weight is None else weight
    pool = F.coalesce(F.concat(F.lit("="), F.col(source).cast("string")), F.lit(""))
    rows = docs.select(
        F.struct("*").alias("row"),
        F.col("doc_id").alias("id"),
        F.col(source).alias("source"),
        pool.alias("pool"),
        F.coalesce(F.length("text") if size is None else size, F.lit(0)).cast("long").alias("chars"),
    )
    cells = 1 + docs.count() // ROWS_PER_CELL
    rows = rows.withColumn("hash", F.xxhash64("id")).withColumn("cell", F.pmod("hash", F.lit(cells)))
    parts = staged(rows.groupBy("pool", "source", "cell").agg(F.sum("chars").alias("chars")), "mix_parts")
    sizes = parts.groupBy("pool", "source").agg(F.sum("chars").alias("size"))
    blocks = F.expr(f"greatest(1L, (size + {block_chars - 1}) div {block_chars})")
    sources = sizes.select("pool", F.greatest(weight, F.lit(1e-9)).cast("double").alias("weight"), blocks.alias("blocks"))
    slots = schedule(sources)

    earlier = Window.partitionBy("pool").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.select("pool", "cell", "chars", F.coalesce(F.sum("chars").over(earlier), F.lit(0)).alias("offset"))
    offsets = offsets.join(sources.select("pool", (F.col("blocks") - 1).alias("last")), "pool")
    offsets = offsets.withColumn("first", F.expr(f"least(last, offset div {block_chars})"))
    reached = F.expr(f"sequence(first, least(last, (offset + chars) div {block_chars}))")
    slots = offsets.withColumn("block", F.explode(reached)).join(slots, ["pool", "block"]).groupBy("pool", "cell", "offset", "first", "last")
    slots = slots.agg(F.array_sort(F.collect_list(F.struct("block", "slot"))).alias("slots"))

    before = Window.partitionBy("pool", "cell").orderBy("hash", "id").rowsBetween(Window.unboundedPreceding, -1)
    return (
        rows.withColumn("inside", F.coalesce(F.sum("chars").over(before), F.lit(0)))
        .join(slots, ["pool", "cell"])
        .withColumn("start", F.col("offset") + F.col("inside"))
        .withColumn("block", F.expr(f"least(last, start div {block_chars})"))
        .select("row", F.expr("slots[int(block - first)].slot").alias("slot"), "block", "start")
    )
