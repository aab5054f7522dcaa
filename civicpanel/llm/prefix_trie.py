"""The tree of shared beginnings of conversations, to train on each shared turn once.

Conversations are cut into blocks of eight turns, one column per turn. A ROLLUP
over these columns groups all beginnings of all lengths at once. A block is
keyed by the node at which it starts, so long conversations need no more
columns, just more blocks. A second ROLLUP adds up what lies below each node.

A node is named by its depth and two 64-bit checksums of the turns that lead
to it. Each block adds its own part to them, so they need no joins.
"""

from __future__ import annotations

import hashlib

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civicpanel.llm.batches import keep_text_batches_small
from civicpanel.storage import cut_lineage

WIDTH = 8
TURNS = [f"t{i}" for i in range(1, WIDTH + 1)]
ROLLUP = "GROUP BY level, start, ROLLUP (" + ", ".join(TURNS) + ")"
# How many turn columns a group of the ROLLUP keeps: each column left out sets one bit.
KEPT = f"{WIDTH} - bit_count(grouping_id())"
NODES = f"""
    SELECT level, start, {", ".join(TURNS)}, {KEPT} AS slot,
           count(*) AS n_convs, min(conv_id) AS conv_id, max(reach) AS reach
    FROM {{blocks}} {ROLLUP}"""
TOTALS = f"""
    SELECT level, start, {", ".join(TURNS)}, {KEPT} AS slot,
           max(n_convs) AS n_convs, min(conv_id) AS conv_id, sum(leaves) AS n_leaves, sum(saved) AS saved_tokens,
           array({", ".join(f"count_if(slot = {i})" for i in range(1, WIDTH + 1))}, max(next_children)) AS children
    FROM {{nodes}} {ROLLUP}"""
HOT_SHARE = 1000


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per node: ``(conv_id, depth, parent_conv_id, n_convs, n_children, n_leaves, saved_tokens, ends_sha256)``.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``;
    ``conversations`` names, by ``conv_id``, further ones that may have no
    turns. Other columns are ignored. Turns are ordered by ``turn``, nulls
    first; equal ones stand in a fixed order. A null role or text counts as
    empty, turns without a ``conv_id`` are dropped, repeated turns count each.

    A node is a sequence of turns with which its ``n_convs`` members begin;
    the smallest names it. The root, at depth 0, has no turns. ``n_leaves``
    counts the nodes without children below a node or at it, ``saved_tokens``
    the bytes of text that its subtree holds once instead of in each member.
    ``ends_sha256`` is the checksum of the members that end at the node: their
    ids in order, joined by commas. No conversations give no rows.
    """
    keep_text_batches_small(turns.sparkSession)
    blocks = cut_lineage(_blocks(turns, conversations))
    nodes = _with_keys(turns.sparkSession.sql(NODES, blocks=blocks).filter(_is_node(F.col("level") == 0)))
    size = F.conv(F.hex(F.substring(_last_turn(), 17, 4)), 16, 10).cast("long")
    nodes = cut_lineage(nodes.withColumn("leaves", (F.col("reach") == F.col("slot")).cast("long"))
                        .withColumn("saved", F.coalesce((F.col("n_convs") - 1) * size, F.lit(0))))
    whole = _with_later_blocks(nodes, _below_blocks(blocks, nodes))
    tree = _with_keys(turns.sparkSession.sql(TOTALS, nodes=whole).filter(_is_node(F.col("level") == 0)))
    tree = cut_lineage(tree.select("depth", "key", "parent", "conv_id", "n_convs", "n_leaves", "saved_tokens",
                                   F.element_at("children", F.col("slot") + 1).alias("n_children")))
    ends = _end_checksums(blocks)
    return (_with_parents(tree).join(ends, ["depth", "key"], "left")
            .select("conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs", "n_children",
                    "n_leaves", "saved_tokens",
                    F.coalesce("ends_sha256", F.lit(hashlib.sha256(b"").hexdigest())).alias("ends_sha256")))


def _blocks(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """A row per conversation and eight turns: ``level``, ``start``, the turns and ``reach``.

    A turn is 16 bytes of checksum and 4 of the text's length. ``start`` is
    the key of the node before the block, ``reach`` the number of turns from
    there to the conversation's end, at most one more than the block holds.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text))
    packed = F.unhex(F.concat(digest, F.lpad(F.hex(F.octet_length(text)), 8, "0")))
    named = turns.filter("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id"), "turn",
                                                       packed.alias("id"))
    in_order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "id")
    place = F.row_number().over(in_order) - 1
    slots = (named.withColumn("place", place)
             .select("conv_id", "id", F.floor(F.col("place") / WIDTH).cast("int").alias("level"),
                     (F.col("place") % WIDTH).alias("slot")))
    if conversations is not None:
        more = conversations.filter("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id")).distinct()
        slots = slots.unionByName(more.withColumn("level", F.lit(0)), allowMissingColumns=True)
    blocks = slots.groupBy("conv_id", "level").agg(
        F.count("id").cast("int").alias("filled"),
        *[F.max(F.when(F.col("slot") == i, F.col("id"))).alias(t) for i, t in enumerate(TURNS)])
    by_level = Window.partitionBy("conv_id").orderBy("level")
    before = by_level.rowsBetween(Window.unboundedPreceding, -1)
    checksum = _checksum(WIDTH)
    blocks = (blocks.withColumn("_a", F.coalesce(F.bit_xor(checksum["a"]).over(before), F.lit(0)))
              .withColumn("_b", F.coalesce(F.bit_xor(checksum["b"]).over(before), F.lit(0)))
              .withColumn("start", F.struct(F.col("_a").alias("a"), F.col("_b").alias("b")))
              .withColumn("more", F.lead("level").over(by_level).isNotNull()))
    return blocks.select("conv_id", "level", "start", *TURNS, (F.col("filled") + F.col("more").cast("int")).alias("reach"))


def _checksum(slot: int) -> Column:
    """What the first ``slot`` turns of a block add to the checksums."""
    return F.struct(*[F.xxhash64(F.lit(seed), "level", F.lit(slot), *TURNS[:slot]).alias(name)
                      for seed, name in ((1, "a"), (2, "b"))])


def _at_slot(values: list[Column], slot: str | Column = "slot") -> Column:
    """``values[slot]``, working out only that one."""
    slot = F.col(slot) if isinstance(slot, str) else slot
    chosen = F.when(slot == 0, values[0])
    for i, value in enumerate(values[1:], 1):
        chosen = chosen.when(slot == i, value)
    return chosen


def _last_turn() -> Column:
    return _at_slot([F.lit(None).cast("binary"), *map(F.col, TURNS)])


def _is_node(root: Column) -> Column:
    """Groups that end in a turn, and the root; the others repeat a shorter beginning."""
    return _last_turn().isNotNull() | (root & (F.col("slot") == 0))


def _keys() -> list[Column]:
    """The key of the node after 0, 1, ... turns of the block."""
    keys = [F.col("start")]
    for slot in range(1, WIDTH + 1):
        added = _checksum(slot)
        keys.append(F.struct(*[F.col(f"start.{n}").bitwiseXOR(added[n]).alias(n) for n in ("a", "b")]))
    return keys


def _with_keys(nodes: DataFrame) -> DataFrame:
    keys = _keys()
    return (nodes.withColumn("depth", F.col("level") * WIDTH + F.col("slot")).withColumn("key", _at_slot(keys))
            .withColumn("parent", _at_slot(keys, F.col("slot") - 1)))


def _below_blocks(blocks: DataFrame, nodes: DataFrame) -> DataFrame:
    """``(level, start, leaves, saved, children)``: what lies below the start of each block but the first ones.

    Each round adds the sums of blocks twice as far down, so ten rounds reach
    the end of conversations of 8,000 turns.
    """
    later = blocks.filter("level > 0")
    rounds = (later.agg(F.max("level")).first()[0] or 0).bit_length()
    by_level = Window.partitionBy("conv_id").orderBy("level")
    above = (later.select("level", "start", F.array(F.lit(None).cast("struct<a:bigint,b:bigint>"), *[
        F.lag("start", 2 ** i).over(by_level) for i in range(rounds)]).alias("above"))
        .groupBy("level", "start").agg(F.first("above").alias("above")))
    sums = (nodes.filter("level > 0").groupBy("level", "start")
            .agg(F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved"),
                 F.count_if(F.col("slot") == 1).alias("children")).join(above, ["level", "start"]))
    for i in range(rounds):
        lower = (sums.filter(F.col("above")[i + 1].isNotNull())
                 .groupBy((F.col("level") - 2 ** i).alias("level"), F.col("above")[i + 1].alias("start"))
                 .agg(F.sum("leaves").alias("_leaves"), F.sum("saved").alias("_saved")))
        sums = cut_lineage(sums.join(lower, ["level", "start"], "left").select(
            "level", "start", "above", "children", *[(F.col(c) + F.coalesce(f"_{c}", F.lit(0))).alias(c)
                                                     for c in ("leaves", "saved")]))
    return sums.drop("above")


def _with_later_blocks(nodes: DataFrame, below: DataFrame) -> DataFrame:
    """``nodes`` with ``next_children``, where the last node of a block also counts what lies below it."""
    goes_on = F.col("reach") > WIDTH
    last = nodes.filter(goes_on & (F.col("slot") == WIDTH))
    extra = below.select((F.col("level") - 1).alias("level"), F.col("start").alias("key"), F.col("leaves").alias("_leaves"),
                         F.col("saved").alias("_saved"), F.col("children").alias("next_children"))
    counted = (last.join(extra, ["level", "key"]).withColumn("leaves", F.col("leaves") + F.col("_leaves"))
               .withColumn("saved", F.col("saved") + F.col("_saved")).drop("_leaves", "_saved"))
    others = nodes.filter(~(goes_on & (F.col("slot") == WIDTH))).withColumn("next_children", F.lit(0).cast("long"))
    return others.unionByName(counted)


def _end_checksums(blocks: DataFrame) -> DataFrame:
    """``(depth, key, ends_sha256)`` for every node at which conversations end.

    Ids are first joined in texts of at most 1,024 neighbouring numbers, by
    many tasks; one task per node then only reads its texts in order, so it
    holds one batch of them at a time.
    """
    ends = (blocks.filter(F.col("reach") <= WIDTH).withColumn("slot", F.col("reach")))
    ends = _with_keys(ends).select("depth", "key", "conv_id")
    texts = (ends.groupBy("depth", "key", F.shiftright("conv_id", 10).alias("range"))
             .agg(F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids")))
    apart = texts.select("depth", F.col("key.a").alias("a"), F.col("key.b").alias("b"), "range", "ids")

    def digest(batches):
        node, running = None, None
        for pdf in batches:
            done = []
            for *at, ids in zip(pdf["depth"], pdf["a"], pdf["b"], pdf["ids"]):
                if at == node:
                    running.update(b"," + ids.encode())
                    continue
                if node:
                    done.append((*node, running.hexdigest()))
                node, running = at, hashlib.sha256(ids.encode())
            yield pd.DataFrame(done, columns=["depth", "a", "b", "ends_sha256"])
        if node:
            yield pd.DataFrame([(*node, running.hexdigest())], columns=["depth", "a", "b", "ends_sha256"])

    found = (apart.repartition("depth", "a", "b").sortWithinPartitions("depth", "a", "b", "range")
             .mapInPandas(digest, "depth int, a long, b long, ends_sha256 string"))
    return found.select("depth", F.struct("a", "b").alias("key"), "ends_sha256")


def _with_parents(tree: DataFrame) -> DataFrame:
    """Add ``parent_conv_id``.

    Nodes with more than a thousandth of all nodes as children are few; they
    are broadcast, so that their children do not meet in one task.
    """
    names = tree.select((F.col("depth") + 1).alias("depth"), F.col("key").alias("parent"),
                        F.col("conv_id").alias("parent_conv_id"), "n_children").filter("n_children > 0")
    many = tree.count() // HOT_SHARE
    hot = F.broadcast(names.filter(F.col("n_children") > many).drop("n_children"))
    known = tree.join(hot, ["depth", "parent"], "left")
    settled = F.col("parent_conv_id").isNotNull() | (F.col("depth") == 0)
    rest = known.filter(~settled).drop("parent_conv_id")
    return known.filter(settled).unionByName(
        rest.join(names.filter(F.col("n_children") <= many).drop("n_children"), ["depth", "parent"]))
