"""The tree of beginnings that conversations share, with totals per subtree.

Each different sequence of first turns is a node. Conversations are read once to name their
beginnings by 128-bit hashes, and grouped counts make the nodes.

Totals travel from the leaves to the root by time-forward processing. Nodes are sorted by
reverse level order; each takes the totals addressed to it from a priority queue and
addresses its own to its parent. A shard is a whole subtree of limited size, so its queue is
limited too. Once all shards are done, the totals of their roots are added up per parent, and
the nodes above are cut into shards in the same way, until the root of the tree is done. A node
that only one conversation reaches needs none of this: it has one leaf and saves nothing.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.llm.texts import staged

#: Turns below the root of a shard, over all conversations: at first, and how much more each time.
SHARD_TURNS = 50_000
GROWTH = 1_000
#: A node and its parent by the hashes of their turns.
NODE, PARENT = ["h1", "h2"], ["p1", "p2"]


def beginnings(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """A row for each conversation and number of first turns, zero included.

    ``turns`` has (conv, turn, role, text), ``conversations`` (conv). Gives the conversation,
    ``depth``, the hashes of the beginning and of the one that is a turn shorter, ``n_bytes``
    of its last text, and the turns ``left`` from here on, counting this place as one.
    """
    rows = turns.select(
        "conv", "turn", "role", F.xxhash64("role", "text").alias("a"), F.xxhash64("text", "role").alias("b"),
        F.octet_length("text").cast("long").alias("n_bytes"),
    )
    whole = Window.partitionBy("conv")
    order = whole.orderBy(F.col("turn").asc_nulls_first(), "role", "a", "b")
    placed = rows.withColumn("depth", F.row_number().over(order)).withColumn("left", F.count("*").over(whole) - F.col("depth") + 1)
    # Each turn is hashed with its place, so the combined hashes tell orders apart.
    placed = placed.withColumn("a", F.xxhash64("depth", "a")).withColumn("b", F.xxhash64("depth", "b"))
    so_far = whole.orderBy("depth").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    hashed = placed.withColumn("h1", F.bit_xor("a").over(so_far)).withColumn("h2", F.bit_xor("b").over(so_far))
    nodes = hashed.select(
        "conv", "depth", *NODE, F.col("h1").bitwiseXOR(F.col("a")).alias("p1"), F.col("h2").bitwiseXOR(F.col("b")).alias("p2"),
        "n_bytes", "left",
    )
    lengths = turns.select("conv", F.lit(1).alias("n")).union(conversations.select("conv", F.lit(0))).groupBy("conv").agg(F.sum("n").alias("n"))
    zero, none = F.lit(0).cast("long"), F.lit(None).cast("long")
    return nodes.union(lengths.select("conv", F.lit(0), zero, zero, none, none, zero, F.col("n") + 1))


def joined_digests(ends: DataFrame) -> DataFrame:
    """The SHA-256 of the comma-joined conversations that end at each node: (h1, h2, ends_sha256).

    The ids of a node stream through one task in order, since the digest cannot be split;
    only the digest's state is held.
    """
    ordered = ends.select(*NODE, "conv").repartition(*NODE).sortWithinPartitions(*NODE, "conv")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, digest = None, None
        for batch in batches:
            done = []
            for h1, h2, conv in zip(*(c.to_pylist() for c in batch.columns)):
                if (h1, h2) == node:
                    digest.update(b",%d" % conv)
                else:
                    if node:
                        done.append((*node, digest.hexdigest()))
                    node, digest = (h1, h2), sha256(b"%d" % conv)
            yield rows(done)
        if node:
            yield rows([(*node, digest.hexdigest())])

    def rows(done: list[tuple]) -> pa.RecordBatch:
        h1, h2, digests = zip(*done) if done else ((), (), ())
        columns = [pa.array(h1, pa.int64()), pa.array(h2, pa.int64()), pa.array(digests, pa.string())]
        return pa.RecordBatch.from_arrays(columns, names=[*NODE, "ends_sha256"])

    return ordered.mapInArrow(run, "h1 long, h2 long, ends_sha256 string")


def pass_totals_up(nodes: DataFrame) -> DataFrame:
    """Subtree totals within shards.

    ``nodes`` has (s1, s2, depth, h1, h2, p1, p2, leaves, saved), where s1 and s2 name the
    root of the node's shard and the totals are the node's own. Returns the same columns
    with the totals of all nodes of the shard at or below each node.
    """
    columns = ["s1", "s2", "level", *NODE, *PARENT, "leaves", "saved"]
    source = nodes.select("s1", "s2", (-F.col("depth")).alias("level"), *columns[3:])
    ordered = source.repartition("s1", "s2").sortWithinPartitions(*columns[:5])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queue: list[tuple[int, ...]] = []  # (shard, level and node addressed, leaves, saved)
        for batch in batches:
            totals: tuple[list[int], list[int]] = [], []
            for s1, s2, level, h1, h2, p1, p2, leaves, saved in zip(*(c.to_pylist() for c in batch.columns)):
                address = (s1, s2, level, h1, h2)
                while queue and queue[0][:5] == address:
                    *_, more_leaves, more_saved = heapq.heappop(queue)
                    leaves += more_leaves
                    saved += more_saved
                if (h1, h2) != (s1, s2):
                    heapq.heappush(queue, (s1, s2, level + 1, p1, p2, leaves, saved))
                totals[0].append(leaves)
                totals[1].append(saved)
            yield pa.RecordBatch.from_arrays([*batch.columns[:-2], *(pa.array(t, pa.int64()) for t in totals)], names=columns)

    return ordered.mapInArrow(run, source.schema)


def subtree_totals(nodes: DataFrame, members: DataFrame, shard_turns: int) -> DataFrame:
    """(h1, h2, leaves, saved) over the subtree of each node.

    ``nodes`` has the nodes that several conversations share, with their own totals, the
    ``weight`` of each (turns at or below it, over all conversations) and that of its parent.
    ``members`` says which conversations begin with a node.
    """
    limit, left, done = shard_turns, nodes, None
    while True:
        light, heavy = left.where(F.col("weight") <= limit), left.where(F.col("weight") > limit)
        roots = light.where(F.coalesce(F.col("parent_weight") > limit, F.lit(True)))
        # A conversation enters one shard at most, and so does the one that a node is named after.
        shard_of = members.join(roots.select(*NODE), NODE).select("conv", F.col("h1").alias("s1"), F.col("h2").alias("s2"))
        totals = staged(pass_totals_up(light.join(shard_of, "conv")), "subtree-totals")
        found = totals.select(*NODE, "leaves", "saved")
        done = found if done is None else done.union(found)
        if heavy.isEmpty():
            return done
        of_roots = totals.where("h1 = s1 and h2 = s2").groupBy(*PARENT)
        below = of_roots.agg(F.sum("leaves").alias("more_leaves"), F.sum("saved").alias("more_saved"))
        below = below.withColumnsRenamed(dict(zip(PARENT, NODE)))
        added = {c: F.col(c) + F.coalesce(f"more_{c}", F.lit(0)) for c in ("leaves", "saved")}
        left = staged(heavy.join(below, NODE, "left").withColumns(added).drop("more_leaves", "more_saved"), "upper-nodes")
        limit *= GROWTH


def prefix_tree(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    conv_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
    shard_turns: int = SHARD_TURNS,
) -> DataFrame:
    """One row for each different beginning of conversations, the empty one included.

    A node is named by ``conv_id``, the smallest conversation that begins with it, and its
    ``depth`` in turns; ``parent_conv_id`` and the depth above name its parent. ``n_convs``
    conversations begin with it, it has ``n_children``, and its subtree, itself included, has
    ``n_leaves`` nodes without children. ``saved_tokens`` are the bytes of text that need not be
    stored or read again when shared beginnings are kept once: for each node of the subtree,
    those of its last text times the conversations after the first. ``ends_sha256`` is the
    digest of the comma-joined ids, in ascending order, of the conversations that end here.

    Turns are ordered by ``turn_col``, null first, then by role; the order of what is still
    equal is fixed but arbitrary. Null roles and texts count as empty ones. Repeated rows are
    turns of their own. Ids are integers; turns without one are left out. ``conversations`` may
    name more ids, for conversations without turns, which end at the root. Without any
    conversation there is no tree. Other columns are ignored.
    """
    empty = lambda c: F.coalesce(F.col(c), F.lit(""))
    said = turns.select(
        F.col(conv_col).cast("long").alias("conv"), F.col(turn_col).alias("turn"), empty(role_col).alias("role"), empty(text_col).alias("text")
    ).where("conv is not null")
    ids = said.select("conv") if conversations is None else conversations.select(F.col(conv_col).cast("long").alias("conv")).where("conv is not null")
    members = staged(beginnings(said, ids), "beginnings")

    same = lambda c: F.max(c).alias(c)  # equal in all rows of a node
    nodes = members.groupBy(*NODE).agg(
        F.min("conv").alias("conv"), F.count("*").alias("n_convs"), F.sum("left").alias("weight"), *map(same, ["depth", *PARENT, "n_bytes"])
    )
    nodes = staged(nodes, "prefix-nodes")
    children = nodes.groupBy(*PARENT).agg(F.count("*").alias("n_children"), F.count_if(F.col("n_convs") == 1).alias("lone"))
    above = nodes.select(*[F.col(h).alias(p) for h, p in zip(NODE, PARENT)], F.col("conv").alias("parent_conv"), F.col("weight").alias("parent_weight"))
    linked = (
        nodes.join(children.withColumnsRenamed(dict(zip(PARENT, NODE))), NODE, "left")
        .join(above, PARENT, "left")
        .join(joined_digests(members.where("left = 1")), NODE, "left")
        .fillna(0, ["n_children", "lone"])
    )
    tree = staged(linked, "prefix-tree")

    own_leaves = F.when(F.col("n_children") == 0, 1).otherwise(F.col("lone")).cast("long")
    saved = (F.col("n_convs") - 1) * F.col("n_bytes")
    shared = tree.where("n_convs > 1").select(
        "conv", "depth", *NODE, *PARENT, "weight", "parent_weight", own_leaves.alias("leaves"), saved.alias("saved")
    )
    totals = subtree_totals(shared, members, shard_turns)
    return tree.join(totals, NODE, "left").select(
        F.col("conv").alias("conv_id"), F.col("depth").cast("long").alias("depth"), F.col("parent_conv").alias("parent_conv_id"),
        "n_convs", "n_children", F.coalesce("leaves", F.lit(1)).alias("n_leaves"), F.coalesce("saved", F.lit(0)).alias("saved_tokens"),
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )
