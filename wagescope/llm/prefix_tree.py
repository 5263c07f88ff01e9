"""The tree of conversation beginnings: which turns conversations share before they part.

Every distinct sequence of first turns is a node. To add up what lies below each
node, the tree is walked once around (an Euler tour): an arc enters every node
and another leaves it, and each arc names the one that follows. Ranking this list
gives sums over all arcs before each arc; the sum at a node's exit less that at its
entry is the sum over its subtree, however deep or wide it is.

The list is ranked in parallel. In each round about a third of its arcs, no two of them
neighbours, are taken out and their weight is passed on to the arc before them, until what is
left fits into a task; then the arcs return in reverse order. All rounds
together read a few times as many rows as there are arcs.
"""

from __future__ import annotations

import hashlib
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .common import checkpointed

#: Arcs that one task ranks by itself.
ARCS_IN_TASK = 16_384
#: Children that one task puts in order, and conversation ids joined into one piece of a list (as a power of two).
SIBLINGS, IDS_SHIFT = 8192, 14
NODE = ["depth", "hash", "check"]


def _beginnings(turns: DataFrame) -> DataFrame:
    """A row per conversation and turn that names the node reached there and the one before."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    own = turns.select("conv_id", "turn", F.length(text).cast("long").alias("size"),
                       F.xxhash64(F.lit(1), role, text).alias("a"), F.xxhash64(F.lit(2), text, role).alias("b"))
    order = Window.partitionBy("conv_id").orderBy("turn", "a", "b")
    placed = own.select("conv_id", "size", "a", "b", F.row_number().over(order).cast("long").alias("depth"), F.lead("a").over(order).isNull().alias("last"))
    # A node's hashes combine those of its turns, each mixed with its place.
    placed = placed.withColumns({"a": F.xxhash64("a", "b", "depth"), "b": F.xxhash64("depth", "b", "a")})
    so_far = Window.partitionBy("conv_id").orderBy("depth").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = placed.withColumns({"hash": F.bit_xor("a").over(so_far), "check": F.bit_xor("b").over(so_far)})
    return placed.select("conv_id", *NODE, "size", "last", F.col("hash").bitwiseXOR(F.col("a")).alias("up_hash"),
                         F.col("check").bitwiseXOR(F.col("b")).alias("up_check"))


def _id_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of each node's conversation ids (columns NODE and conv_id), ascending and joined by commas.

    Ids are joined in pieces first; the pieces then stream through one running
    digest per node, so that no list has to fit into memory.
    """
    pieces = (ends.groupBy(*NODE, F.shiftright("conv_id", IDS_SHIFT).alias("piece"))
              .agg(F.array_join(F.array_sort(F.collect_set("conv_id")), ",").alias("ids")))

    def digest(batches):
        node, running = None, None
        for batch in batches:
            found = []
            for *key, ids in batch[[*NODE, "ids"]].itertuples(index=False):
                if key != node:
                    if running:
                        found.append((*node, running.hexdigest()))
                    node, running = key, hashlib.sha256(ids.encode())
                else:
                    running.update(b"," + ids.encode())
            yield pd.DataFrame(found, columns=[*NODE, "ends_sha256"])
        if running:
            yield pd.DataFrame([(*node, running.hexdigest())], columns=[*NODE, "ends_sha256"])

    return (pieces.repartition(*NODE).sortWithinPartitions(*NODE, "piece")
            .mapInPandas(digest, "depth long, hash long, check long, ends_sha256 string"))


def _tour(nodes: DataFrame) -> DataFrame:
    """The arcs of the tour: id, next and previous arc, and the sums gathered up to the next arc.

    Node n is entered by arc 2n and left by arc 2n + 1. The children of a node are
    dealt into groups of bounded size, ordered within them, and the groups are linked.
    """
    groups = F.ceil(F.col("siblings") / SIBLINGS)
    kids = (nodes.where("up is not null").select("node", "up", F.pmod(F.xxhash64("node"), groups).alias("group")))
    order = Window.partitionBy("up", "group").orderBy("node")
    kids = kids.withColumn("following", F.lead("node").over(order))
    heads = (kids.groupBy("up", "group").agg(F.min("node").alias("head"))
             .withColumn("next_head", F.lead("head").over(Window.partitionBy("up").orderBy("group"))))
    first = heads.groupBy(F.col("up").alias("node")).agg(F.min_by("head", "group").alias("child"))
    following = kids.join(heads.select("up", "group", "next_head"), ["up", "group"]).select("node", F.coalesce("following", "next_head").alias("following"))

    linked = nodes.join(first, "node", "left").join(following, "node", "left")
    enter = F.struct((F.col("node") * 2).alias("arc"), F.coalesce(F.col("child") * 2, F.col("node") * 2 + 1).alias("next"),
                     F.col("child").isNull().cast("long").alias("leaves"), F.col("saved"))
    leave = F.struct((F.col("node") * 2 + 1).alias("arc"), F.coalesce(F.col("following") * 2, F.col("up") * 2 + 1).alias("next"),
                     F.lit(0).cast("long").alias("leaves"), F.lit(0).cast("long").alias("saved"))
    arcs = checkpointed(linked.select(F.inline(F.array(enter, leave))))
    before = arcs.where("next is not null").select(F.col("next").alias("arc"), F.col("arc").alias("previous"))
    return arcs.join(before, "arc", "left")


def rank_list(arcs: DataFrame, most_in_task: int = ARCS_IN_TASK) -> DataFrame:
    """Sums of ``leaves`` and ``saved`` over all arcs before each ``arc`` of a linked list.

    ``arcs`` has arc, next and previous (null at the ends), leaves and saved.
    """
    chance = lambda arc, turn: F.xxhash64(F.lit(turn), arc)
    out_of, taken, turn = checkpointed(arcs.select("arc", "next", "previous", "leaves", "saved")), [], 0
    while out_of.count() > most_in_task:
        # An arc leaves if it draws the lowest number among its neighbours, which therefore stay.
        lowest = (chance("arc", turn) < chance("next", turn)) & (chance("arc", turn) < chance("previous", turn))
        marked = out_of.withColumn("out", F.coalesce(F.col("next").isNotNull() & F.col("previous").isNotNull() & lowest, F.lit(False)))
        gone = marked.where("out")
        taken.append(gone.select("arc", "next", "leaves", "saved"))
        nothing = F.lit(None).cast("long")
        zero = F.lit(0).cast("long")
        news = (marked.where("not out").select("arc", "next", "previous", "leaves", "saved", nothing.alias("new_next"), nothing.alias("new_previous"))
                .union(gone.select("previous", nothing, nothing, "leaves", "saved", "next", nothing))
                .union(gone.select("next", nothing, nothing, zero, zero, nothing, "previous")))
        out_of = checkpointed(news.groupBy("arc").agg(
            F.coalesce(F.max("new_next"), F.max("next")).alias("next"), F.coalesce(F.max("new_previous"), F.max("previous")).alias("previous"),
            F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved")))
        turn += 1

    def follow(batches):
        rows = pd.concat(list(batches))
        after = {arc: rest for arc, *rest in zip(rows["arc"].tolist(), rows["next"].tolist(), rows["leaves"].tolist(), rows["saved"].tolist())}
        arc, leaves, saved, found = next(iter(rows["arc"][rows["previous"].isna()])), 0, 0, []
        while arc in after:
            found.append((arc, leaves, saved))
            arc, more_leaves, more_saved = after[arc]
            leaves, saved = leaves + more_leaves, saved + more_saved
        yield pd.DataFrame(found, columns=["arc", "leaves_before", "saved_before"])

    ids = out_of.select("arc", F.coalesce("next", F.lit(-1)).alias("next"), "leaves", "saved", "previous")
    ranked = [checkpointed(ids.repartition(1).mapInPandas(follow, "arc long, leaves_before long, saved_before long"))]
    for gone in reversed(taken):
        known = reduce(DataFrame.union, ranked).withColumnRenamed("arc", "next")
        ranked.append(checkpointed(gone.join(known, "next").select(
            "arc", (F.col("leaves_before") - F.col("leaves")).alias("leaves_before"), (F.col("saved_before") - F.col("saved")).alias("saved_before"))))
    return reduce(DataFrame.union, ranked)


def conversation_tree(turns: DataFrame, conversations: DataFrame | None = None, most_in_task: int = ARCS_IN_TASK) -> DataFrame:
    """A row for every distinct beginning of the conversations in ``turns`` (conv_id, turn, role, text).

    Turns are put in order by ``turn``, null first; turns with equal numbers follow in a
    fixed but arbitrary order. A null role or text counts as an empty one. ``conversations``
    (conv_id) may name conversations without any turn, which end at the root. Rows
    without a conv_id are ignored, and so are other columns. No conversations, no rows.

    Returns, for the node ``depth`` turns from the root: conv_id (the smallest that starts this
    way), parent_conv_id (that of the node above), n_convs, n_children, n_leaves (nodes without
    children in its subtree, itself included), saved_tokens (characters that need not be stored again
    in its subtree, because conversations share them) and ends_sha256 (digest of the ids
    of conversations that end here, ascending and comma-joined).
    """
    known = turns.where("conv_id is not null")
    paths = checkpointed(_beginnings(known))
    everyone = known.select("conv_id")
    if conversations is not None:
        everyone = everyone.union(conversations.where("conv_id is not null").select("conv_id"))
    everyone = everyone.distinct()
    if everyone.isEmpty():
        return turns.sparkSession.createDataFrame([], "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, "
                                                      "n_leaves long, saved_tokens long, ends_sha256 string")
    zero = F.lit(0).cast("long")
    root = everyone.agg(F.count("*").alias("n_convs"), F.min("conv_id").alias("conv_id")).select(
        zero.alias("depth"), zero.alias("hash"), zero.alias("check"), "n_convs", "conv_id", zero.alias("size"),
        F.lit(None).cast("long").alias("up_hash"), F.lit(None).cast("long").alias("up_check"))
    nodes = (paths.groupBy(*NODE).agg(F.count("*").alias("n_convs"), F.min("conv_id").alias("conv_id"),
                                      *[F.max(c).alias(c) for c in ("size", "up_hash", "up_check")]).unionByName(root))
    nodes = checkpointed(nodes.withColumn("node", F.monotonically_increasing_id()))

    above = nodes.select((F.col("depth") + 1).alias("depth"), F.col("hash").alias("up_hash"), F.col("check").alias("up_check"),
                         F.col("node").alias("up"), F.col("conv_id").alias("parent_conv_id"))
    nodes = nodes.join(above, ["depth", "up_hash", "up_check"], "left")
    children = nodes.where("up is not null").groupBy("up").agg(F.count("*").alias("siblings"))
    nodes = checkpointed(nodes.join(children, "up", "left").join(children.select(F.col("up").alias("node"), F.col("siblings").alias("n_children")), "node", "left")
                         .withColumn("saved", (F.col("n_convs") - 1) * F.col("size")))

    sums = rank_list(_tour(nodes), most_in_task)
    below = (sums.groupBy(F.shiftright("arc", 1).alias("node"))
             .agg((F.max("leaves_before") - F.min("leaves_before")).alias("n_leaves"), (F.max("saved_before") - F.min("saved_before")).alias("saved_tokens")))
    turnless = everyone.join(paths.select("conv_id").distinct(), "conv_id", "left_anti").select(zero, zero, zero, "conv_id")
    digests = _id_digests(paths.where("last").select(*NODE, "conv_id").union(turnless))
    return (nodes.join(below, "node").join(digests, NODE, "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", zero).alias("n_children"), "n_leaves", "saved_tokens",
                    F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")))
