"""The prefix trie of a table of conversations: what their openings share.

Every distinct sequence of first turns is a node.  Its subtree shows how many
ways conversations go on from there, and how many bytes of repeated turns a
prefix cache would save.  Totals of all subtrees come from parallel tree
contraction: chains of nodes with a single child are compressed, then leaves are
raked into their parents, until only the root is left; the nodes taken away are
then filled in again from what they led to.  Both steps are joins, so neither a
long conversation nor a common opening lands in one task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlab.llm.staging import Staging
from eventlab.session import ship_code

#: Range of conversation ids whose decimal forms are joined in one piece.
ID_RANGE = 1 << 16
#: The node of no turns at all.
ROOT = "named_struct('a', 0L, 'b', 0L)"


def _prefixes(turns: DataFrame, staging: Staging) -> DataFrame:
    """Each turn of each conversation with the node of the turns up to it: conv_id,
    depth, node, parent, bytes, last (whether the conversation ends there).

    A node is 128 bits: of every turn before it, position, role and text are hashed
    together and the hashes joined by exclusive or.  Conversations are cut into
    ranges of turns, so positions and hashes are first found inside each range.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    rows = turns.filter("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.col("turn").alias("turn"),
        F.xxhash64(role, text).alias("x"),
        F.xxhash64(F.lit(1), text, role).alias("y"),
        F.octet_length(text).cast("long").alias("bytes"),
    )
    ranges = rows.repartitionByRange("conv_id", F.col("turn").asc_nulls_first(), "x", "y")
    rows = staging.save(ranges.withColumn("range", F.spark_partition_id()), "turns")
    part = ["conv_id", "range"]
    inside = Window.partitionBy(*part).orderBy(F.col("turn").asc_nulls_first(), "x", "y").rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy("conv_id").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    sizes = rows.groupBy(*part).agg(F.count("*").alias("size"))
    sizes = sizes.withColumn("start", F.coalesce(F.sum("size").over(earlier), F.lit(0)))
    sizes = sizes.withColumn("length", F.sum("size").over(Window.partitionBy("conv_id")))
    depth = F.col("start") + F.row_number().over(inside)
    rows = rows.join(sizes, part).withColumn("depth", depth.cast("long"))
    rows = rows.withColumns({"x": F.xxhash64("depth", "x", "y"), "y": F.xxhash64("y", "x", "depth")})
    rows = staging.save(rows.select(*part, "depth", "x", "y", "bytes", (F.col("depth") == F.col("length")).alias("last")), "placed")
    before = rows.groupBy(*part).agg(F.bit_xor("x").alias("p"), F.bit_xor("y").alias("q"))
    none = F.lit(0).cast("long")
    before = before.select(*part, *(F.coalesce(F.bit_xor(c).over(earlier), none).alias(f"before_{c}") for c in "pq"))
    inside = Window.partitionBy(*part).orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    a = F.bit_xor("x").over(inside).bitwiseXOR(F.col("before_p"))
    b = F.bit_xor("y").over(inside).bitwiseXOR(F.col("before_q"))
    found = rows.join(before, part).withColumns({"a": a, "b": b})
    parent = F.struct(F.col("a").bitwiseXOR(F.col("x")).alias("a"), F.col("b").bitwiseXOR(F.col("y")).alias("b"))
    return staging.save(found.select("conv_id", "depth", F.struct("a", "b").alias("node"), parent.alias("parent"), "bytes", "last"), "prefixes")


def _id_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of the ids at each node, ascending and joined by commas: node, ends_sha256.

    Ids are sorted and joined in ranges; a node's ranges then pass through its
    hash one by one, so memory stays bounded however many there are.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node = digest = None
        done: list[tuple[dict, str]] = []
        for batch in batches:
            for key, ids in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if key == node:
                    digest.update(b"," + ids.encode())
                    continue
                if node is not None:
                    done.append((node, digest.hexdigest()))
                node, digest = key, hashlib.sha256(ids.encode())
            yield emit(done, batch.schema.field(0).type)
            done = []
        if node is not None:
            yield emit([(node, digest.hexdigest())], batch.schema.field(0).type)

    def emit(done: list[tuple[dict, str]], kind: pa.DataType) -> pa.RecordBatch:
        nodes, digests = pa.array([n for n, _ in done], kind), pa.array([d for _, d in done], pa.string())
        return pa.RecordBatch.from_arrays([nodes, digests], ["node", "ends_sha256"])

    joined = F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",")
    ranges = ends.groupBy("node", F.floor(F.col("conv_id") / ID_RANGE).alias("range")).agg(joined.alias("ids"))
    ordered = ranges.repartition("node").sortWithinPartitions("node", "range").select("node", "ids")
    return ordered.mapInArrow(run, "node struct<a: bigint, b: bigint>, ends_sha256 string")


def _compress(active: DataFrame, staging: Staging, turn: int) -> tuple[DataFrame, DataFrame]:
    """Take away every node with a single child: (the nodes left, the nodes gone).

    A node gone knows the first node below it that stays (``to``) and what lies
    between: its total is ``leaves`` and ``saved`` plus the total of that node.
    """
    gone = active.filter("kids = 1 and parent is not null")
    gone = gone.select("node", "parent", "depth", "edge_leaves", "edge_saved", F.col("child").alias("to"), (F.col("leaves") + F.col("child_leaves")).alias("leaves"), (F.col("saved") + F.col("child_saved")).alias("saved"))
    nodes = gone.select(F.col("node").alias("to"), F.lit(False).alias("final"))
    jumps = gone.join(nodes, "to", "left").withColumn("final", F.coalesce("final", F.lit(True)))
    jumps, step = staging.save(jumps, f"jumps-{turn}-0"), 0
    # Each step doubles how far the pointers reach down their chain.
    while not (short := jumps.filter("not final")).isEmpty():
        step += 1
        next_ = jumps.select(F.col("node").alias("to"), F.col("to").alias("next"), F.col("final").alias("next_final"), F.col("leaves").alias("more_leaves"), F.col("saved").alias("more_saved"))
        longer = short.join(next_, "to").select(
            "node", "parent", "depth", "edge_leaves", "edge_saved",
            F.col("next").alias("to"),
            (F.col("leaves") + F.col("more_leaves")).alias("leaves"),
            (F.col("saved") + F.col("more_saved")).alias("saved"),
            F.col("next_final").alias("final"),
        )
        jumps = staging.save(jumps.filter("final").unionByName(longer), f"jumps-{turn}-{step}")
    # What follows a chain hangs on the parent of the chain's top.
    whole = F.struct("parent", (F.col("edge_leaves") + F.col("leaves")).alias("leaves"), (F.col("edge_saved") + F.col("saved")).alias("saved"))
    tops = jumps.groupBy(F.col("to").alias("node")).agg(F.min_by(whole, "depth").alias("top"))
    kept = active.filter("kids != 1 or parent is null").join(tops, "node", "left").withColumns({
        "parent": F.coalesce("top.parent", "parent"),
        "edge_leaves": F.coalesce("top.leaves", "edge_leaves"),
        "edge_saved": F.coalesce("top.saved", "edge_saved"),
    }).drop("top")
    return kept, jumps.select("node", "to", "leaves", "saved")


def subtree_totals(tree: DataFrame, staging: Staging) -> DataFrame:
    """Sums over every node's subtree, itself included: node, leaves, saved.

    ``tree`` has node, parent (null for the root), depth, leaves and saved.  Each
    turn leaves at most half of the leaves, however deep or wide the tree is.
    """
    zero = F.lit(0).cast("long")
    active, gone, raked, turn = tree.withColumns({"edge_leaves": zero, "edge_saved": zero}), [], [], 0
    while True:
        # The children of a node with several are only counted.
        children = active.filter("parent is not null").groupBy(F.col("parent").alias("node")).agg(
            F.count("*").alias("kids"), F.min("node").alias("child"),
            F.sum("edge_leaves").alias("child_leaves"), F.sum("edge_saved").alias("child_saved"),
        )
        active = active.join(children, "node", "left").withColumn("kids", F.coalesce("kids", zero))
        active, chained = _compress(staging.save(active, f"active-{turn}"), staging, turn)
        active = staging.save(active, f"compressed-{turn}")
        leaves, inner = active.filter("kids = 0"), active.filter("kids > 0")
        gone.append(chained)
        raked.append(leaves.select("node", "leaves", "saved"))
        if inner.isEmpty():
            break
        gains = leaves.groupBy(F.col("parent").alias("node")).agg(
            F.sum(F.col("leaves") + F.col("edge_leaves")).alias("more_leaves"), F.sum(F.col("saved") + F.col("edge_saved")).alias("more_saved")
        )
        active = inner.join(gains, "node", "left").select(
            "node", "parent", "depth", "edge_leaves", "edge_saved",
            (F.col("leaves") + F.coalesce("more_leaves", zero)).alias("leaves"), (F.col("saved") + F.coalesce("more_saved", zero)).alias("saved"),
        )
        turn += 1
    totals = None
    for turn in range(len(gone) - 1, -1, -1):
        totals = raked[turn] if totals is None else totals.union(raked[turn])
        below = totals.select(F.col("node").alias("to"), F.col("leaves").alias("more_leaves"), F.col("saved").alias("more_saved"))
        filled = gone[turn].join(below, "to").select(
            "node", (F.col("leaves") + F.col("more_leaves")).alias("leaves"), (F.col("saved") + F.col("more_saved")).alias("saved")
        )
        totals = staging.save(totals.union(filled), f"totals-{turn}")
    return totals


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct opening of the conversations in ``turns`` (conv_id, turn,
    role, text; other columns are ignored).

    Turns are taken in order of ``turn``, null first and equal ones in an order that
    their content fixes; a null role or text is empty, and a turn without conv_id
    belongs to no conversation.  ``conversations`` may add ids (conv_id) that have
    no turns: they end at the root.  Returns conv_id (the smallest of those that
    open so), depth (turns), parent_conv_id (null for the root), n_convs,
    n_children, n_leaves (ways to end below), saved_tokens (bytes of turns below
    that repeat an earlier conversation's), ends_sha256 (digest of the ids that end
    here, ascending and joined by commas).  Without any conversation there is no row.
    """
    ship_code()
    staging = Staging(turns.sparkSession, "prefix-trie")
    found = _prefixes(turns, staging)
    ids = found.filter("depth = 1").select("conv_id", F.lit(1).alias("has_turns"))
    if conversations is not None:
        named = conversations.filter("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id"))
        ids = ids.union(named.select("conv_id", F.lit(0))).groupBy("conv_id").agg(F.max("has_turns").alias("has_turns"))
    ids = staging.save(ids, "conversations")
    nodes = found.groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"),
        F.first("parent").alias("parent"), F.first("depth").alias("depth"), F.first("bytes").alias("bytes"),
    )
    zero = F.lit(0).cast("long")
    root = ids.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).filter("n_convs > 0")
    root = root.select(F.expr(ROOT).alias("node"), "conv_id", "n_convs", F.lit(None).cast("struct<a: bigint, b: bigint>").alias("parent"), zero.alias("depth"), zero.alias("bytes"))
    nodes = staging.save(nodes.union(root), "nodes")
    children = nodes.filter("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    nodes = staging.save(nodes.join(children, "node", "left").withColumn("n_children", F.coalesce("n_children", zero)), "family")
    tree = nodes.select(
        "node", "parent", "depth", F.when(F.col("n_children") == 0, 1).otherwise(0).cast("long").alias("leaves"),
        ((F.col("n_convs") - 1) * F.col("bytes")).alias("saved"),
    )
    totals = subtree_totals(tree, staging)
    ends = found.filter("last").select("node", "conv_id").union(ids.filter("has_turns = 0").select(F.expr(ROOT), "conv_id"))
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return nodes.join(totals, "node").join(_id_digests(ends), "node", "left").join(parents, "parent", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children",
        F.col("leaves").alias("n_leaves"), F.col("saved").alias("saved_tokens"),
        F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"),
    )
