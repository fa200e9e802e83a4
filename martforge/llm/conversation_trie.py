"""The trie of conversation prefixes: which beginnings conversations share, and what training
on each beginning once would save.

Identical conversations collapse into one weighted sequence before anything is expanded. A
sequence that is no proper prefix of another is a leaf. Every sequence then adds its weight to
its prefixes, the nodes. A prefix is known by two 64-bit digests, so texts are read once and
never shuffled.

Sums over subtrees need no walk along the trie. A node belongs to the sequence with the
smallest conversation id through it; the nodes of one sequence are then its last ones, so what
they hold below any depth is a difference of running totals along that sequence.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martforge.llm.tables import stored, with_total_before

NODE = ["depth", "a", "b"]
#: Turns of one conversation, and ids of members of one node, that one task handles together.
TURN_BLOCK = 4096
ID_BLOCK = 1 << 16


def _numbered(turns: DataFrame, block: int) -> DataFrame:
    """Turns in order: (conv_id, depth, a, b, chars), where a and b digest place and content."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    rows = turns.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long"), F.col("turn").cast("long").alias("turn"),
        F.xxhash64(F.lit(1), role, text).alias("x"), F.xxhash64(F.lit(2), role, text).alias("y"),
        F.length(text).cast("long").alias("chars")).withColumn("block", F.floor(F.col("turn") / block))
    # A join never matches null, so turns without a number get a block below all others.
    rows = rows.withColumn("block", F.coalesce("block", F.lit(-1 << 62)))
    ordered = with_total_before(rows, "conv_id", "block", ["turn", "x", "y"], F.lit(1), "before")
    depth = (F.col("before") + 1).cast("long")
    return ordered.select("conv_id", depth.alias("depth"), F.xxhash64(depth, "x").alias("a"), F.xxhash64(depth, "y").alias("b"), "chars")


def _paths(turns: DataFrame, block: int) -> DataFrame:
    """Digests of every prefix of every sequence, and its characters before the last turn and with it."""
    rows = turns.withColumn("block", F.floor(F.col("depth") / block))
    upto = Window.partitionBy("conv_id", "block").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    totals = {"a": F.bit_xor, "b": F.bit_xor, "upto": F.sum}
    rows = rows.withColumn("upto", F.col("chars"))
    starts = (rows.groupBy("conv_id", "block").agg(*[f(c).alias(c) for c, f in totals.items()])
              .select("conv_id", "block", *[f(c).over(earlier).alias(f"{c}_0") for c, f in totals.items()])
              .where("upto_0 IS NOT NULL"))
    rows = rows.select("conv_id", "block", "depth", "chars", *[f(c).over(upto).alias(c) for c, f in totals.items()])
    first = {c: F.coalesce(f"{c}_0", F.lit(0)) for c in totals}
    total = F.col("upto") + first["upto"]
    return rows.join(starts, ["conv_id", "block"], "left").select(
        "conv_id", "depth", F.col("a").bitwiseXOR(first["a"]).alias("a"), F.col("b").bitwiseXOR(first["b"]).alias("b"),
        (total - F.col("chars")).alias("before"), total.alias("upto"))


def _digest_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's list of ids, which comes in parts that are next to each other."""
    node, digest, out = None, None, []
    for batch in batches:
        for *key, part in zip(*(batch.column(c).to_pylist() for c in [*NODE, "ids"])):
            if key == node:
                digest.update(b",")
            else:
                if digest:
                    out.append((*node, digest.hexdigest()))
                node, digest = key, hashlib.sha256()
            digest.update(part.encode())
        if out:
            yield _digest_batch(out)
            out = []
    if digest:
        yield _digest_batch([(*node, digest.hexdigest())])


def _digest_batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], [*NODE, "ends_sha256"])


def _ends(whole: DataFrame, block: int) -> DataFrame:
    """Digest of the ascending, comma-joined ids of the conversations that are equal."""
    ids = F.array_join(F.transform(F.sort_array(F.collect_list("conv_id")), lambda i: i.cast("string")), ",")
    parts = whole.groupBy(*NODE, F.floor(F.col("conv_id") / block).alias("part")).agg(ids.alias("ids"))
    return (parts.repartition(*NODE).sortWithinPartitions(*NODE, "part")
            .mapInArrow(_digest_lists, "depth long, a long, b long, ends_sha256 string"))


def prefix_trie(turns: DataFrame, conv_ids: DataFrame | None = None, turn_block: int = TURN_BLOCK,
                id_block: int = ID_BLOCK) -> DataFrame:
    """One row per distinct beginning of the conversations, the empty one included.

    Needs conv_id, turn, role and text; other columns are ignored, and so are rows without
    conv_id. Turns go by number, null first; equal numbers in an order that only their content
    decides, so repeated rows are turns of their own. Null roles and texts are empty.
    ``conv_ids`` may name conversations (conv_id) that have no turns. No conversations give no rows.

    Returns conv_id (the smallest that begins so), depth (turns), parent_conv_id (null for the
    empty beginning), n_convs (conversations that begin so), n_children, n_leaves (nodes
    without children below it, or itself), saved_tokens (characters of last turns times the
    conversations beyond the first, over all nodes from here down) and ends_sha256 (of the ids
    of the conversations that end here, ascending and joined by commas).
    """
    numbered = stored(_numbered(turns, turn_block), "turns")
    whole = numbered.groupBy("conv_id").agg(F.count("*").alias("depth"), F.bit_xor("a").alias("a"), F.bit_xor("b").alias("b"))
    if conv_ids is not None:
        named = conv_ids.select(F.col("conv_id").cast("long")).where("conv_id IS NOT NULL").distinct()
        whole = named.join(whole, "conv_id", "full").select("conv_id", *[F.coalesce(c, F.lit(0)).alias(c) for c in NODE])
    sequences = stored(whole.groupBy(*NODE).agg(F.count("*").alias("weight"), F.min("conv_id").alias("conv_id"))
                       .join(_ends(whole, id_block), NODE), "sequences")

    none = F.lit(0).cast("long")
    roots = sequences.select("conv_id", *[none.alias(c) for c in (*NODE, "before", "upto")])
    paths = _paths(numbered.join(sequences.select("conv_id"), "conv_id"), turn_block)
    steps = stored(roots.unionByName(paths), "paths")

    longer = (steps.join(sequences.select("conv_id", F.col("depth").alias("end")), "conv_id").where("depth < end")
              .select(*NODE).distinct())
    leaves = sequences.join(longer, NODE, "left_anti").select("conv_id", F.lit(1).alias("leaf"))

    # Stored, so that the join reads plain shuffles, which Spark can split where many conversations begin alike.
    lowest = stored(steps.groupBy(*NODE).agg(F.min("conv_id").alias("low")), "nodes")
    own = F.col("low") == F.col("conv_id")
    owned = steps.join(lowest, NODE).groupBy("conv_id").agg(
        F.min(F.when(own, F.col("depth"))).alias("own_from"), F.min(F.when(own, F.col("before"))).alias("own_before"),
        F.max(F.when(~own, F.col("low"))).alias("above"), F.max("upto").alias("all"))
    facts = (sequences.select("conv_id", "weight", "ends_sha256", F.col("depth").alias("end"))
             .join(owned, "conv_id").join(leaves, "conv_id", "left"))

    def total(value: Column) -> Column:
        return F.coalesce(F.sum(value), F.lit(0)).cast("long")

    depth, begins = F.col("depth"), F.col("own_from")
    parent = F.when(depth > begins, F.col("conv_id")).when(depth == begins, F.col("above"))
    child = (begins <= depth + 1) & (depth < F.col("end"))
    # All last turns below, once for each conversation, less once for each node.
    saved = F.col("weight") * (F.col("all") - F.col("before")) - F.when(
        begins.isNotNull(), F.col("all") - F.greatest("before", "own_before")).otherwise(0)
    nodes = steps.join(facts, "conv_id").groupBy(*NODE).agg(
        F.min("conv_id").alias("conv_id"), F.max(parent).alias("parent_conv_id"), total(F.col("weight")).alias("n_convs"),
        total(child.cast("long")).alias("n_children"), total(F.col("leaf")).alias("n_leaves"), total(saved).alias("saved_tokens"),
        F.max(F.when(depth == F.col("end"), F.col("ends_sha256"))).alias("ends_sha256"))
    return nodes.select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                        F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"))
