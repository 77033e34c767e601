"""The trie of conversation prefixes, with totals of every subtree.

Conversations that begin alike share work when they are trained on or served:
each distinct prefix is a node, and a node's subtree tells what sharing it saves.

Prefixes get chained digests, so equal ones meet in a grouped count. Subtree
totals come from a centroid decomposition. The tree is cut into components of
connected nodes whose subtrees have weights of one magnitude. A task decomposes
whole components: their centroids are taken out again and again, and what lies
below a centroid is added along the path from it to the component's top. A
component's total then goes to the node above it. So neither depth nor a prefix
that most conversations share makes more than a few rounds.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.llm.groups import by_task
from reviewlens.llm.storage import stored
from reviewlens.operators.skew import join_per_key

# Weights of one component's subtrees differ by less than this factor, so it has fewer branches than that.
MAGNITUDE = 1024
# Nodes that one task decomposes at once, besides one more component.
TASK_NODES = 50_000
PATH_ROWS = 10_000
NO_IDS_SHA256 = hashlib.sha256().hexdigest()


def _prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per prefix of each conversation, the empty one included, from turns in order."""
    schema = pa.schema([("conv_id", pa.int64()), ("depth", pa.int64()), ("length", pa.int64()), ("node", pa.binary()),
                        ("words", pa.int64())])
    node = b""
    for batch in batches:
        out = []
        for conv_id, depth, length, role, text in zip(*(batch.column(c).to_pylist() for c in
                                                        ("conv_id", "depth", "length", "role", "text"))):
            if depth == 1:
                node = b""
                out.append((conv_id, 0, length, node, 0))
            role, text = role.encode(), text.encode()
            node = hashlib.blake2b(b"%b%d:%b%b" % (node, len(role), role, text), digest_size=16).digest()
            out.append((conv_id, depth, length, node, len(text.split())))
            if len(out) >= PATH_ROWS:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out), schema)], schema=schema)
                out = []
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out), schema)], schema=schema)


def conversation_prefixes(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """conv_id, depth, length, node, words for every prefix of every conversation.

    A conversation is read as a stream, so it may be of any length.
    """
    text = [F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("role", "text")]
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    whole = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    numbered = (turns.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long").alias("conv_id"), "turn", *text)
                .select("conv_id", "role", "text", F.row_number().over(order).cast("long").alias("depth"),
                        F.count(F.lit(1)).over(whole).alias("length")))
    found = stored(numbered.sortWithinPartitions("conv_id", "depth")
                   .mapInArrow(_prefixes, "conv_id long, depth long, length long, node binary, words long"))
    if conversations is None:
        return found
    ids = conversations.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long").alias("conv_id")).distinct()
    silent = ids.join(found.where("depth = 0"), "conv_id", "left_anti")
    zero = F.lit(0).cast("long")
    return found.unionByName(silent.select("conv_id", zero.alias("depth"), zero.alias("length"),
                                           F.lit(b"").alias("node"), zero.alias("words")))


def _tops(up: np.ndarray) -> np.ndarray:
    """The node that each node reaches by going up."""
    while not np.array_equal(further := up[up], up):
        up = further
    return up


def subtree_sums(parent: np.ndarray, weight: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Sums of ``values`` (one row a node) over the subtree of every node of a forest.

    Parents come before their children, and a top is its own parent. ``weight``
    is that of a node's subtree, more than its children's together.
    """
    n = len(parent)
    sums, weight, up = np.zeros_like(values), weight.copy(), parent.copy()
    nodes, top = np.arange(n), _tops(up)
    while len(nodes):
        # Nodes with half of their component's weight form a path down from its top. It ends at the centroid.
        path = nodes[2 * weight[nodes] >= weight[top[nodes]]]
        end = np.zeros(n, np.int64)
        end[top[path]] = path
        centroid = end[top[path]]
        taken = np.zeros(n, bool)
        taken[centroid] = True
        nodes = nodes[~taken[nodes]]
        # Each child of a centroid is the top of a component of its own from now on.
        cut = nodes[taken[up[nodes]]]
        up[cut] = cut
        weight[path] -= np.where(path == centroid, 0, weight[centroid])
        top = _tops(up)
        total = np.zeros_like(values)
        np.add.at(total, top[nodes], values[nodes])
        below = np.where(taken[:, None], values, 0)
        np.add.at(below, parent[cut], total[cut])
        sums[path] += below[centroid]
    return sums


def _decompose(rows: pa.Table) -> list:
    """Subtree sums within the components of one task."""
    rows = rows.sort_by("depth")
    column = {name: rows[name].to_numpy() for name in rows.column_names}
    ids = pd.MultiIndex.from_arrays([column["conv_id"], column["depth"]])
    above = ids.get_indexer(pd.MultiIndex.from_arrays([column["parent"], column["depth"] - 1]))
    parent = np.where(column["is_top"] == 1, np.arange(len(rows)), above)
    sums = subtree_sums(parent, column["weight"], np.stack([column["leaves"], column["saved"]], 1))
    return [column[c] for c in ("conv_id", "depth", "parent", "is_top", "parent_band", "n_convs")] + [sums[:, 0], sums[:, 1]]


def _roll_up(nodes: DataFrame) -> DataFrame:
    """``leaves`` and ``saved`` of every node summed over its subtree, lighter components first."""
    sizes = {r.band: r.n for r in nodes.groupBy("band").agg(F.count(F.lit(1)).alias("n")).collect()}
    done: list[DataFrame] = []
    for band in sorted(sizes):
        rows = nodes.where(F.col("band") == band)
        if done:
            below = (reduce(DataFrame.unionByName, done).where((F.col("is_top") == 1) & (F.col("parent_band") == band))
                     .groupBy(F.col("parent").alias("conv_id"), (F.col("depth") - 1).alias("depth"))
                     .agg(F.sum("leaves").alias("more_leaves"), F.sum("saved").alias("more_saved")))
            rows = rows.join(below, ["conv_id", "depth"], "left")
            for c in ("leaves", "saved"):
                rows = rows.withColumn(c, F.col(c) + F.coalesce(f"more_{c}", F.lit(0)))
        tasks = F.lit(-(-sizes[band] // TASK_NODES))
        rows = rows.select("conv_id", "depth", "parent", "is_top", "parent_band", "n_convs", "weight", "leaves", "saved",
                           F.pmod(F.xxhash64("top"), tasks).alias("task"))
        done.append(stored(by_task(rows, _decompose, ("conv_id", "depth", "parent", "is_top", "parent_band", "n_convs",
                                                      "leaves", "saved"))))
    return reduce(DataFrame.unionByName, done) if done else nodes


def _joined_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of members of one node as text; runs end with their batch."""
    for batch in batches:
        if not batch.num_rows:
            continue
        owner, depth, ids = (batch.column(c).to_numpy() for c in ("owner", "depth", "conv_id"))
        starts = np.append(np.flatnonzero(np.append(True, (np.diff(owner) != 0) | (np.diff(depth) != 0))), len(ids))
        texts = [",".join(map(str, ids[a:b].tolist())) for a, b in zip(starts, starts[1:])]
        starts = starts[:-1]
        yield pa.RecordBatch.from_arrays([pa.array(owner[starts]), pa.array(depth[starts]), pa.array(ids[starts]),
                                          pa.array(texts)], ["owner", "depth", "first", "ids"])


def _id_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    current, digest = None, None
    for batch in batches:
        out = []
        for owner, depth, ids in zip(*(batch.column(c).to_pylist() for c in ("owner", "depth", "ids"))):
            if current == (owner, depth):
                digest.update(b"," + ids.encode())
                continue
            if current:
                out.append((*current, digest.hexdigest()))
            current, digest = (owner, depth), hashlib.sha256(ids.encode())
        if out:
            yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*out))), ["conv_id", "depth", "ends_sha256"])
    if current:
        yield pa.RecordBatch.from_arrays([pa.array([v]) for v in (*current, digest.hexdigest())],
                                         ["conv_id", "depth", "ends_sha256"])


def end_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of the comma-joined conv_ids, in numeric order, that end at each node (owner, depth).

    Ranges of ids are joined to text first, so the task that reads a node with
    very many ids gets one row for thousands of them.
    """
    order = ["owner", "depth", "conv_id"]
    runs = (ends.select(*order).repartitionByRange(*order).sortWithinPartitions(*order)
            .mapInArrow(_joined_ids, "owner long, depth long, first long, ids string"))
    return (runs.repartition("owner", "depth").sortWithinPartitions("owner", "depth", "first")
            .mapInArrow(_id_digests, "conv_id long, depth long, ends_sha256 string"))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct prefix of conversations (conv_id, turn, role, text), the empty one included.

    * ``conv_id, depth``: the smallest conversation that begins so, and the prefix's turns; they identify a node
    * ``parent_conv_id``: the same of the prefix one turn shorter; null at the root
    * ``n_convs, n_children, n_leaves``: conversations that begin so, next turns, and nodes without a next turn in
      the subtree
    * ``saved_tokens``: words of last turns that need no second reading, summed over the subtree
    * ``ends_sha256``: digest of the comma-joined ids of the conversations that end here

    Turns are in order of ``turn``, null first, then of role and text. Null roles
    and texts are empty; rows without a conv_id are left out. ``conversations``
    can name further conversations, which have no turns. Without any, there are
    no rows.
    """
    paths = conversation_prefixes(turns, conversations)
    nodes = paths.groupBy("node", "depth", "words").agg(
        F.min("conv_id").alias("owner"), F.count(F.lit(1)).alias("n_convs"),
        F.sum(F.col("length") - F.col("depth") + 1).alias("weight"))
    nodes = stored(nodes.withColumn("band", F.floor(F.log(float(MAGNITUDE), F.col("weight") + 0.5)).cast("long")))
    along = Window.partitionBy("conv_id").orderBy("depth")
    above = join_per_key(paths.select("conv_id", "depth", "length", "node"), nodes.drop("depth"), "node", ["conv_id"],
                         nodes.select("node", "n_convs"), "n_convs")
    placed = stored(above.drop("node").withColumn("parent", F.lag("owner").over(along))
                    .withColumn("parent_band", F.lag("band").over(along))
                    .withColumn("is_top", F.coalesce(F.col("parent_band") != F.col("band"), F.lit(True)))
                    .withColumn("top", F.last(F.when(F.col("is_top"), F.struct("owner", "depth")), True).over(along)))
    tree = (placed.where("conv_id = owner")
            .withColumn("leaves", (F.col("weight") == F.col("n_convs")).cast("long"))
            .withColumn("saved", (F.col("n_convs") - 1) * F.col("words"))
            .withColumn("is_top", F.col("is_top").cast("long"))
            .fillna({"parent": 0, "parent_band": -1}))
    rolled = _roll_up(tree)
    children = (rolled.where("depth > 0").groupBy(F.col("parent").alias("conv_id"), (F.col("depth") - 1).alias("depth"))
                .agg(F.count(F.lit(1)).alias("n_children")))
    return (rolled.join(children, ["conv_id", "depth"], "left")
            .join(end_digests(placed.where("depth = length")), ["conv_id", "depth"], "left")
            .select("conv_id", "depth", F.when(F.col("depth") > 0, F.col("parent")).alias("parent_conv_id"), "n_convs",
                    F.coalesce("n_children", F.lit(0)).cast("long").alias("n_children"), F.col("leaves").alias("n_leaves"),
                    F.col("saved").alias("saved_tokens"), F.coalesce("ends_sha256", F.lit(NO_IDS_SHA256)).alias("ends_sha256")))
