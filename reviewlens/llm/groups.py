"""Comparing the members of groups of any size, and joining what was linked.

``deal_to_tasks`` lets every two members of a group meet in some task while no
task gets more than two blocks of it. Where only components are wanted,
``link_groups`` gets by with far fewer meetings. ``link_members`` finds, inside a
task, links that connect the same members as all links would, and ``connect``
joins links from all tasks to components.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.llm.storage import stored

ARROW_TYPES = {"long": pa.int64(), "double": pa.float64(), "binary": pa.binary()}


def deal_to_tasks(members: DataFrame, group: str, member: str, block_rows: int, weight: str | None = None,
                  block_weight: int = 1) -> DataFrame:
    """``members`` with the columns ``task, block, home``; groups of one are left out.

    A group of up to ``block_rows`` is one task. A larger one is cut into blocks
    by a hash of ``member``, and there is a task for every two blocks. Two
    members of one block meet in several tasks, but in only one with ``home`` set.
    With a ``weight`` column, blocks also hold about ``block_weight`` of it at most.
    """
    blocks = F.count(F.lit(1)) / block_rows
    if weight:
        blocks = F.greatest(blocks, F.sum(weight) / block_weight)
    sizes = (members.groupBy(group).agg(F.count(F.lit(1)).alias("_n"), F.ceil(blocks).alias("_blocks"))
             .where(F.col("_n") > 1).withColumnRenamed(group, "_group"))
    own = F.pmod(F.xxhash64(member, F.lit("block")), F.col("_blocks"))
    others = F.filter(F.sequence(F.lit(0).cast("long"), F.col("_blocks") - 1), lambda b: b != F.col("_own"))
    return (members.join(sizes, F.col(group) == F.col("_group")).withColumn("_own", own)
            .withColumn("_other", F.explode(F.when(F.col("_blocks") == 1, F.array("_own")).otherwise(others)))
            .withColumn("block", F.col("_own"))
            .withColumn("home", (F.col("_blocks") == 1) | (F.col("_other") == (F.col("_own") + 1) % F.col("_blocks")))
            .withColumn("task", F.xxhash64(group, F.least("_own", "_other"), F.greatest("_own", "_other")))
            .drop("_group", "_n", "_blocks", "_own", "_other"))


def by_task(rows: DataFrame, work: Callable[[pa.Table], Sequence], names: tuple[str, ...]) -> DataFrame:
    """Run ``work`` on the rows of each ``task``; it returns columns named ``names``, or nothing.

    Columns are longs unless a type follows the name, as in ``"score double"``.

    Tasks are streamed from sorted partitions, so many small ones cost little.
    """
    columns = [(name if " " in name else f"{name} long").split() for name in names]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def finish(parts):
            found = work(pa.Table.from_batches(parts))
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(c, ARROW_TYPES[kind]) for c, (_, kind) in zip(found, columns)],
                                                 [name for name, _ in columns])

        waiting: list[pa.RecordBatch] = []
        current = None
        for batch in batches:
            if not batch.num_rows:
                continue
            task = batch.column("task").to_numpy()
            starts = np.append(np.flatnonzero(np.diff(task, prepend=task[0] + 1)), len(task))
            for a, b in zip(starts, starts[1:]):
                if waiting and task[a] != current:
                    yield from finish(waiting)
                    waiting = []
                current = task[a]
                waiting.append(batch.slice(a, b - a))
        if waiting:
            yield from finish(waiting)

    return (rows.repartition("task").sortWithinPartitions("task")
            .mapInArrow(run, ", ".join(map(" ".join, columns))))


def link_members(n: int, linked: Callable[[int, np.ndarray], np.ndarray]) -> list[tuple[int, int]]:
    """(first, other) for every member that can be reached over links from an earlier one, of 0 to n - 1.

    ``first`` is the component's first member. ``linked(i, rest)`` tells which of
    ``rest`` are linked with i. Members that have been reached are not compared
    again, so a group of alike members needs little more than one comparison each,
    and nothing is missed.
    """
    unreached, stars = np.arange(n), []
    while len(unreached):
        first = int(unreached[0])
        queue, unreached = [first], unreached[1:]
        while queue and len(unreached):
            i = queue.pop()
            hit = linked(i, unreached)
            found = unreached[hit].tolist()
            stars += [(first, j) for j in found]
            queue += found
            unreached = unreached[~hit]
    return stars


def link_groups(members: DataFrame, group: str, details: DataFrame, work: Callable[[pa.Table], Sequence],
                block_rows: int, weight: str | None = None, block_weight: int = 1,
                prepare: Callable[[DataFrame], DataFrame] = lambda rows: rows) -> DataFrame:
    """Links (a, b) that connect the members of every group as all their links would.

    ``members`` has a row for each group and doc_id, and ``details`` what ``work``
    needs to know of a doc_id. ``work`` gets the rows of a task and returns links as
    ``link_members`` finds them, with members in the order of their doc_id. ``prepare``
    may turn the details into what ``work`` needs, once their ``task`` is known: large
    columns made there are shuffled only once.

    A group of up to ``block_rows`` is one task. A larger one is cut into blocks,
    and its smallest doc_id, the centre, joins each of them. Members that turn out
    to be connected with the centre need not meet again, so a large group of alike
    members is sent about once. Only the others go on to meet all blocks.
    With a ``weight`` column, blocks also hold about ``block_weight`` of it at most.
    Of groups with the same members, only one is compared.
    """
    def blocks():
        rows = F.count(F.lit(1)) / block_rows
        return F.ceil(F.greatest(rows, F.sum(weight) / block_weight) if weight else rows)

    def block_of(member, count, kind="block"):
        return F.pmod(F.xxhash64(member, F.lit(kind)), F.col(count))

    def numbers(count):
        return F.sequence(F.lit(0).cast("long"), F.col(count) - 1)

    def links(tasks):
        return stored(by_task(prepare(tasks.join(details, "doc_id")), work, ("a", "b")))

    sizes = (members.groupBy(group).agg(F.count(F.lit(1)).alias("n"), blocks().alias("blocks"),
                                        F.min("doc_id").alias("centre")).where("n > 1").drop("n"))
    placed = stored(members.join(sizes, group).withColumn("block", block_of("doc_id", "blocks")))
    who = F.sum(F.xxhash64("doc_id").cast("decimal(38,0)")).alias("who")
    different = (placed.groupBy(group, "centre").agg(F.count(F.lit(1)).alias("n"), who)
                 .groupBy("centre", "n", "who").agg(F.min(group).alias(group)))
    placed = stored(placed.join(different.select(group), group, "left_semi"))
    centres = (placed.where("blocks > 1 AND doc_id = centre")
               .select("doc_id", group, F.explode(F.array_remove(numbers("blocks"), F.col("block"))).alias("block")))
    found = links(placed.select("doc_id", group, "block").unionByName(centres)
                  .select("doc_id", F.xxhash64(group, "block").alias("task")))

    others = stored(placed.where("blocks > 1 AND doc_id <> centre")
                    .join(found.select(F.col("a").alias("centre"), F.col("b").alias("doc_id")), ["centre", "doc_id"],
                          "left_anti"))
    if others.isEmpty():
        return found
    parts = others.groupBy(group).agg(blocks().alias("parts"))
    # In its own block, a member is there already.
    visitors = (others.join(parts, group).withColumn("part", block_of("doc_id", "parts", "part"))
                .select("doc_id", group, "part",
                        F.explode(F.array_remove(numbers("blocks"), F.col("block"))).alias("block")))
    hosts = placed.join(parts, group).select("doc_id", group, F.explode(numbers("parts")).alias("part"), "block")
    return found.unionByName(links(hosts.unionByName(visitors)
                                   .select("doc_id", F.xxhash64(group, "part", "block").alias("task"))))


def connect(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (a, b), where root is the component's smallest node.

    Alternates two steps until nothing changes: every node hands its larger
    neighbours, then its smaller ones, to the smallest node around it. Each step
    is a grouped minimum and a join, and the links never grow in number.
    """
    def pairs(a, b):
        return F.greatest(a, b).alias("a"), F.least(a, b).alias("b")

    edges = stored(links.select(*pairs("a", "b")).where("a <> b").distinct())
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("root"))
        larger = both.where("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("root").alias("b")).distinct()
        lowest = larger.groupBy("a").agg(F.min("b").alias("root"))
        smaller = larger.join(lowest, "a")
        edges = stored(smaller.select("a", F.col("root").alias("b"))
                       .unionByName(smaller.select(F.col("b").alias("a"), F.col("root").alias("b")))
                       .where("a <> b").distinct())
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return (edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
            .unionByName(edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()))
