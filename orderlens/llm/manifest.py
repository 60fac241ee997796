"""Merkle trees over the rows of a dataset, with a proof for every row.

A row's digest is a leaf. Per group (a source), leaves in order of their key
join in runs of ``WIDTH`` until one digest is left, and the groups' digests
join in the same way to one root. Whoever holds the root can check any row with
its proof alone: the digests of its siblings on the way up.

A tree is built in blocks of ``WIDTH ** LEVELS`` neighbours, so no task holds a
large group whole. The digits of a node's rank within its block are grouped
away one after another, each grouping nesting the structs of up to ``WIDTH``
children in their parent's. One transform of the nested struct then lists the
proofs of the whole block. Blocks are the nodes of the next, much smaller round.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.sources.storage import run_folder, write_table

WIDTH = 3
LEVELS = 6
BLOCK = WIDTH ** LEVELS


def digest(*values: Column) -> Column:
    """SHA-256 of the values laid end to end, as lower-case hex."""
    return F.sha2(F.concat(*values).cast("binary"), 256)


def row_digest(*columns: Column) -> Column:
    """Digest of a row: each value with its length in bytes, so no two different rows read the same; null is '-'."""
    texts = [c.cast("string") for c in columns]
    return digest(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts])


def ranked(rows: DataFrame, group: str, *keys: str) -> DataFrame:
    """``rows`` with their ``rank`` (from 0, by ``keys``) in their group, and the group's ``total``.

    Rows are sorted in ranges, so a large group lies in many tasks. A row's
    rank is its place in its task plus the rows of the group in earlier tasks.
    """
    placed = (rows.repartitionByRange(group, *keys).sortWithinPartitions(group, *keys)
              .withColumn("place", F.monotonically_increasing_id()))
    placed = write_table(placed, run_folder(rows.sparkSession, "ranked_rows")).withColumn("task", F.shiftright("place", 33))
    in_group = Window.partitionBy("of")
    before = in_group.orderBy("in_task").rowsBetween(Window.unboundedPreceding, -1)
    tasks = (placed.groupBy(F.col(group).alias("of"), F.col("task").alias("in_task"))
             .agg(F.min("place").alias("first"), F.count("*").alias("n"))
             .withColumn("skipped", F.coalesce(F.sum("n").over(before), F.lit(0)))
             .withColumn("total", F.sum("n").over(in_group)))
    return (placed.join(tasks, F.col(group).eqNullSafe(F.col("of")) & (F.col("task") == F.col("in_task")))
            .select(*rows.columns, (F.col("place") - F.col("first") + F.col("skipped")).alias("rank"), "total"))


def _blocks(nodes: DataFrame, group: str, carried: list[str]) -> DataFrame:
    """One row per block of neighbours: (group, total, block, node), the node with its children nested."""
    digit = lambda level: F.expr(f"(rank div {WIDTH ** (level - 1)}) % {WIDTH}").alias(f"digit{level}")
    rows = nodes.select(group, "total", F.expr(f"rank div {BLOCK}").alias("block"),
                        *[digit(level) for level in range(1, LEVELS + 1)], F.struct("digest", *carried).alias("node"))
    rows = rows.repartition(group, "block")
    for level in range(1, LEVELS + 1):
        keys = [group, "total", "block", *[f"digit{above}" for above in range(level + 1, LEVELS + 1)]]
        run = F.array_sort(F.collect_list(F.struct(F.col(f"digit{level}").alias("digit"), "node")))
        rows = rows.groupBy(*keys).agg(F.transform(run, lambda child: child["node"]).alias("children"))
        joined = digest(F.array_join(F.transform("children", lambda child: child["digest"]), ""))
        # A group that is down to one node is finished: that node is passed up as it is.
        top = F.when(F.col("total") > WIDTH ** (level - 1), joined).otherwise(F.col("children")[0]["digest"])
        rows = rows.select(*keys, F.struct(top.alias("digest"), "children").alias("node"))
    return rows


def _proofs(node: Column, total: Column, level: int, carried: list[str]) -> Column:
    """Every leaf below ``node`` with its ``path``: for each level, the digests before and after it in its run."""
    children = node["children"]

    def step(place: Column) -> Column:
        side = lambda first, size: F.array_join(F.transform(F.slice(children, first, size), lambda c: c["digest"]), "")
        siblings = F.struct(side(F.lit(1), place).alias("before"), side(place + 2, F.lit(WIDTH)).alias("after"))
        return F.when(total > WIDTH ** (level - 1), F.array(siblings)).otherwise(F.array().cast(PATH))

    if level == 1:
        return F.transform(children, lambda leaf, place: F.struct(
            leaf["digest"].alias("digest"), *[leaf[c].alias(c) for c in carried], step(place).alias("path")))
    return F.flatten(F.transform(children, lambda child, place: F.transform(
        _proofs(child, total, level - 1, carried),
        lambda leaf: leaf.withField("path", F.concat(leaf["path"], step(place))))))


PATH = "array<struct<before:string,after:string>>"


def _climb(nodes: DataFrame, group: str, carried: list[str], above_groups: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """(group, digest, *carried, path, roots) for every node.

    ``above_groups`` takes (group, digest) of the finished groups and returns
    (group, path, roots): how each goes on from there.
    """
    blocks = write_table(_blocks(nodes, group, carried), run_folder(nodes.sparkSession, "tree_blocks"))
    tops = blocks.select(group, F.col("node.digest").alias("digest"), F.col("block").alias("rank"),
                         F.ceil(F.col("total") / BLOCK).alias("total"))
    if (blocks.agg(F.max("total")).first()[0] or 0) <= BLOCK:
        above = above_groups(tops.select(group, "digest")).withColumn("rank", F.lit(0))
    else:
        above = _climb(tops, group, ["rank"], above_groups)
    above = above.select(F.col(group).alias("of"), F.col("rank").alias("at"), F.col("path").alias("upper"), "roots")
    leaves = blocks.join(above, F.col(group).eqNullSafe(F.col("of")) & (F.col("block") == F.col("at"))).select(
        group, "upper", "roots", F.explode(_proofs(F.col("node"), F.col("total"), LEVELS, carried)).alias("leaf"))
    return leaves.select(group, "leaf.digest", *[f"leaf.{c}" for c in carried],
                         F.concat("leaf.path", "upper").alias("path"), "roots")


def prove(leaves: DataFrame, group: str, key: str, *carried: str) -> DataFrame:
    """``leaves`` (``group``, ``key``, ``digest``, ``carried``) with ``path``, ``subroot`` and ``root``.

    In a group, leaves are in order of ``key``, equal keys in order of their
    digests; groups are in order of their names, null first. ``path`` lists
    the siblings on the way from the leaf to ``root``, through ``subroot``, the
    digest of the group. Repeated rows are leaves of their own, and an empty
    table has no proofs.
    """
    def finished(tops: DataFrame) -> DataFrame:
        return tops.select("everything", F.array().cast(PATH).alias("path"), F.array("digest").alias("roots"))

    def between_groups(subroots: DataFrame) -> DataFrame:
        rows = ranked(subroots.withColumn("everything", F.lit(0)), "everything", group)
        found = _climb(rows, "everything", [group], finished)
        return found.select(group, "path", F.concat(F.array("digest"), "roots").alias("roots"))

    rows = leaves.select(group, key, "digest", *carried)
    found = _climb(ranked(rows, group, key, "digest", *carried), group, [key, *carried], between_groups)
    return found.select(group, key, "digest", *carried, "path",
                        F.col("roots")[0].alias("subroot"), F.col("roots")[1].alias("root"))


def fold(leaf: Column, path: Column) -> Column:
    """The root that a leaf's digest leads to with the siblings of ``path``."""
    return F.aggregate(path, leaf, lambda below, step: digest(step["before"], below, step["after"]))


def path_digest(path: Column) -> Column:
    """One digest of all siblings of a path, for comparing proofs."""
    return digest(F.array_join(F.transform(path, lambda step: F.concat(step["before"], step["after"])), ""))
