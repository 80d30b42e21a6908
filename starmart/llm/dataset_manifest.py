"""A hash tree over a table, with a proof for every row.

Each group of rows (such as a language) has a tree of its own, and the groups'
roots share one tree. Whoever knows only the last root can check a single row
with its proof: what the row's digest is hashed with on every level.

A window sees a few levels of a tree at once. Rows stand at known distances there,
so lag and lead columns at fixed offsets supply a node's siblings, masked by the
node's slot and the length of its run, and the row of the first child hashes the parent.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.common import staged
from starmart.operators.keys import dense_keys

#: Nodes that are hashed together.
FAN = 8
#: Levels that one window covers. It then holds FAN ** LEVELS rows at most.
LEVELS = 3


def _field(column: str) -> Column:
    value = F.col(f"`{column}`").cast("string")
    return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))


def row_digest(columns: Sequence[str]) -> Column:
    """SHA-256 of a row: each value with its length in bytes before it, ``-`` for NULL."""
    return F.sha2(F.concat(*map(_field, columns)), 256)


def fold(leaf: Column, path: Column) -> Column:
    """The root that a row's digest leads to along its path."""
    return F.aggregate(path, leaf, lambda node, s: F.sha2(F.concat(s["before"], node, s["after"]), 256))


def siblings(path: Column) -> Column:
    """The digests of a path as one text, from the row's own level to the root."""
    return F.array_join(F.transform(path, lambda s: F.concat(s["before"], s["after"])), "")


def _link(nodes: DataFrame) -> DataFrame:
    """Add ``path`` (siblings on the next levels), ``block`` and, at each block's first row, its node as ``head``."""
    rows = nodes.withColumn("block", F.floor(F.col("pos") / FAN**LEVELS))
    window = Window.partitionBy("tree", "block").orderBy("pos")
    so_far = window.rowsBetween(Window.unboundedPreceding, 0)
    path, node, step = [], F.col("node"), 1
    for level in range(LEVELS):
        left = F.ceil(F.col("size") / step)
        at = F.floor(F.col("pos") / step)
        slot = at % FAN
        run = F.least(F.lit(FAN), left - at + slot)
        before = [F.when(slot >= j, F.lag(node, j * step).over(window)).otherwise("") for j in range(FAN - 1, 0, -1)]
        after = [F.when(slot + j < run, F.lead(node, j * step).over(window)).otherwise("") for j in range(1, FAN)]
        # A tree of one node has reached its root.
        stands = (F.col("pos") % step == 0) & (left > 1)
        both = F.struct(F.concat(*before).alias("before"), F.concat(*after).alias("after"))
        rows = rows.withColumn(f"side{level}", F.when(stands, both))
        path.append(F.last(f"side{level}", ignorenulls=True).over(so_far) if level else F.col("side0"))
        parent = F.when(left > 1, F.sha2(F.concat(node, F.col(f"side{level}.after")), 256)).otherwise(node)
        rows = rows.withColumn(f"node{level}", F.when((F.col("pos") % step == 0) & (slot == 0), parent))
        node, step = F.col(f"node{level}"), step * FAN
    return rows.select(*nodes.columns, "block", F.filter(F.array(*path), lambda s: s.isNotNull()).alias("path"), node.alias("head"))


def _climb(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """Hash trees (tree, pos, size, node) up to their roots: the rows linked on the way, and the roots."""
    linked = []
    while (nodes.agg(F.max("size")).first()[0] or 0) > 1:
        linked.append(_link(nodes))
        heads = linked[-1].where(F.col("pos") % FAN**LEVELS == 0)
        size = F.ceil(F.col("size") / FAN**LEVELS)
        nodes = staged(heads.select("tree", F.col("block").alias("pos"), size.alias("size"), F.col("head").alias("node")), "heads")
    return linked, nodes


def _descend(linked: list[DataFrame], above: DataFrame) -> DataFrame:
    """Put the paths of ``above`` (tree, pos, path and more) after those of the linked rows."""
    for rows in reversed(linked):
        upper = above.select(
            F.col("tree").alias("_tree"), F.col("pos").alias("_pos"), F.col("path").alias("_path"),
            *[c for c in above.columns if c not in rows.columns])
        joined = rows.join(upper, (F.col("tree") == F.col("_tree")) & (F.col("block") == F.col("_pos")))
        above = joined.withColumn("path", F.concat("path", "_path")).drop("_tree", "_pos", "_path", "block", "head")
    return above


def build_manifest(rows: DataFrame, leaf: str, group: str, order: str, result: str = "manifest") -> DataFrame:
    """``rows`` with a struct column ``result``: subroot, root and path of each row.

    ``leaf`` names the column with the rows' digests. Rows of one ``group`` (NULL
    is a group, and the first one) stand in a tree by ``order``, NULL first, then
    by digest. So repeated rows have a leaf and a proof each. An empty table has no
    root and gives no rows. ``result`` replaces a column of that name.
    """
    taken = [F.col(f"`{c}`") for c in rows.columns if c.lower() != result.lower()]
    keyed = rows.select(F.col(f"`{group}`").alias("group"), F.col(f"`{order}`").alias("order"),
                        F.col(f"`{leaf}`").alias("node"), F.struct(*taken).alias("row"))
    ranked = dense_keys(keyed, ["group", "order", "node"], "rank")
    # One row a group: written first, so that Spark knows the size when it chooses the join.
    groups = staged(ranked.groupBy("group").agg(
        (F.min("rank") - 1).alias("tree"), F.count(F.lit(1)).alias("size")), "groups")
    nodes = ranked.join(groups.withColumnRenamed("group", "_group"), F.col("group").eqNullSafe(F.col("_group"))).select(
        "tree", (F.col("rank") - 1 - F.col("tree")).alias("pos"), "size", "node", "row")
    linked, subroots = _climb(nodes)

    # Groups are numbered by the rank of their first row, which keeps their order.
    placed = dense_keys(subroots.select(F.col("tree").alias("of"), "node"), ["of"], "pos")
    count = subroots.count()
    linked_roots, root = _climb(placed.select(
        F.lit(0).alias("tree"), (F.col("pos") - 1).alias("pos"), F.lit(count).cast("long").alias("size"), "node", "of"))
    none = F.array().cast("array<struct<before:string,after:string>>")
    if linked_roots:
        top = _descend(linked_roots, root.select("tree", "pos", none.alias("path"), F.col("node").alias("root")))
    else:
        top = root.withColumns({"path": none, "root": F.col("node")})
    trees = staged(top.select(F.col("of").alias("tree"), F.lit(0).cast("long").alias("pos"), "path",
                              F.col("node").alias("subroot"), "root"), "roots")
    if linked:
        proven = _descend(linked, trees)
    else:
        proven = nodes.drop("pos").join(trees, "tree")
    return proven.select("row.*", F.struct("subroot", "root", "path").alias(result))
