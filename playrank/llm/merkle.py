"""Merkle manifest of a dataset: one digest that commits to every row, and for every row a proof
that links it to that digest.

Rows are hashed in SQL.  Each group's leaves form a tree in which every ``fanout`` neighbours are
hashed into their parent; the groups' top nodes form one more tree, whose top is the root.

Proofs come from pointer jumping.  Every node starts with the segment of its own siblings and a
pointer to its parent.  A self-join appends the segment that the pointer's target holds and takes
over its pointer, so each join doubles the distance covered, until all pointers reach the root.  Leaves
take no part in the joins: they lie with their siblings in the rows of the nodes above them.

Null values are hashed as such and differ from empty ones.  Equal leaves and repeated ids are
leaves of their own; ties are ordered by leaf digest.  An empty table has no proofs.  Columns that
aren't named are left out.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playrank.runtime import broadcast_if_small, materialize

FANOUT = 8


def row_digest(*values: Column) -> Column:
    """Digest (lowercase hex) of a row: each value as its byte count, ``:`` and text, or ``-`` for null."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def _hex(digests: Column) -> Column:
    return F.lower(F.hex(digests))


def _joined(nodes: Column) -> Column:
    """The digests of an array of nodes, one after another."""
    return F.aggregate(nodes, F.lit(b""), lambda a, n: F.concat(a, n["digest"]))


def _step(members: Column, place: Column) -> Column:
    """The siblings to the left and right of the member with index ``place``."""
    return F.struct(_joined(F.slice(members, F.lit(1), place)).alias("left"),
                    _joined(F.slice(members, place + 2, F.lit(2 ** 30))).alias("right"))


def _placed(rows: DataFrame, *order: str) -> DataFrame:
    """Number the rows of each ``tree`` from 0 in ``place``, and count them in ``size``, without bringing a tree into
    one task: ranges of the order are numbered on their own and shifted by the rows before them."""
    # Equal ids share a range, where their digests order them.
    ranged = materialize(rows.repartitionByRange("tree", order[0]).sortWithinPartitions("tree", *order)
                         .withColumn("row", F.monotonically_increasing_id()), "ordered-leaves")
    part = F.shiftright("row", 33)
    runs = ranged.groupBy("tree", part.alias("part")).agg(F.min("row").alias("first"), F.count("*").alias("n"))
    of_tree = Window.partitionBy("tree")
    runs = runs.select("tree", "part", "first", F.sum("n").over(of_tree).alias("size"),
                       (F.sum("n").over(of_tree.orderBy("part").rowsBetween(Window.unboundedPreceding, 0)) - F.col("n")).alias("before"))
    return (ranged.withColumn("part", part).join(broadcast_if_small(runs), ["tree", "part"])
            .withColumn("place", F.col("row") - F.col("first") + F.col("before")).drop("part", "row", "first", "before"))


def _runs(nodes: DataFrame, fanout: int, carried: str) -> DataFrame:
    """Gather every ``fanout`` neighbours of a tree in the row of their parent."""
    return (nodes.groupBy("tree", F.floor(F.col("place") / fanout).alias("run"), F.ceil(F.col("size") / fanout).alias("above"))
            .agg(F.array_sort(F.collect_list(F.struct("place", "digest", carried))).alias("members"))
            .select("tree", F.col("run").alias("place"), F.col("above").alias("size"), "members"))


def _parent_digest(members: Column) -> Column:
    return F.unhex(F.sha2(_hex(_joined(members)), 256))


def _climb(nodes: DataFrame, fanout: int, level: int) -> tuple[DataFrame, list[DataFrame], int]:
    """Build the levels above ``nodes`` (tree, place, size, node, digest), which stand on ``level``: the
    trees' top nodes, the steps (node, parent, path, level) of all others, and the top level."""
    nodes = nodes.select("tree", "place", "size", "digest", "node")
    tops, steps = nodes.where("size = 1"), []
    widest = nodes.agg(F.max("size")).first()[0] or 1
    while widest > 1:
        runs = _runs(nodes.where("size > 1"), fanout, "node").select(
            "*", _parent_digest(F.col("members")).alias("digest"), F.concat_ws("/", "tree", F.lit(level + 1), "place").alias("node"))
        runs = materialize(runs, "tree-level")
        steps.append(runs.select(F.col("node").alias("parent"), "members", F.posexplode("members").alias("i", "member")).select(
            "member.node", "parent", F.array(_step(F.col("members"), F.col("i"))).alias("path"), F.lit(level).alias("level")))
        nodes = runs.drop("members")
        tops = tops.unionByName(nodes.where("size = 1"))
        level, widest = level + 1, -(-widest // fanout)
    return tops, steps, level


def _paths_to_root(steps: list[DataFrame], root: str, height: int) -> DataFrame:
    """The siblings on the whole way from each node to ``root``, by joining the steps with themselves."""
    segments, reach = materialize(reduce(DataFrame.union, steps), "path-segments"), 1
    while reach < height:
        # Nodes that have arrived leave, and the further the pointers reach, the fewer nodes they meet.
        under_way = segments.where(F.col("parent") != root)
        ahead = segments.where(F.col("level") >= reach).select(F.col("node").alias("at"), F.col("parent").alias("next"), F.col("path").alias("rest"))
        moved = under_way.join(broadcast_if_small(ahead, 20_000), F.col("parent") == F.col("at")).select(
            "node", F.col("next").alias("parent"), F.concat("path", "rest").alias("path"), "level")
        segments = materialize(moved.union(segments.where(F.col("parent") == root)), "path-segments")
        reach *= 2
    return segments.select("node", "path")


def prove(leaves: DataFrame, group_col: str, id_col: str, keep: tuple[str, ...] = (), fanout: int = FANOUT) -> DataFrame:
    """The proof of every row of ``leaves`` (with its digest in ``leaf``): the id and the columns to
    ``keep``, ``leaf``, ``subroot``, ``root`` and ``path``.

    Groups are ordered bytewise, the null group first, and leaves by id inside their group.
    """
    rows = leaves.select(F.coalesce(F.concat(F.lit("="), F.col(group_col).cast("string")), F.lit("")).alias("tree"),
                         F.col(id_col).alias("id"), F.unhex("leaf").alias("digest"), F.struct(*(F.col(c) for c in keep or (id_col,))).alias("kept"))
    runs = _runs(_placed(rows, "id", "digest").withColumn("row", F.struct("id", "kept")), fanout, "row")
    alone = (F.col("size") == 1) & (F.size("members") == 1)  # a single leaf is its tree's top
    runs = materialize(runs.select("*", alone.alias("alone"), F.concat_ws("/", "tree", F.lit(1), "place").alias("node"),
                                   F.when(alone, F.col("members")[0]["digest"]).otherwise(_parent_digest(F.col("members"))).alias("digest")), "leaf-runs")
    subroots, steps, level = _climb(runs.drop("members", "alone"), fanout, 1)
    subroots = materialize(subroots.select(F.col("tree").alias("of"), "digest", "node"), "subroots")
    tops, more, height = _climb(_placed(subroots.withColumn("tree", F.lit("^")), "of"), fanout, level)
    root = tops.first()
    no_path = F.array().cast("array<struct<left:binary, right:binary>>")
    if steps + more:
        runs = runs.join(broadcast_if_small(_paths_to_root(steps + more, root["node"], height), 10_000), "node", "left")
    else:
        runs = runs.withColumn("path", no_path)
    members = runs.join(broadcast_if_small(subroots.select("of", F.col("digest").alias("subroot"))), F.col("tree") == F.col("of")).select(
        "subroot", "path", "alone", "members", F.posexplode("members").alias("i", "member"))
    own = F.when(F.col("alone"), no_path).otherwise(F.array(_step(F.col("members"), F.col("i"))))
    return members.select(F.col("member.row.id").alias(id_col), *(F.col(f"member.row.kept.{c}").alias(c) for c in keep),
                          _hex(F.col("member.digest")).alias("leaf"), _hex(F.col("subroot")).alias("subroot"),
                          F.lit(root and root["digest"].hex()).alias("root"), F.concat(own, F.coalesce("path", no_path)).alias("path"))


def proof_digest(path: Column) -> Column:
    """One digest over all siblings of a path, level by level."""
    return F.sha2(_hex(F.aggregate(path, F.lit(b""), lambda a, s: F.concat(a, s["left"], s["right"]))), 256)


def fold(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf's digest and the siblings on its path."""
    return F.aggregate(path, leaf, lambda a, s: F.sha2(F.concat(_hex(s["left"]), a, _hex(s["right"])), 256))


def check_received(rows: DataFrame, columns: list[str], received: dict[str, str], group_col: str, id_col: str) -> DataFrame:
    """Prove each row from its original ``columns``, and test the row as it was received: ``received``
    names the columns that hold received values.  A changed row doesn't fold to the root."""
    leaves = rows.select(F.col(group_col).alias("group"), F.col(id_col), row_digest(*map(F.col, columns)).alias("leaf"),
                         row_digest(*(F.col(received.get(c, c)) for c in columns)).alias("received_leaf"))
    return prove(leaves, "group", id_col, ("received_leaf",)).select(
        id_col, "leaf", "subroot", "root", proof_digest(F.col("path")).alias("proof_sha256"),
        fold(F.col("received_leaf"), F.col("path")).alias("folded_root")).withColumn("verified", F.col("folded_root") == F.col("root"))
