"""Merkle manifest: digests by which any row of a dataset can be checked alone.

Each row is a leaf. The leaves of a group, in order, form a tree in which every
few neighbours are hashed together until one node is left; the groups' top
nodes form one more tree, whose top is the root. A leaf's proof is the siblings
that it meets on its way up.

Proofs come from pointer jumping. Every node starts with its step to the parent:
the siblings left and right of it. Joining nodes to the nodes they point at
doubles how far they reach and joins the steps together, so a tree of any height
is climbed in a few rounds.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelstats.llm.scratch import stored

#: Neighbours that are hashed together.
RUN = 3
#: Levels that are built in one pass over the nodes.
LEVELS = 4
#: The tree over the groups' top nodes; the groups' own trees are numbered from 0.
TOP = -1

NODE = ["tree", "level", "place"]
STEPS = "array<struct<left:binary,right:binary>>"


def field(value: Column) -> Column:
    """A value so that it cannot run into its neighbours: its bytes in UTF-8, a colon, its text; ``-`` if null."""
    text = value.cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def digest(*parts: Column) -> Column:
    """Lower-case hex SHA-256 of texts written one after the other."""
    return F.sha2(F.concat(*parts), 256)


def numbered(rows: DataFrame, group: list[str], order: list[str], name: str) -> DataFrame:
    """Stored rows with ``place``: the position from 0 within their group.

    Rows are sorted over all tasks, so a group may be larger than a task can
    hold. Only the number of rows that each task has of a group meet in a
    window: at most one for each task.
    """
    ordered = stored(rows.repartitionByRange(*group, *order).sortWithinPartitions(*group, *order)
                     .withColumn("part", F.spark_partition_id()).withColumn("at", F.monotonically_increasing_id()), name)
    parts = ordered.groupBy(*group, "part").agg(F.min("at").alias("first"), F.count("*").alias("n"))
    before = Window.partitionBy(*group).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.withColumn("start", F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first"))
    same = reduce(lambda a, b: a & b, [F.col(f"row.{c}").eqNullSafe(F.col(f"task.{c}")) for c in [*group, "part"]])
    return (ordered.alias("row").join(starts.alias("task"), same)
            .select(*[f"row.{c}" for c in rows.columns], (F.col("row.at") + F.col("task.start")).alias("place")))


def _hex(value: Column) -> Column:
    return F.lower(F.hex(value))


def _raised(nodes: DataFrame) -> DataFrame:
    """The next levels above ``nodes`` (NODE, digest, size: how many nodes their tree has on this level).

    One row for each run of RUN ** LEVELS neighbours. Its columns d0, d1, ... hold
    the digests of each level, s0, s1, ... how many nodes the whole tree has
    there. A tree ends where one node is left; further levels are null.
    """
    span = RUN ** LEVELS
    row = nodes.groupBy("tree", "level", "size", F.expr(f"place div {span}").alias("span")).agg(
        F.transform(F.sort_array(F.collect_list(F.struct("place", "digest"))), lambda x: x["digest"]).alias("d0"))
    row = row.withColumn("s0", F.col("size"))
    for i in range(LEVELS):
        runs = F.sequence(F.lit(0), ((F.size(f"d{i}") - 1) / RUN).cast("int"))
        above = F.transform(runs, lambda r: F.unhex(F.sha2(F.array_join(F.transform(
            F.slice(F.col(f"d{i}"), r * RUN + 1, RUN), _hex), ""), 256)))
        row = row.withColumn(f"d{i + 1}", F.when(F.col(f"s{i}") > 1, above)).withColumn(
            f"s{i + 1}", F.when(F.col(f"s{i}") > 1, F.ceil(F.col(f"s{i}") / RUN)))
    return row


def _steps(row: DataFrame) -> DataFrame:
    """Each node of the built levels but the tops: NODE, the node above it, and the step to that."""
    found = []
    for i in range(LEVELS):
        def one(x: Column, at: Column) -> Column:
            first = at - at % RUN
            siblings = lambda start, count: F.unhex(F.array_join(F.transform(F.slice(F.col(f"d{i}"), start + 1, count), _hex), ""))
            place = F.col("span") * RUN ** (LEVELS - i) + at
            return F.struct((F.col("level") + i).alias("level"), place.alias("place"), (F.col(f"s{i + 1}") == 1).alias("last"),
                            F.struct(siblings(first, at % RUN).alias("left"), siblings(at + 1, RUN - 1 - at % RUN).alias("right")).alias("step"))
        found.append(F.coalesce(F.when(F.col(f"s{i}") > 1, F.transform(f"d{i}", one)), F.array()))
    up = F.expr(f"place div {RUN}")
    # What is last in a group's tree is a leaf of the top tree; what is last there has nothing above it.
    whole = F.col("last") & (F.col("tree") == TOP)
    return row.select("tree", F.explode(F.concat(*found)).alias("n")).select("tree", "n.*").select(
        *NODE, F.when(~whole, F.struct(
            F.when(F.col("last"), TOP).otherwise(F.col("tree")).cast("long").alias("tree"),
            F.when(F.col("last"), 0).otherwise(F.col("level") + 1).cast("int").alias("level"),
            F.when(F.col("last"), F.col("tree")).otherwise(up).cast("long").alias("place"))).alias("to"),
        F.array("step").cast(STEPS).alias("path"))


def trees(leaves: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """The steps of all nodes, and ``tree, digest`` of the tops, from leaves (tree, place, digest, size)."""
    level = leaves.select("tree", F.lit(0).alias("level"), "place", "digest", "size")
    steps, tops = [], []
    while True:
        tops.append(level.where("size = 1").select("tree", "digest"))
        level = level.where("size > 1")
        if level.isEmpty():
            return steps, reduce(DataFrame.unionByName, tops)
        row = stored(_raised(level), "tree-levels")
        steps.append(_steps(row))
        ends = F.array(*[F.struct(F.col(f"s{i}").alias("size"), F.element_at(f"d{i}", 1).alias("digest")) for i in range(1, LEVELS)])
        tops.append(row.select("tree", F.explode(ends).alias("e")).where("e.size = 1").select("tree", "e.digest"))
        level = row.where(f"s{LEVELS} is not null").select(
            "tree", (F.col("level") + LEVELS).alias("level"), F.col("span").alias("place"),
            F.element_at(f"d{LEVELS}", 1).alias("digest"), F.col(f"s{LEVELS}").alias("size"))


def climbed(nodes: DataFrame) -> DataFrame:
    """``nodes`` (NODE, to, path) with the path of every leaf of a group's tree reaching the root.

    Nodes that are there stay aside, so a round joins only those on their way.
    """
    done, nodes = [], stored(nodes, "tree-steps")
    leaf = "level = 0 and tree >= 0"
    while True:
        done.append(nodes.where(f"to is null and {leaf}").select("tree", "place", "path"))
        if nodes.where(f"to is not null and {leaf}").isEmpty():
            return reduce(DataFrame.unionByName, done)
        above = nodes.where(f"not ({leaf})").select(
            F.struct(*NODE).alias("to"), F.col("to").alias("next"), F.col("path").alias("rest"))
        moved = nodes.where("to is not null").join(above, "to").select(
            *NODE, F.col("next").alias("to"), F.concat("path", "rest").alias("path"))
        nodes = stored(moved.unionByName(nodes.where(f"to is null and not ({leaf})")), "tree-steps")


def manifest(rows: DataFrame) -> tuple[DataFrame, str | None]:
    """Every row with its group's top digest and its proof; and the root (None without rows).

    ``rows`` has source, doc_id, leaf (hex digest) and any other columns. The
    source groups the leaves; groups are ordered by source (null first, bytewise),
    leaves by doc_id (null first), then by digest, so repeated rows and ids have
    a defined order too. Added columns: subroot (hex) and path, the siblings left
    and right of the leaf and of each node above it.
    """
    placed = numbered(rows, ["source"], ["doc_id", "leaf"], "manifest-leaves")
    groups = stored(placed.groupBy("source").agg(F.count("*").alias("size")), "manifest-sources")
    ranked = numbered(groups.withColumn("all", F.lit(0)), ["all"], ["source"], "manifest-ranks").withColumnRenamed("place", "tree").drop("all")
    leaves = stored(placed.alias("row").join(ranked.alias("group"), F.col("row.source").eqNullSafe(F.col("group.source")))
                    .select("row.*", "group.tree", "group.size"), "manifest-places")

    steps, subroots = trees(leaves.select("tree", "place", F.unhex("leaf").alias("digest"), "size"))
    subroots = stored(subroots, "manifest-subroots")
    n = subroots.count()
    top_steps, top = trees(subroots.select(F.lit(TOP).cast("long").alias("tree"), F.col("tree").alias("place"), "digest", F.lit(n).cast("long").alias("size")))
    root = top.first()
    if root is None:
        return leaves.select(*rows.columns, F.lit(None).cast("string").alias("subroot"), F.lit(None).cast(STEPS).alias("path")), None

    # The only leaf of a group is itself a leaf of the top tree, and a lone group's top is the root.
    top_leaf = F.struct(F.lit(TOP).cast("long").alias("tree"), F.lit(0).alias("level"), F.col("tree").alias("place"))
    none = F.array().cast(STEPS).alias("path")
    alone = leaves.where("size = 1").select("tree", F.lit(0).alias("level"), "place", top_leaf.alias("to"), none)
    nodes = [*steps, *top_steps, alone]
    if n == 1:
        nodes.append(subroots.select(F.lit(TOP).cast("long").alias("tree"), F.lit(0).alias("level"), F.col("tree").alias("place"),
                                     F.lit(None).cast("struct<tree:long,level:int,place:long>").alias("to"), none))
    paths = climbed(reduce(DataFrame.unionByName, nodes))
    proven = leaves.join(paths, ["tree", "place"]).join(subroots.select("tree", _hex(F.col("digest")).alias("subroot")), "tree")
    return proven.select(*rows.columns, "subroot", "path"), root["digest"].hex()


def proof_digest(path: Column) -> Column:
    """Digest of all siblings of a path, from the leaf up, left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda s: F.concat(_hex(s["left"]), _hex(s["right"]))), ""), 256)


def folded(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf (hex digest) and its path."""
    return F.aggregate(path, leaf, lambda node, s: digest(_hex(s["left"]), node, _hex(s["right"])))
