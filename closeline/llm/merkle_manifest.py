"""A hash tree over a table, and for each row the proof that it belongs to the tree's root.

A row's digest is a leaf. Leaves of one group stand in order of their ids; runs
of FAN neighbours hash to a node of the next level, up to the group's subroot.
Subroots, in order of their groups, go on to the root in the same way.

Every built level is stored as rows that know their parent. A recursive query
then climbs from the leaves to the root, collects the siblings on the way and
folds a digest that was computed anew: it reaches the root only if the row is
unchanged. Leaves of one run share their way up, so they climb in one row.

Digests are kept as 32 bytes and hashed as lowercase hexadecimal text.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from closeline.functions.lineage import materialize
from closeline.llm.tables import read

#: Neighbours that are hashed together.
FAN = 8

#: The tree over the subroots; those of the groups are numbered from 0.
TOP = -1

#: One step up for each run that has a parent left; ``tree``, ``level``, ``pos`` and ``slot`` are its place there.
CLIMB = """
WITH RECURSIVE climb MAX RECURSION LEVEL 100 AS (
    SELECT tree, level, pos, slot, subroot, root, siblings, members FROM {runs}
    UNION ALL
    SELECT n.parent_tree, n.parent_level, n.parent_pos, n.parent_slot,
           if(n.tree >= 0, n.digest, c.subroot),
           n.digest,
           concat(c.siblings, substr(n.children, 1, 32 * c.slot), substr(n.children, 32 * c.slot + 33)),
           transform(c.members, m -> named_struct('id', m.id, 'leaf', m.leaf, 'beside', m.beside, 'folded', unhex(
               sha2(lower(hex(overlay(n.children PLACING m.folded FROM 32 * c.slot + 1))), 256))))
    FROM climb c JOIN {nodes} n ON c.tree = n.tree AND c.level = n.level AND c.pos = n.pos
)
SELECT subroot, root, siblings, members FROM climb WHERE tree IS NULL
"""

#: A recursive query stops at so many rows; -1 lifts the limit.
ROW_LIMIT = "spark.sql.cteRecursionRowLimit"


def field(value: Column) -> Column:
    """A value as it enters a digest: its length in UTF-8 and its text, or a dash for null; never ambiguous."""
    text = value.cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def row_digest(*values: Column) -> Column:
    return F.unhex(F.sha2(F.concat(*map(field, values)), 256))


def _digest(children: Column) -> Column:
    return F.unhex(F.sha2(F.lower(F.hex(children)), 256))


def _numbered(leaves: DataFrame) -> DataFrame:
    """Leaves with the number of their group's tree, their place in it, and its size.

    Rows are sorted in ranges, so a group of any size spreads over the tasks.
    Only counts per range and group, a row each, are added up in one place.
    """
    order = [F.asc_nulls_first("group"), F.asc_nulls_first("id"), F.asc("leaf"), F.asc("again")]
    rows = materialize(leaves)  # read for the ranges and for the rows
    rows = materialize(rows.repartitionByRange(*order).sortWithinPartitions(*order))
    rows = rows.withColumn("number", F.monotonically_increasing_id()).withColumn("range", F.shiftright("number", 33))
    group = Window.partitionBy("group")
    ranges = rows.groupBy("group", "range").agg(F.count(F.lit(1)).alias("n"), F.min("number").alias("first"))
    before = F.sum("n").over(group.orderBy("range")) - F.col("n") - F.col("first")
    ranges = ranges.select(
        F.col("group").alias("g"),
        F.col("range").alias("r"),
        (F.dense_rank().over(Window.orderBy(F.asc_nulls_first("group"))) - 1).cast("long").alias("tree"),
        before.alias("shift"),
        F.sum("n").over(group).alias("size"),
    )
    joined = rows.join(ranges, F.col("group").eqNullSafe(F.col("g")) & (F.col("range") == F.col("r")))
    return joined.select("tree", (F.col("number") + F.col("shift")).alias("pos"), "size", "id", "leaf", "again")


def _parent(trees: int) -> list[Column]:
    """Where the parent of a node (tree, level, pos, size) is, and the node's slot there; nulls for the root."""
    inner, subroot = F.col("size") > 1, (F.col("tree") != TOP) & F.lit(trees > 1)
    place = F.when(inner, F.col("pos")).when(subroot, F.col("tree"))
    return [
        F.when(inner, F.col("tree")).when(subroot, F.lit(TOP)).cast("long").alias("parent_tree"),
        F.when(inner, F.col("level") + 1).when(subroot, F.lit(1)).alias("parent_level"),
        F.floor(place / FAN).alias("parent_pos"),
        (place % FAN).cast("int").alias("parent_slot"),
    ]


def _runs(leaves: DataFrame) -> DataFrame:
    """The first level: a node per run, with its leaves as members. A lone leaf stays as it is, at level 0."""
    run = F.sort_array(F.collect_list(F.struct("pos", "id", "leaf", "again")))
    runs = leaves.groupBy("tree", "size", F.floor(F.col("pos") / FAN).alias("run")).agg(run.alias("leaves"))
    runs = runs.withColumn("children", F.aggregate("leaves", F.lit(b""), lambda all_, x: F.concat(all_, x["leaf"])))
    lone = F.col("size") == 1
    members = F.expr(
        """transform(leaves, (x, i) -> named_struct('id', x.id, 'leaf', x.leaf,
               'beside', concat(substr(children, 1, 32 * i), substr(children, 32 * i + 33)),
               'folded', if(size = 1, x.again,
                            unhex(sha2(lower(hex(overlay(children PLACING x.again FROM 32 * i + 1))), 256)))))"""
    )
    return runs.select(
        "tree",
        F.when(lone, 0).otherwise(1).alias("level"),
        F.col("run").alias("pos"),
        F.ceil(F.col("size") / FAN).alias("size"),
        F.when(lone, F.col("children")).otherwise(_digest(F.col("children"))).alias("digest"),
        members.alias("members"),
    )


def _levels(below: DataFrame) -> list[DataFrame]:
    """All levels over one of (tree, level, pos, size, digest); each has about an eighth of the rows below it."""
    found, widest = [], below.agg(F.max("size")).first()[0] or 0
    while widest > 1:
        run = F.sort_array(F.collect_list(F.struct("pos", "digest")))
        nodes = below.where("size > 1").groupBy("tree", "level", "size", F.floor(F.col("pos") / FAN).alias("at"))
        nodes = nodes.agg(F.aggregate(run, F.lit(b""), lambda all_, x: F.concat(all_, x["digest"])).alias("children"))
        below = materialize(
            nodes.select(
                "tree",
                (F.col("level") + 1).alias("level"),
                F.col("at").alias("pos"),
                F.ceil(F.col("size") / FAN).alias("size"),
                "children",
                _digest(F.col("children")).alias("digest"),
            )
        )
        found.append(below)
        widest = -(-widest // FAN)
    return found


def _climb(runs: DataFrame, nodes: DataFrame) -> DataFrame:
    spark = runs.sparkSession
    limit = spark.conf.get(ROW_LIMIT, None)
    spark.conf.set(ROW_LIMIT, "-1")
    try:
        return materialize(spark.sql(CLIMB, runs=runs, nodes=nodes))
    finally:
        if limit is None:
            spark.conf.unset(ROW_LIMIT)
        else:
            spark.conf.set(ROW_LIMIT, limit)


def proofs(leaves: DataFrame) -> DataFrame:
    """For every leaf: id, leaf, subroot, root, siblings and folded, all but the id digests as bytes.

    ``leaves`` has ``group``, ``id``, ``leaf`` and ``again``, the digest to be
    checked. ``siblings`` are the other digests of each run on the way up, end
    to end, from the leaf's own run to that under the root. ``folded`` is the
    root that ``again`` leads to with these siblings.

    Null groups and null ids come first. Leaves that share an id are in order
    of their digests; repeated rows are leaves of their own. A group's lone leaf
    is its subroot, and a lone subroot the root. No leaves give no rows.
    """
    runs = materialize(_runs(_numbered(leaves)))
    below = runs.select("tree", "level", "pos", "size", "digest")
    levels = _levels(below)
    subroots = reduce(DataFrame.unionByName, [x.where("size = 1").select("tree", "digest") for x in [below, *levels]])
    subroots = materialize(subroots)
    trees = subroots.count()
    top = [F.lit(TOP).cast("long").alias("tree"), F.lit(0).alias("level"), F.col("tree").alias("pos")]
    levels += _levels(subroots.select(*top, F.lit(trees).cast("long").alias("size"), "digest"))
    levels = levels or [below.where("false").withColumn("children", F.col("digest"))]
    nodes = reduce(DataFrame.unionByName, levels).select("*", *_parent(trees))
    start = runs.select("*", *_parent(trees)).select(
        *(F.col(f"parent_{c}").alias(c) for c in ("tree", "level", "pos", "slot")),
        F.col("digest").alias("subroot"),
        F.col("digest").alias("root"),
        F.lit(b"").alias("siblings"),
        "members",
    )
    found = _climb(start, nodes).select("subroot", "root", F.col("siblings").alias("above"), F.inline("members"))
    return found.select("id", "leaf", "subroot", "root", F.concat("beside", "above").alias("siblings"), "folded")


def tamper_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place in the tree, and whether its row still leads to the root.

    Where 3 divides the checksum of a document's id, the row is changed first:
    the letters A to Z of its text become small. Only rows with such letters
    then fail.
    """
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    documents = read(spark, tables_dir, "documents")
    first, text = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")], F.col("text")
    chosen = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0
    changed = F.when(chosen, F.translate(text, capitals, capitals.lower())).otherwise(text)
    leaves = documents.select(
        F.col("lang").alias("group"),
        F.col("doc_id").alias("id"),
        row_digest(*first, text).alias("leaf"),
        row_digest(*first, changed).alias("again"),
    )
    shown = lambda c: F.lower(F.hex(c))
    return proofs(leaves).select(
        F.col("id").alias("doc_id"),
        shown("leaf").alias("leaf"),
        shown("subroot").alias("subroot"),
        shown("root").alias("root"),
        F.sha2(shown("siblings"), 256).alias("proof_sha256"),
        shown("folded").alias("folded_root"),
        (F.col("folded") == F.col("root")).alias("verified"),
    )
