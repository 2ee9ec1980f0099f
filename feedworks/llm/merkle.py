"""A hash tree over a dataset: one root digest for all rows, and a proof per row.

Rows are the leaves. The leaves of a source, in order of their ids, form a tree,
and the roots of those trees form the tree of the dataset. A parent's digest is
the SHA-256 of its children's digests, written as lowercase hex and joined.

Each level is one aggregation: conditional aggregates spread the children of a
parent into one column per slot. The joined columns give the parent's digest, and without
a child's own column they are its siblings. A row's path of siblings is enough to
recompute the root from the row alone, so any later change of the row shows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from feedworks.llm.storage import stored

FANOUT = 3
#: Bits in which ``monotonically_increasing_id`` counts the rows of one partition.
_ROW_BITS = 33


def row_digest(*columns: Column) -> Column:
    """SHA-256 of one row, as lowercase hex.

    Each value is written as its length in UTF-8 bytes, a colon and its text; a
    null is ``-``. So values can't be moved from one column to the next unseen.
    """
    texts = [c.cast("string") for c in columns]
    fields = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*fields), 256)


def _numbered(rows: DataFrame, name: str, *order: str) -> DataFrame:
    """Add ``name``: the place of each row in ``order``, from 0 without gaps. Ranges are sorted apart, then their sizes are added up."""
    ranges = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    marked = stored(ranges.withColumn("mark", F.monotonically_increasing_id()), "ordered-rows")
    part = F.shiftright("mark", _ROW_BITS)
    sizes = marked.groupBy(part.alias("part")).count()
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per range
    before = sizes.select("part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    place = F.col("before") + F.col("mark").bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    return marked.withColumn("part", part).join(before, "part").withColumn(name, place).drop("part", "before", "mark")


def _parents(nodes: DataFrame, fanout: int) -> DataFrame:
    """``(tree, parent, n, kid0, kid1, ...)`` from ``(tree, pos, n, kid)``; ``n`` counts the tree's nodes on this level."""
    slot = F.col("pos") % fanout
    kids = [F.first(F.when(slot == i, F.col("kid")), ignorenulls=True).alias(f"kid{i}") for i in range(fanout)]
    return stored(nodes.groupBy("tree", F.expr(f"pos div {fanout}").alias("parent"), "n").agg(*kids), "tree-level")


def _above(level: DataFrame, fanout: int) -> DataFrame:
    """The nodes of the next level. A tree's only node stays as it is."""
    joined = F.sha2(F.concat_ws("", *(f"kid{i}.digest" for i in range(fanout))), 256)
    digest = F.when(F.col("n") == 1, F.col("kid0.digest")).otherwise(joined)
    return level.select(
        "tree", F.col("parent").alias("pos"), F.ceil(F.col("n") / fanout).alias("n"), F.struct(digest.alias("digest")).alias("kid")
    )


def _below(level: DataFrame, parents: DataFrame, fanout: int) -> DataFrame:
    """Hand the paths of ``parents`` (``tree, pos, path, ...``) down to their children, each with its siblings in front."""

    def beside(slots: range) -> Column:
        return F.concat_ws("", *(f"kid{i}.digest" for i in slots))

    kids = F.array(
        *(
            F.struct(
                F.lit(i).alias("slot"),
                F.col(f"kid{i}").alias("kid"),
                F.struct(beside(range(i)).alias("before"), beside(range(i + 1, fanout)).alias("after")).alias("siblings"),
            )
            for i in range(fanout)
        )
    )
    rest = [c for c in parents.columns if c not in ("tree", "pos", "path", "kid")]
    joined = level.join(parents.drop("kid").withColumnRenamed("pos", "parent"), ["tree", "parent"])
    return joined.select("tree", "parent", "n", "path", *rest, F.explode(kids).alias("c")).where("c.kid is not null").select(
        "tree",
        (F.col("parent") * fanout + F.col("c.slot")).alias("pos"),
        F.when(F.col("n") == 1, F.col("path")).otherwise(F.concat(F.array("c.siblings"), "path")).alias("path"),
        *rest,
        F.col("c.kid").alias("kid"),
    )


def with_proofs(
    rows: DataFrame, leaf_col: str = "leaf", id_col: str = "doc_id", source_col: str = "source", fanout: int = FANOUT
) -> DataFrame:
    """``rows`` with ``subroot`` (of the row's source), ``root`` and ``path``.

    ``leaf_col`` holds the rows' digests. ``path`` lists the siblings from the
    leaf to the root, each level's as the joined digests ``before`` and ``after``
    the node on the path. Null sources and null ids come first; equal ids are ordered
    by digest. Repeated rows are leaves of their own. A single row is its own
    root, and an empty table gives an empty one. The three new columns
    replace columns of those names. All columns of ``rows`` travel along, so pass only those needed.
    """
    leaves = rows.select(
        F.col(source_col).alias("source"), F.col(id_col).alias("id"), F.col(leaf_col).alias("digest"), F.struct(*rows.columns).alias("own")
    )
    leaves = _numbered(leaves, "place", "source", "id", "digest")
    sources = leaves.groupBy("source").agg(F.min("place").alias("first"), F.count("*").alias("n"))
    sources = stored(_numbered(sources, "tree", "first").withColumnRenamed("source", "name"), "sources")
    trees, largest = sources.agg(F.count("*"), F.max("n")).first()

    nodes = leaves.join(sources, F.col("source").eqNullSafe(F.col("name"))).select(
        "tree", (F.col("place") - F.col("first")).alias("pos"), "n", F.struct("digest", "own").alias("kid")
    )
    levels, size = [_parents(nodes, fanout)], -(-(largest or 0) // fanout)
    while size > 1:
        levels.append(_parents(_above(levels[-1], fanout), fanout))
        size = -(-size // fanout)
    subroots = _above(levels[-1], fanout).select(F.lit(0).cast("long").alias("tree"), F.col("tree").alias("pos"), F.lit(trees).alias("n"), "kid")
    top, upper, size = subroots, [], trees
    while size > 1:
        upper.append(_parents(top, fanout))
        top, size = _above(upper[-1], fanout), -(-size // fanout)

    no_path = F.array().cast("array<struct<before: string, after: string>>")
    paths = top.select("tree", "pos", no_path.alias("path"), F.col("kid.digest").alias("root"), "kid")
    for level in reversed(upper):
        paths = _below(level, paths, fanout)
    paths = paths.select(F.col("pos").alias("tree"), F.lit(0).cast("long").alias("pos"), "path", "root", F.col("kid.digest").alias("subroot"))
    for level in reversed(levels):
        paths = _below(level, paths, fanout)
    own = [F.col("kid.own")[c].alias(c) for c in rows.columns if c not in ("subroot", "root", "path")]
    return paths.select(*own, "subroot", "root", "path")


def folded_root(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf's digest and its path of siblings."""
    return F.aggregate(path, leaf, lambda digest, s: F.sha2(F.concat(s["before"], digest, s["after"]), 256))


def proof_digest(path: Column) -> Column:
    """One digest for a whole path: of all siblings' digests, joined from the leaf to the root."""
    return F.sha2(F.concat_ws("", F.transform(path, lambda s: F.concat(s["before"], s["after"]))), 256)


def document_manifest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Leaf, roots and proof of every document, and whether a copy still matches them.

    In the copy, every second document or so (by checksum of its id) has lost its line
    breaks. Exactly the documents that changed fail the check.
    """
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    head = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    altered = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 2 == 0
    leaf, copy = row_digest(*head, F.col("text")), row_digest(*head, F.translate("text", "\n", ""))
    leaves = docs.select("doc_id", "source", leaf.alias("leaf"), F.when(altered, copy).otherwise(leaf).alias("found"))
    proven = with_proofs(stored(leaves, "leaves"))
    folded = folded_root(F.col("found"), F.col("path"))
    return proven.select(
        "doc_id", "leaf", "subroot", "root", proof_digest(F.col("path")).alias("proof_sha256"), folded.alias("folded_root")
    ).withColumn("verified", F.col("folded_root") == F.col("root"))
