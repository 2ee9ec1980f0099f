"""Remove lines that many sites share.

Boilerplate is told by how many distinct sites carry a line, not by how often
it occurs. HyperLogLog sketches of the sites merge line by line; only lines near the
threshold are counted exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedworks.llm.storage import stored

#: A line on at least this many sites is boilerplate.
MIN_SITES = 8
#: Sketches have two to this power registers: a standard error of about 3 percent.
SKETCH_BITS = 10
#: Estimates within this share of the threshold are counted exactly; over four standard errors.
MARGIN = 0.15
#: Tasks that share the rows of one line.
PARTS = 32


def _lines(text: Column) -> Column:
    return F.split(text, "\n")


def _line_key(line: Column) -> Column:
    return F.xxhash64(F.trim(line))


def widespread_lines(lines: DataFrame, min_sites: int = MIN_SITES) -> DataFrame:
    """Keys of lines on at least ``min_sites`` distinct sites, from ``(id, line, site)``.

    Null sites are not counted. Distinct sites are only listed for lines near the threshold.
    """
    lines = lines.where("site is not null")
    sites = F.hll_sketch_estimate(F.hll_sketch_agg("site", F.lit(SKETCH_BITS)))
    spread = stored(lines.groupBy("line").agg(sites.alias("sites")).where(F.col("sites") >= min_sites * (1 - MARGIN)), "line-spread")
    near = spread.where(F.col("sites") <= min_sites * (1 + MARGIN))
    # rows of a frequent line meet in many tasks, where each site counts once before they are brought together
    near = near.select("line", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))).alias("part"))
    found = lines.withColumn("part", F.pmod(F.xxhash64("id"), F.lit(PARTS)).cast("int")).join(near, ["line", "part"], "left_semi")
    exact = found.groupBy("line").agg(F.countDistinct("site").alias("n"))
    return spread.where(F.col("sites") > min_sites * (1 + MARGIN)).select("line").unionAll(exact.where(F.col("n") >= min_sites).select("line"))


def remove_widespread_lines(
    docs: DataFrame, min_sites: int = MIN_SITES, id_col: str = "doc_id", site_col: str = "source", text_col: str = "text"
) -> DataFrame:
    """``(id, n_lines, n_removed, text)`` for every row, without its widespread lines.

    Lines are compared without blanks at either end; blank lines are always kept. A null text stays
    null with no lines. Repeated rows stay; rows that share an id or have none are treated
    alike. An empty table gives an empty one. Other columns are ignored.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(site_col).cast("string").alias("site"), F.explode(_lines(F.col(text_col))).alias("text"))
    lines = stored(rows.where(F.trim("text") != "").select("id", "site", _line_key(F.col("text")).alias("line")), "lines")
    found = lines.join(widespread_lines(lines, min_sites), "line", "left_semi")
    found = found.groupBy("id").agg(F.collect_set("line").alias("found")).withColumnRenamed("id", "of")
    every = _lines(F.col("text"))
    kept = F.filter(every, lambda x: (F.trim(x) == "") | ~F.array_contains("found", _line_key(x)))
    own = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return (
        own.join(found, own["id"].eqNullSafe(found["of"]), "left")
        .withColumns({"every": every, "left": F.when(F.col("found").isNull(), every).otherwise(kept)})
        .select(
            "id",
            F.coalesce(F.size("every"), F.lit(0)).alias("n_lines"),
            F.coalesce(F.size("every") - F.size("left"), F.lit(0)).alias("n_removed"),
            F.array_join("left", "\n").alias("text"),
        )
    )


def document_boilerplate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Lines of every document that at least eight sources share, and a digest of the text without them."""
    docs = remove_widespread_lines(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return docs.select(
        F.col("id").alias("doc_id"), "n_lines", "n_removed", F.length("text").alias("kept_chars"), F.sha2("text", 256).alias("kept_sha256")
    )
