"""Mix sources to target weights under a token budget.

Sources form a tree of domain, language and source. Budget flows from the top
by weight. A node that has too few tokens passes its surplus to its siblings;
only if they are all exhausted does it reach the siblings of their parent. Each
leaf then takes whole epochs and a prefix of one more, in seeded order.
"""

from __future__ import annotations

from collections.abc import Mapping
from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from feedworks.llm.storage import stored

SEED = 42
#: Every leaf's shuffled order is cut into so many slices, whose totals locate the end of a prefix.
SLICES = 4096

#: Weights of the text mix: nodes not named here weigh 1.
TEXT_MIX = {
    ("long-form",): 2.0,
    ("long-form", "en"): 3.0,
    ("short-form", "en"): 3.0,
}
#: Characters from which a document counts as long-form.
LONG_FORM_CHARS = 5_000


def _weight(path: list[str], weights: Mapping[tuple[str, ...], float]) -> Column:
    own = {k: v for k, v in weights.items() if len(k) == len(path)}
    if not own:
        return F.lit(1.0)
    table = F.create_map(*chain.from_iterable((F.array(*map(F.lit, k)), F.lit(float(v))) for k, v in own.items()))
    return F.coalesce(table[F.array(*path)], F.lit(1.0))


def leaf_budgets(leaves: DataFrame, levels: list[str], weights: Mapping[tuple[str, ...], float], budget: Column) -> DataFrame:
    """Add ``budget`` to each leaf of a tree.

    ``leaves`` has one row per leaf: the ``levels`` from the top down, without
    nulls, and ``capacity``, the most it can give. ``budget`` may refer to
    ``total``, the capacity of all leaves. Children share their parent's budget by weight; what one
    cannot use goes to its siblings in proportion to their weights. A weight of 0 gives nothing.
    """
    nodes = leaves.agg(F.sum("capacity").alias("total")).select(F.least(budget, F.col("total")).alias("budget"))
    for depth in range(1, len(levels) + 1):
        path, parent = levels[:depth], levels[: depth - 1]
        children = (
            leaves.groupBy(*path)
            .agg(F.sum("capacity").alias("capacity"))
            .withColumn("weight", _weight(path, weights))
            .where("weight > 0")
            .withColumn("ratio", F.col("capacity") / F.col("weight"))
        )
        children = children.join(nodes, parent) if parent else children.crossJoin(nodes)
        siblings = Window.partitionBy(*parent)
        by_ratio = siblings.orderBy("ratio", levels[depth - 1])
        used = F.sum("capacity").over(by_ratio) - F.col("capacity")
        heavier = F.sum("weight").over(siblings) - F.sum("weight").over(by_ratio) + F.col("weight")
        short = F.col("ratio") <= (F.col("budget") - used) / heavier
        left = F.col("budget") - F.sum(F.when(F.col("short"), F.col("capacity")).otherwise(0)).over(siblings)
        open_weight = F.sum(F.when(F.col("short"), 0.0).otherwise(F.col("weight"))).over(siblings)
        nodes = (
            children.withColumn("short", short)
            .withColumns({"left": left, "open_weight": open_weight})
            .select(
                *path,
                F.when(F.col("short"), F.col("capacity").cast("double"))
                .otherwise(F.col("left") * F.col("weight") / F.col("open_weight"))
                .alias("budget"),
            )
        )
    return leaves.join(nodes, levels, "left").withColumn("budget", F.coalesce("budget", F.lit(0.0)))


def mix(
    docs: DataFrame,
    levels: Mapping[str, Column],
    weights: Mapping[tuple[str, ...], float],
    budget_share: float,
    max_epochs: int = 4,
    id_col: str = "doc_id",
    text_col: str = "text",
    seed: int = SEED,
) -> DataFrame:
    """``(id, <levels>, tokens, copies)`` for every row: how often it is used.

    ``levels`` names the tree's columns from the top down. A token is a run of
    characters that are not white space. The budget is ``budget_share`` times
    all tokens, and no document is used more than ``max_epochs`` times. A leaf
    uses whole epochs while its budget lasts, then documents in seeded order up
    to the last one that fits. A null level is the node ``unknown``; null and
    blank texts have no tokens and are used as often as their place in that order says.
    Repeated rows count and are used one by one. An empty table gives an empty one.
    """
    names = list(levels)
    rows = stored(
        docs.select(
            F.col(id_col).alias("id"),
            *(F.coalesce(c.cast("string"), F.lit("unknown")).alias(n) for n, c in levels.items()),
            F.coalesce(F.regexp_count(text_col, F.lit(r"\S+")), F.lit(0)).cast("long").alias("tokens"),
        ),
        "mix-tokens",
    )
    leaves = rows.groupBy(*names).agg(F.sum("tokens").alias("leaf_tokens"))
    leaves = leaves.withColumn("capacity", F.col("leaf_tokens") * max_epochs)
    budgets = leaf_budgets(leaves, names, weights, F.col("total") * (budget_share / max_epochs)).withColumns(
        {"epochs": F.coalesce(F.floor(F.col("budget") / F.nullif("leaf_tokens", F.lit(0))), F.lit(0))}
    )
    budgets = stored(
        budgets.select(*names, "epochs", (F.col("budget") - F.col("epochs") * F.col("leaf_tokens")).alias("rest")),
        "mix-budgets",
    )

    order = F.xxhash64(F.lit(seed), "epochs", "id")
    shuffled = rows.join(budgets, names).withColumn("order", order)
    shuffled = shuffled.withColumn("slice", F.pmod(F.shiftrightunsigned("order", 40), F.lit(SLICES)))
    slices = shuffled.groupBy(*names, "slice").agg(F.sum("tokens").alias("n"))
    before = F.sum("n").over(Window.partitionBy(*names).orderBy("slice")) - F.col("n")
    slices = slices.select(*names, "slice", before.alias("before"))
    in_slice = Window.partitionBy(*names, "slice").orderBy("order", "id", "tokens").rowsBetween(Window.unboundedPreceding, 0)
    upto = F.col("before") + F.sum("tokens").over(in_slice)
    return (
        shuffled.join(slices, [*names, "slice"])
        .withColumn("copies", (F.col("epochs") + (upto <= F.col("rest")).cast("int")).cast("int"))
        .select("id", *names, "tokens", F.least("copies", F.lit(max_epochs)).alias("copies"))
    )


def _text_levels() -> dict[str, Column]:
    form = F.when(F.length("text") >= LONG_FORM_CHARS, "long-form").otherwise("short-form")
    return {"domain": form, "lang": F.col("lang"), "source": F.col("source")}


def document_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How often each document is used in a mix of as many tokens as there are,
    weighted towards long-form and English text."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return mix(docs, _text_levels(), TEXT_MIX, budget_share=1.0).withColumnRenamed("id", "doc_id")


def select_mix(docs: DataFrame, budget_share: float = 0.9, id_col: str = "doc_id") -> DataFrame:
    """The documents of a weighted mix that uses none twice.

    Rows that share an id, or have none, are kept if any of them is used.
    """
    used = mix(docs, _text_levels(), TEXT_MIX, budget_share, max_epochs=1, id_col=id_col).where("copies > 0")
    used = used.select("id").distinct()
    return docs.join(used, docs[id_col].eqNullSafe(used["id"]), "left_semi").select(docs.columns)
