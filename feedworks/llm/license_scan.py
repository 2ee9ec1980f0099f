"""Find licences in files and pass them down to files that name none.

The header of each file, which is its leading comments, and each whole licence file are compared with
the wording of the common licences by the cosine of their TF-IDF vectors. So are single lines and sentences,
for notices that stand elsewhere. A file without a notice takes the licence of the nearest directory above it
that has a licence file.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedworks.llm.license_templates import GRANTS, NOTICES, REWRITES, Template, standard_templates, weigh
from feedworks.llm.storage import stored

__all__ = ["MIN_COSINE", "NOTICES", "notice_matches", "scan_licenses"]

MIN_COSINE = 0.7
LICENSE_FILE = r"(?i)^(un)?(licen[cs]e|copying|notice)([-._].*)?$"
#: Weight of a word that no template has; words of the templates weigh from 1 to about 5.
OTHER_WEIGHT = 2.0

_BREAKS = r"[^\p{L}\p{N}.]+|\.(?!\p{N})"
# the possessive quantifiers keep long headers from exhausting the stack
_HEADER = (
    r"\A\s*+(?:(?:/\*[\s\S]*?\*/|<!--[\s\S]*?-->|\(\*[\s\S]*?\*\)|\"{3}[\s\S]*?\"{3}|'{3}[\s\S]*?'{3}"
    r"|(?:#|//|--|;|%|!|\.\.)[^\n]*+)\s*+)++"
)
_SENTENCE_END = r"(?<=[\p{L}\p{N})\"']{2}[.;!?])\s+|\n[^\p{L}\p{N}\n]*(?=\n)"
#: Every notice that can stand in a line or sentence has this in it, as each template of that kind has the word "license" after ``REWRITES``.
_SPEAKS_OF_LICENCES = rf"(?i)licen[sc]|{GRANTS}"


def _words(text: Column) -> Column:
    text = F.lower(text)
    for pattern, new in REWRITES:
        text = F.regexp_replace(text, pattern, new)
    return F.filter(F.split(text, _BREAKS), lambda w: w != "")


def notice_matches(parts: DataFrame, templates: Sequence[Template] | None = None, min_cosine: float = MIN_COSINE) -> DataFrame:
    """``(id, whole, license, cosine)``: parts of files that match a template, from ``(id, whole, part)``.

    ``whole`` tells headers and licence files from lines and sentences. Only the former are compared with full texts.
    """
    spark = parts.sparkSession
    templates = standard_templates() if templates is None else templates
    idf, vectors = weigh(templates)
    rows = [(w, i, x, w in t.required, t.full) for i, (t, v) in enumerate(zip(templates, vectors, strict=True)) for w, x in v.items()]
    sides = F.broadcast(spark.createDataFrame(rows, "word string, template int, share double, needed boolean, full boolean"))
    weights = F.broadcast(spark.createDataFrame(list(idf.items()), "word string, idf double"))
    names = F.broadcast(spark.createDataFrame([(i, t.license, len(t.required)) for i, t in enumerate(templates)], "template int, license string, required int"))

    # numbered once and read back, so that the numbers stay
    parts = stored(parts.select(F.monotonically_increasing_id().alias("n"), "id", "whole", _words(F.col("part")).alias("words")), "licence-parts")
    words = parts.select("n", "whole", F.explode("words").alias("word")).groupBy("n", "whole", "word").count()
    weight = (1 + F.log("count")) * F.coalesce("idf", F.lit(OTHER_WEIGHT))
    words = stored(words.join(weights, "word", "left").select("n", "whole", "word", weight.alias("weight")), "licence-words")
    words = words.repartition("n")  # so that the many products of a part are summed where they arise
    lengths = words.groupBy("n").agg(F.sqrt(F.sum(F.col("weight") ** 2)).alias("length"))
    products = words.join(sides, "word").where(F.col("whole") | ~F.col("full")).groupBy("n", "template")
    products = products.agg(F.sum(F.col("weight") * F.col("share")).alias("product"), F.count_if("needed").alias("held"))
    return (
        products.join(names, "template")
        .where("held = required")
        .join(lengths, "n")
        .withColumn("cosine", F.col("product") / F.col("length"))
        .where(F.col("cosine") >= min_cosine)
        .join(parts.select("n", "id", "whole"), "n")
        .select("id", "whole", "license", "cosine")
    )


def _parts(files: DataFrame) -> DataFrame:
    """``(id, whole, part)``: what is compared of each file, from ``(path, text)``."""
    is_license = F.element_at(F.split("path", "/"), -1).rlike(LICENSE_FILE)
    whole = F.when(is_license, F.col("text")).otherwise(F.regexp_extract("text", _HEADER, 0))
    pieces = F.concat(F.split("text", "\n"), F.split("text", _SENTENCE_END))
    pieces = F.array_distinct(F.filter(pieces, lambda p: p.rlike(_SPEAKS_OF_LICENCES)))
    pieces = F.when(F.col("text").rlike(_SPEAKS_OF_LICENCES), pieces).otherwise(F.array().cast("array<string>"))
    part = lambda is_whole: lambda p: F.struct(F.lit(is_whole).alias("whole"), p.alias("part"))
    both = F.concat(F.transform(F.array(whole), part(True)), F.transform(pieces, part(False)))
    return files.where("text is not null").select(F.col("path").alias("id"), F.explode(both).alias("p")).select("id", "p.*").where("part != ''")


def scan_licenses(
    files: DataFrame, templates: Sequence[Template] | None = None, min_cosine: float = MIN_COSINE, path_col: str = "path", text_col: str = "text"
) -> DataFrame:
    """``(path, license, cosine, from_path)`` for every row of ``files``.

    A file's own best notice counts first, and its header or whole licence text before single lines; of equal
    ones, the first by name. ``templates`` replaces the standard wording. Otherwise the licence
    file in the nearest directory above decides, and of several there the best match. ``from_path`` tells where
    the licence was found. All three are null if there is none. Paths separate directories by ``/``. Null
    texts hold no notice and null paths inherit none. Repeated rows stay. Other columns are ignored.
    """
    rows = files.select(F.col(path_col).alias("path"), F.col(text_col).alias("text"))
    order = F.struct("whole", "cosine", F.transform(F.split("license", ""), lambda c: -F.ascii(c)))
    matches = notice_matches(_parts(rows.where("path is not null")), templates, min_cosine)
    best = matches.groupBy("id").agg(F.max_by(F.struct("license", "cosine"), order).alias("m"))
    own = stored(best.select(F.col("id").alias("path"), "m.*"), "file-licenses")
    parts = F.split("path", "/")
    folder = F.array_join(F.slice(parts, 1, F.size(parts) - 1), "/")
    declared = own.where(F.element_at(parts, -1).rlike(LICENSE_FILE)).withColumn("folder", folder)
    declared = declared.groupBy("folder").agg(F.max(F.struct("cosine", "path", "license")).alias("d"))
    declared = declared.select(F.col("folder").alias("above"), "d.*")

    folders = rows.where("path is not null").select(folder.alias("folder")).distinct()
    steps = F.split("folder", "/")
    above = F.explode(F.transform(F.sequence(F.lit(0), F.size(steps)), lambda n: F.struct(n.alias("depth"), F.array_join(F.slice(steps, F.lit(1), n), "/").alias("above"))))
    nearest = folders.select("folder", above.alias("a")).select("folder", "a.*").join(declared, "above")
    nearest = nearest.groupBy("folder").agg(F.max_by(F.struct("license", "cosine", F.col("path").alias("from_path")), "depth").alias("n"))
    own = own.select("path", F.struct("license", "cosine", F.col("path").alias("from_path")).alias("own"))
    return (
        rows.select("path", folder.alias("folder"))
        .join(own, "path", "left")
        .join(nearest, "folder", "left")
        .select("path", F.coalesce("own", "n").alias("found"))
        .select("path", "found.*")
    )
