"""Column functions for decoding JSON text of any shape.

JSON is decoded with ``try_parse_json`` into ``VariantType``. Unlike
``from_json`` with a fixed struct, a variant keeps three distinctions the
feeds depend on: an absent member (SQL null) versus a JSON ``null`` (a
variant null), a string versus a number, and the object elements of a mixed
array next to their non-object siblings.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from feedworks.functions.text import JSON_WHITESPACE, UNICODE_WHITESPACE


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_json_text(text: Column | str, whitespace: str = JSON_WHITESPACE) -> Column:
    """Decode JSON text to a variant; null when the text is not one valid
    JSON document. ``whitespace`` lists the characters stripped first:
    JSON's own by default, or ``UNICODE_WHITESPACE`` to mirror a reader that
    applies Python's ``str.strip()`` to each line.

    A member name may repeat within an object; its last value counts.

    The variant parser reads one value and ignores what follows it. The text is
    therefore also scanned, without building values, as the first element of an
    array that ends in a digest of the text: only one complete document leaves
    the digest in second place."""
    SparkSession.active().conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    s = F.btrim(_col(text), F.lit(whitespace))
    digest = F.xxhash64(s).cast("string")
    array = F.concat(F.lit("["), s, F.lit(","), digest, F.lit("]"))
    return F.when(F.get_json_object(array, "$[1]") == digest, F.try_parse_json(s))


def parse_json_line(line: Column | str) -> Column:
    """Decode one feed line the way a line-by-line reader that strips each
    line with ``str.strip()`` does."""
    return parse_json_text(line, UNICODE_WHITESPACE)


def _struct_type(names: list[str]) -> str:
    return f"struct<{', '.join(f'`{n}`: variant' for n in names)}>"


def as_array(v: Column | str, names: list[str] | None = None) -> Column:
    """The elements of a JSON array as ``array<variant>``, else null.

    With ``names``, every element is a struct of its named members, as
    :func:`members` gives it. This takes one cast for the whole array."""
    return F.try_variant_get(_col(v), "$", f"array<{_struct_type(names) if names else 'variant'}>")


def json_type(v: Column | str) -> Column:
    """Coarse JSON type of a variant: ``string``, ``number``, ``boolean``,
    ``null``, ``object``, ``array``; SQL null for an absent value."""
    sch = F.schema_of_variant(_col(v))
    return (
        F.when(_col(v).isNull(), F.lit(None).cast("string"))
        .when(sch == "VOID", "null")
        .when(sch == "STRING", "string")
        .when(sch == "BOOLEAN", "boolean")
        .when(sch.startswith("OBJECT"), "object")
        .when(sch.startswith("ARRAY"), "array")
        .otherwise("number")
    )



def value_as_text(v: Column | str) -> Column:
    """A JSON value as text: strings verbatim, ``null`` as SQL null and any
    other value as its compact JSON text. Absent stays SQL null."""
    v = _col(v)
    return (
        F.when(F.is_variant_null(v), F.lit(None).cast("string"))
        .when(F.schema_of_variant(v) == "STRING", F.variant_get(v, "$", "string"))
        .otherwise(F.to_json(v))
    )


def members(v: Column | str, names: list[str]) -> Column:
    """Cast a JSON object to a struct of the named members, each a variant.

    Member names match exactly (case-sensitive). The result is null when the
    value is not an object; a member is SQL null when absent and a variant
    null when it is JSON ``null``.
    """
    return F.try_variant_get(_col(v), "$", _struct_type(names))
