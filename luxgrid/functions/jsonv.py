"""JSON handling through Spark's VARIANT type.

Bodies are parsed once with ``try_parse_json``; fields are read with
``variant_get`` and typed by ``schema_of_variant``, so a malformed field nulls
only itself, never the whole message.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

INTEGER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT")


def parse(text: Column) -> Column:
    """VARIANT of a JSON text; SQL null when it does not parse.

    An object that repeats a key keeps the key's last value.  Spark would refuse
    the whole text otherwise, and with it every other element of a body.
    """
    SparkSession.active().conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return F.try_parse_json(text)


def first_char(text: Column) -> Column:
    """First non-blank character of a JSON text: '{' object, '[' array, else a scalar.

    Reading one character is far cheaper than deriving the type of a parsed
    document, which walks every element of a large array.
    """
    return F.regexp_extract(text, r"^\s*(\S)", 1)


def vtype(v: Column) -> Column:
    """Type name of a variant value: OBJECT<..>, ARRAY<..>, STRING, BIGINT, VOID, ..."""
    return F.schema_of_variant(v)


def field(v: Column, name: str) -> Column:
    """The variant under key ``name``; SQL null when the key is absent."""
    return F.try_variant_get(v, f"$.{name}", "variant")


def fields(v: Column, names: Sequence[str]) -> Column:
    """The variants under all of ``names`` as one struct, in a single walk over the object; null when ``v`` is none."""
    return F.try_variant_get(v, "$", f"struct<{', '.join(f'{n}: variant' for n in names)}>")


def is_object(v: Column) -> Column:
    return F.coalesce(vtype(v).startswith("OBJECT"), F.lit(False))


def is_array(v: Column) -> Column:
    return F.coalesce(vtype(v).startswith("ARRAY"), F.lit(False))


def is_present(v: Column, name: str) -> Column:
    return field(v, name).isNotNull()


def is_json_null(x: Column) -> Column:
    return F.coalesce(F.is_variant_null(x), F.lit(False))


def is_text(x: Column) -> Column:
    return F.coalesce(vtype(x) == "STRING", F.lit(False))


def is_number(x: Column) -> Column:
    t = vtype(x)
    return F.coalesce(t.isin(*INTEGER_TYPES, "FLOAT", "DOUBLE") | t.startswith("DECIMAL"), F.lit(False))


def is_integer(x: Column) -> Column:
    return F.coalesce(vtype(x).isin(*INTEGER_TYPES), F.lit(False))


def text(x: Column) -> Column:
    """The value when it is JSON text, else null."""
    return F.when(is_text(x), F.try_variant_get(x, "$", "string"))


def any_text(x: Column) -> Column:
    """Text of a scalar value (numbers rendered), null for JSON null or absence."""
    return F.when(~is_json_null(x), F.try_variant_get(x, "$", "string"))


def number(x: Column) -> Column:
    """A double from a JSON number, else null."""
    return F.when(is_number(x), F.try_variant_get(x, "$", "double"))


def number_or_numeric_text(x: Column) -> Column:
    """A double from a JSON number or from text holding a number."""
    return F.when(is_number(x), F.try_variant_get(x, "$", "double")).when(
        is_text(x), F.try_variant_get(x, "$", "string").try_cast("double")
    )


def is_falsy(x: Column) -> Column:
    """Absent, null, empty text, zero, false, or an empty array or object."""
    t = vtype(x)
    other = (
        x.isNull()
        | is_json_null(x)
        | F.to_json(x).isin("0", "false", "[]", "{}")
        | (is_number(x) & (F.try_variant_get(x, "$", "double") == 0))
        | t.isNull()
    )
    return F.when(t == "STRING", F.try_variant_get(x, "$", "string") == "").otherwise(other)


def elements(v: Column) -> Column:
    """Array elements of a variant array as ``array<variant>``."""
    return F.try_variant_get(v, "$", "array<variant>")


#: Type names, as :func:`vtype` gives them, of JSON values that can be read as a SQL type; a null fits any.
_FITTING = {"string": "STRING|VOID", "double": r"BIGINT|DOUBLE|DECIMAL\(\d+,\d+\)|VOID", "bigint": "BIGINT|VOID"}


def all_typed(v: Column, types: dict[str, str]) -> Column:
    """Whether ``v`` is an object, or an array of them, in which every field named in ``types`` has its type or is null.

    One look at the type that all elements share replaces a look at every field
    of each.  Bodies with nested values or unusual names count as untyped.
    """
    known = [f"(?:{'|'.join(n for n, t in types.items() if t == kind)}): (?:{fitting})" for kind, fitting in _FITTING.items() if kind in types.values()]
    other = rf"(?!(?:{'|'.join(types)}): )\w+: [A-Z]+(?:\(\d+,\d+\))?"
    return F.coalesce(vtype(v).rlike(rf"^(?:ARRAY<)?OBJECT<(?:(?:{'|'.join([*known, other])})(?:, |>))++>?$"), F.lit(False))


def typed_elements(text: Column, types: dict[str, str]) -> Column:
    """The elements of a JSON text for which :func:`all_typed` holds, as structs of ``types``."""
    return F.from_json(text, f"array<struct<{', '.join(f'{n}: {t}' for n, t in types.items())}>>")
