"""Strict JSON field access on top of Spark's VARIANT type.

A piece of text is parsed once with try_parse_json, which accepts standard JSON
only (no single quotes, unquoted names, leading zeros or NaN). Each field is
then read only when its JSON type matches the column type: a string '6' never
fills an integer column, and JSON null counts as a wrong type, not as absent.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from quizlens.functions.strings import control_trim

OK = "ok"
MISSING = "missing_field"
WRONG_TYPE = "wrong_type"

_INT_MIN, _INT_MAX = -(2**31), 2**31 - 1


def parse_object(text: Column) -> Column:
    """The text as a VARIANT holding one JSON object, or null if it is not one."""
    # The parser stops after the first value. Inside brackets of two kinds, no
    # text after the object can pass for the end of both.
    text = control_trim(text)
    listed = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    alone = F.try_parse_json(F.concat(F.lit('{"object":'), text, F.lit("}"))).isNotNull()
    variant = F.variant_get(listed, "$[0]", "variant")
    return F.when(alone & F.schema_of_variant(variant).startswith("OBJECT"), variant)


def is_object(text: Column) -> Column:
    """Whether the text is one complete JSON object, which may repeat names (parse_object refuses those)."""
    # Brackets of two kinds, for the reason given in parse_object.
    listed = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    alone = F.json_object_keys(F.concat(F.lit('{"object":'), text, F.lit("}"))).isNotNull()
    return F.coalesce(listed & alone & F.json_object_keys(text).isNotNull(), F.lit(False))


def _kind(variant: Column, path: str) -> Column:
    return F.schema_of_variant(F.variant_get(variant, path, "variant"))


def field_state(variant: Column, path: str, json_type: str) -> Column:
    """'ok', 'missing_field' or 'wrong_type' for one field of a parsed object.

    json_type is one of 'int', 'bigint', 'string', 'double', 'array<string>'.
    """
    kind = _kind(variant, path)
    if json_type in ("int", "bigint"):
        good = kind == "BIGINT"
        if json_type == "int":
            number = F.variant_get(variant, path, "bigint")
            good = good & number.between(_INT_MIN, _INT_MAX)
    elif json_type == "string":
        good = kind == "STRING"
    elif json_type == "double":
        good = (kind == "BIGINT") | (kind == "DOUBLE") | kind.startswith("DECIMAL")
    elif json_type == "array<string>":
        good = (kind == "ARRAY<STRING>") | (kind == "ARRAY<VOID>")
    else:
        raise ValueError(f"unsupported JSON field type {json_type}")
    return F.when(kind.isNull(), F.lit(MISSING)).when(good, F.lit(OK)).otherwise(F.lit(WRONG_TYPE))


def typed_field(variant: Column, path: str, json_type: str) -> Column:
    """The field as `json_type` when its JSON type matches, else null."""
    state = field_state(variant, path, json_type)
    return F.when(state == OK, F.variant_get(variant, path, json_type))
