"""JSON access on landed text, parsed once into a variant.

Payloads are parsed with ``try_parse_json`` so that malformed text gives null
instead of failing the job. Fields are then read by path from the variant;
reading a field as ``string`` yields the text of a JSON string, or the JSON
text of any other value, which the coercion functions then type.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _lit_path(path: str | list[str]) -> str:
    """Variant path for a list of keys, quoting keys that are not plain names."""
    if isinstance(path, str):
        if path.startswith("$"):
            return path
        path = path.split(".")
    parts = ["$"]
    for key in path:
        if isinstance(key, int):
            parts.append(f"[{key}]")
        elif key.replace("_", "a").isalnum() and not key[:1].isdigit():
            parts.append("." + key)
        else:
            parts.append("['" + key.replace("'", "\\'") + "']")
    return "".join(parts)


def parse_any(text: Column) -> Column:
    """Variant of any JSON value, null when the text is not valid JSON."""
    return F.try_parse_json(text)


def parse_object(text: Column) -> Column:
    """Variant of a JSON object, null when the text is not a JSON object."""
    return F.when(F.ltrim(text).startswith("{"), F.try_parse_json(text))


def get_text(v: Column, path: str | list) -> Column:
    """Text of a field: a JSON string unquoted, any other value as JSON text."""
    return F.try_variant_get(v, _lit_path(path), "string")


def get_json(v: Column, path: str | list) -> Column:
    """JSON text of a field as written (strings keep their quotes)."""
    return F.to_json(F.try_variant_get(v, _lit_path(path), "variant"))


def get_variant(v: Column, path: str | list) -> Column:
    """Sub-variant at a path, null when absent or JSON null."""
    sub = F.try_variant_get(v, _lit_path(path), "variant")
    return F.when(~F.is_variant_null(sub), sub)


def json_kind(v: Column, path: str | list) -> Column:
    """Top-level type name of the value at a path (OBJECT, ARRAY, STRING, ...)."""
    sub = F.try_variant_get(v, _lit_path(path), "variant")
    return F.regexp_extract(F.schema_of_variant(sub), r"^([A-Z]+)", 1)


def entries(v: Column) -> Column:
    """Entries of an object as ``map<string, variant>``, null when not an object."""
    return F.try_variant_get(v, "$", "map<string,variant>")


def elements(v: Column, path: str | list = "$") -> Column:
    """Elements of an array as ``array<variant>``, null when not an array."""
    return F.try_variant_get(v, _lit_path(path), "array<variant>")


def variant_text(v: Column) -> Column:
    """A variant as text: strings unquoted, other values as compact JSON."""
    return F.try_variant_get(v, "$", "string")
