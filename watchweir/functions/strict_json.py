"""Strict JSON parsing that accepts only complete, well-formed documents and never coerces types.

On its own, ``from_json`` ignores trailing content after the first value and coerces numbers to strings,
so a JSON Lines file would parse as one record. This module wraps the input in an envelope, where it
must be followed directly by a sentinel, and reads members as variants to preserve their JSON types.
"""

from __future__ import annotations

import secrets
from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    forall,
    from_json,
    get,
    lit,
    regexp_extract_all,
    regexp_replace,
    schema_of_variant,
    struct,
    substr,
    transform,
    transform_values,
    try_parse_json,
    try_validate_utf8,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    IntegralType,
    MapType,
    StructField,
    StructType,
    VariantType,
)

from watchweir.functions.text import matches_fully
from watchweir.functions.wire import parse_wire_text
from watchweir.schemas import STRING, build_schema

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "malformed",
    "maxNumLen": str(2**31 - 1),
}
# Randomized, like a multipart boundary, so that crafted input cannot close and reopen the envelope.
_SENTINEL = f"seal{secrets.token_hex(8)}"

# Regex grammar for a flat JSON object. Possessive quantifiers keep matching time linear.
_WHITESPACE = r"[ \t\r\n]*+"
_STRING_BODY = r'(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+'
_UNQUOTED_VALUE = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?|true|false|null"
_MEMBER = rf'{_WHITESPACE}"{_STRING_BODY}"{_WHITESPACE}:{_WHITESPACE}(?:"({_STRING_BODY})"|({_UNQUOTED_VALUE})){_WHITESPACE}'
_FLAT_OBJECT = rf"{_WHITESPACE}\{{{_MEMBER}(?:,{_MEMBER})*+\}}{_WHITESPACE}"
_NEXT_MEMBER = rf"\G{_WHITESPACE}[{{,]{_MEMBER}\}}?"
# Group 1 captures through the opening quote of the next string-valued member; group 2 captures the rest of it.
_NEXT_STRING_MEMBER = rf'\G((?:[^":]++|"{_STRING_BODY}"|:(?!{_WHITESPACE}"))*+:{_WHITESPACE}")({_STRING_BODY}")'


def build_object_schema(member_names: Iterable[str]) -> StructType:
    """Build a schema that reads the named members of a JSON object as variants, accepting any value type."""
    return build_schema(**dict.fromkeys(member_names, VariantType()))


def parse_document(text: Column, data_type: DataType) -> Column:
    """Parse UTF-8 text or bytes containing exactly one JSON value of ``data_type``; return null otherwise.

    ``data_type`` must be a :func:`build_object_schema` struct, a map of variants, or an array of either.
    Such an array must not contain nulls. For duplicate keys, the last value is used.

    The maximum nesting depth is 1,000, as in Spark's own readers. Spark cannot build a variant from a value
    with duplicate keys, so such documents are reparsed with a string schema, and their nested arrays and
    objects are returned empty.
    """
    text = try_validate_utf8(text.cast("string"))
    tagged_text = regexp_replace(text, _NEXT_STRING_MEMBER, "$1s$2")
    fallback = _parse_with_sentinel(
        tagged_text,
        _to_string_schema(data_type),
        lambda value: _with_variant_members(value, data_type),
    )
    return coalesce(
        _parse_with_sentinel(text, data_type, lambda value: value), fallback
    )


def parse_object(text: Column, member_names: Iterable[str]) -> Column:
    """Parse the named members as variants; return null unless the text is exactly one JSON object."""
    return parse_document(text, build_object_schema(member_names))


def cast_member(member: Column, data_type: DataType) -> Column:
    """Cast a member to ``data_type`` if it matches that type's wire format; return null otherwise."""
    variant_type = schema_of_variant(member)
    if isinstance(data_type, IntegralType):
        return when(variant_type == "BIGINT", member.try_cast(data_type))
    if isinstance(data_type, DoubleType):
        return when(~variant_type.isin("STRING", "BOOLEAN"), member.try_cast(data_type))
    if isinstance(data_type, BooleanType):
        return when(variant_type == "BOOLEAN", member.cast(data_type))
    return parse_wire_text(
        when(variant_type == "STRING", member.cast("string")), data_type
    )


def cast_members(members: Column, fields: Iterable[StructField]) -> list[Column]:
    """Cast a struct returned by :func:`parse_object` to one typed column per field."""
    return [
        cast_member(members[field.name], field.dataType).alias(field.name)
        for field in fields
    ]


def extract_flat_values(text: Column) -> Column:
    """Extract the values of a flat, non-empty JSON object in document order; return null for other input.

    Strings are decoded. Numbers, booleans and null keep their exact source text.
    """
    quoted = regexp_replace(text, _NEXT_MEMBER, ',"$1$2"')
    json_array = concat(lit("["), substr(quoted, lit(2)), lit("]"))
    return when(
        matches_fully(text, _FLAT_OBJECT), from_json(json_array, "array<string>")
    )


def extract_unquoted_values(text: Column) -> Column:
    """Return the source text of each :func:`extract_flat_values` value, or an empty string if it is quoted."""
    return regexp_extract_all(text, lit(_NEXT_MEMBER), 2)


def _parse_with_sentinel(
    text: Column, data_type: DataType, convert: Callable[[Column], Column]
) -> Column:
    is_array = isinstance(data_type, ArrayType)
    record_type = data_type.elementType if is_array else data_type
    key = record_type.names[0] if isinstance(record_type, StructType) else "seal"
    sentinel = f'{{"{key}":"{_SENTINEL}"}}'
    envelope_schema = build_schema(
        **{_SENTINEL: ArrayType(data_type)}, malformed=STRING
    )
    envelope = concat(
        lit(f'{{"{_SENTINEL}":['),
        text,
        lit(f",[{sentinel}]]}}" if is_array else f",{sentinel}]}}"),
    )

    def unwrap_envelope(parsed: Column) -> Column:
        value = get(parsed[_SENTINEL], 0)
        trailer = get(parsed[_SENTINEL], 1)
        is_valid = parsed["malformed"].isNull()
        if is_array:
            is_valid = is_valid & forall(value, lambda element: element.isNotNull())
            trailer = get(trailer, 0)
        return when(
            is_valid & (trailer[key].cast("string") == _SENTINEL) & value.isNotNull(),
            convert(value),
        )

    # Passing the parsed envelope through a one-element array makes Spark parse it only once.
    return transform(
        array(from_json(envelope, envelope_schema, _STRICT_JSON_OPTIONS)),
        unwrap_envelope,
    )[0]


def _to_string_schema(data_type: DataType) -> DataType:
    if isinstance(data_type, ArrayType):
        return ArrayType(_to_string_schema(data_type.elementType))
    if isinstance(data_type, MapType):
        return MapType(STRING, STRING)
    return build_schema(**dict.fromkeys(data_type.names, STRING))


def _with_variant_members(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, ArrayType):
        return transform(
            value, lambda element: _with_variant_members(element, data_type.elementType)
        )
    if isinstance(data_type, MapType):
        return transform_values(value, lambda _, member: _as_variant(member))
    members = transform(array(*[value[name] for name in data_type.names]), _as_variant)
    return transform(
        array(members),
        lambda values: struct(
            *[values[i].alias(name) for i, name in enumerate(data_type.names)]
        ),
    )[0]


def _as_variant(member: Column) -> Column:
    """Convert a member read as text to a variant. An ``s`` prefix tags a string; quoted Infinity means overflow."""
    normalized = regexp_replace(
        regexp_replace(member, r"(?s)\A([\[{]).*(.)\z", "$1$2"),
        '"(-?)Infinity"',
        "$19e999",
    )
    return when(
        member.startswith("s"), substr(member, lit(2)).cast("variant")
    ).otherwise(try_parse_json(coalesce(normalized, lit("null"))))
