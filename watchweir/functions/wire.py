"""Serialization of values to their wire format, and of records to JSON, CSV or SQL strings."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    concat,
    lit,
    replace,
    struct,
    substring_index,
    to_json,
    when,
)
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DecimalType,
    DoubleType,
    IntegralType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from watchweir.functions.numbers import is_finite
from watchweir.functions.text import matches_fully
from watchweir.functions.times import (
    format_instant,
    format_local_time,
    parse_instant,
    parse_local_time,
)

_TIME_TYPES = (TimestampType, TimestampNTZType)


class WireField:
    """Serializes a single column for output to files and messages."""

    def __init__(self, field: StructField) -> None:
        self.name = field.name
        self.data_type = field.dataType
        self.value = col("`" + field.name.replace("`", "``") + "`")

    @property
    def is_free_text(self) -> bool:
        """Whether :attr:`text` can contain quotes, commas or line breaks."""
        return not isinstance(self.data_type, (NumericType, BooleanType, *_TIME_TYPES))

    @cached_property
    def text(self) -> Column:
        """The value as a string. Timestamps use fixed formats, and whole-number doubles omit the trailing ``.0``."""
        if isinstance(self.data_type, StringType):
            return self.value
        if isinstance(self.data_type, TimestampType):
            return format_instant(self.value)
        if isinstance(self.data_type, TimestampNTZType):
            return format_local_time(self.value)
        if isinstance(self.data_type, DoubleType):
            # Adding zero normalizes -0.0 to 0.0.
            text = (self.value + 0.0).cast("string")
            return when(text.endswith(".0"), substring_index(text, ".", 1)).otherwise(
                text
            )
        return self.value.cast("string")

    def json_member(self) -> Column:
        """Return the named column, converted to a type that ``to_json`` serializes in wire format."""
        if isinstance(self.data_type, DoubleType):
            # A variant can be an integer in one row and a double in the next. JSON has no NaN or infinity.
            long_value = self.value.try_cast("long")
            finite_variant = when(is_finite(self.value), self.value.cast("variant"))
            return (
                when(long_value == self.value, long_value.cast("variant"))
                .otherwise(finite_variant)
                .alias(self.name)
            )
        return (
            self.text.alias(self.name)
            if isinstance(self.data_type, (DecimalType, *_TIME_TYPES))
            else self.value
        )


class QuoteStyle:
    """Quotes values, escaping embedded quote characters by doubling them. Nulls are preserved."""

    def __init__(self, quote_char: str) -> None:
        self.mark = lit(quote_char)
        self._doubled = lit(quote_char * 2)

    def escape(self, field: WireField) -> Column:
        """Return the field's text with embedded quote characters doubled."""
        return (
            replace(field.text, self.mark, self._doubled)
            if field.is_free_text
            else field.text
        )

    def around(self, field: WireField) -> Column:
        """Return the escaped text enclosed in quotes."""
        return concat(self.mark, self.escape(field), self.mark)


class WireRecord:
    """Serializes rows with the given ``schema`` as JSON, CSV or SQL."""

    def __init__(self, schema: StructType) -> None:
        self.fields = [WireField(field) for field in schema]

    def json(self, pretty: bool = False) -> Column:
        """Serialize the row as a JSON object with all fields in schema order. Timestamps and decimals are strings."""
        record = struct(*[field.json_member() for field in self.fields])
        return to_json(
            record, {"ignoreNullFields": "false", "pretty": str(pretty).lower()}
        )

    def csv(self) -> Column:
        """Serialize the row as ``"a","b"``, quoting every value and writing null as ``""``."""
        quote = QuoteStyle('"')
        return concat(
            quote.mark,
            array_join(array(*map(quote.escape, self.fields)), '","', ""),
            quote.mark,
        )

    def sql(self, table: str) -> Column:
        """Serialize the row as ``INSERT INTO table VALUES ('a','b');``, quoting every value and writing null as ``NULL``."""
        values = array_join(
            array(*map(QuoteStyle("'").around, self.fields)), ",", "NULL"
        )
        return concat(lit(insert_prefix(table)), values, lit(");"))


def insert_prefix(table: str) -> str:
    """Return the part of an INSERT statement that precedes the first value."""
    return f"INSERT INTO {table} VALUES ("


def parse_wire_text(text: Column, data_type: DataType) -> Column:
    """Parse the output of :attr:`WireField.text`, returning null for malformed or out-of-range values."""
    if isinstance(data_type, StringType):
        return text
    if isinstance(data_type, TimestampType):
        return parse_instant(text)
    if isinstance(data_type, TimestampNTZType):
        return parse_local_time(text)
    return when(matches_fully(text, _text_pattern(data_type)), text.try_cast(data_type))


def _text_pattern(data_type: DataType) -> str:
    if isinstance(data_type, IntegralType):
        return r"-?\d+"
    if isinstance(data_type, DecimalType):
        return rf"-?\d+\.\d{{{data_type.scale}}}" if data_type.scale else r"-?\d+"
    if isinstance(data_type, DoubleType):
        return r"-?\d+(?:\.\d+)?(?:[eE][+-]?\d+)?|NaN|-?Infinity"
    if isinstance(data_type, BooleanType):
        return "true|false"
    raise TypeError(f"{data_type.simpleString()} has no wire form")
