"""Deterministic pseudo-random column expressions.

``rand(seed)`` depends on partitioning. These values are hashes of the seed, a label and the
row number, so results are reproducible across clusters and task retries.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    concat_ws,
    from_json,
    get,
    lit,
    lower,
    lpad,
    pmod,
    regexp_replace,
    xxhash64,
)

from watchweir.schemas import MONEY

_LOW_60_BITS = (1 << 60) - 1


def to_padded_hex(number: Column, width: int) -> Column:
    """Format a number as lowercase hexadecimal, zero-padded to ``width`` digits."""
    return lower(lpad(F.hex(number), width, "0"))


@dataclass(frozen=True)
class RandomColumnGenerator:
    """Generates uniform random values keyed on the row number column ``row``. Different labels are independent."""

    seed: int
    row: str = "seq"

    def bits(self, label: str) -> Column:
        """Return 64 random bits."""
        return xxhash64(xxhash64(lit(f"{self.seed}:{label}")), self.row)

    def integer(self, label: str, low: int | Column, high: int | Column) -> Column:
        """Return a random bigint between ``low`` and ``high``, inclusive."""
        return pmod(self.bits(label), lit(high - low + 1)) + low

    def choice(self, label: str, values: Sequence) -> Column:
        """Return a random element of ``values``, which must be all strings or all integers."""
        array_type = "array<string>" if isinstance(values[0], str) else "array<int>"
        options = from_json(lit(json.dumps(values)), array_type)
        return get(options, self.integer(label, 0, len(values) - 1).cast("int"))

    def boolean(self, label: str) -> Column:
        """Return a random boolean."""
        return self.bits(label) < 0

    def money(self, label: str, low: int, high: int) -> Column:
        """Return a random amount between ``low`` and ``high`` with two decimal places."""
        return (self.integer(label, low * 100, high * 100) / 100).cast(MONEY)

    def ipv4(self, label: str) -> Column:
        """Return a random unicast IPv4 host address."""
        ranges = ((1, 223), (0, 255), (0, 255), (1, 254))
        octets = [
            self.integer(f"{label}.{index}", low, high)
            for index, (low, high) in enumerate(ranges)
        ]
        return concat_ws(".", *[octet.cast("string") for octet in octets])

    def uuid(self, serial: Column) -> Column:
        """Return a version 4 UUID that is unique for each ``serial`` below 2^60.

        The low bits are the serial XORed with a hash of the high bits, so two UUIDs whose high
        bits collide still differ in their low bits.
        """
        high_bits = xxhash64(self.bits("uuid"), serial).bitwiseAND(_LOW_60_BITS)
        low_bits = xxhash64(high_bits).bitwiseXOR(serial).bitwiseAND(_LOW_60_BITS)
        digits = concat(to_padded_hex(high_bits, 15), to_padded_hex(low_bits, 15))
        return regexp_replace(
            digits, "(.{8})(.{4})(.{3})(.{3})(.{12})", "$1-$2-4$3-a$4-$5"
        )
