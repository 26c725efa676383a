"""Copies of the HR tables that name no employee, for development and testing.

Ids are replaced by a keyed permutation of all 64-bit numbers (a Feistel
network with SHA-256): equal ids stay equal in all tables and different ones
different, without any list of old and new ids.  Names are invented from the
employee's id, so they say nothing about the old name.
"""

from __future__ import annotations

import hashlib
import hmac

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

REPLACED_IDS = ("employee_id", "entry_id", "timesheet_id")
REPLACED_NAMES = ("first_name", "last_name")
ROUNDS = 6
_SYLLABLES = ["ba", "de", "fi", "go", "hu", "ka", "le", "mi", "no", "pu", "ra", "se", "ti", "vo", "wu", "za"]
_LOW = 0xFFFFFFFF


def _keys(secret: str, purpose: str, count: int) -> Column:
    """Keys for one purpose, from which neither the secret nor other keys follow."""
    return F.array(*[F.lit(hmac.new(secret.encode(), f"{purpose} {i}".encode(), hashlib.sha256).hexdigest()) for i in range(count)])


def _scrambled(key: Column, value: Column) -> Column:
    """A number below 2**32 from a key and a value."""
    return F.conv(F.substring(F.sha2(F.concat_ws(":", key, value), 256), 1, 8), 16, 10).cast("long")


def replaced_id(name: str, secret: str) -> Column:
    """The new id of an id column; NULL stays NULL."""
    halves = F.struct(F.shiftrightunsigned(name, 32).alias("high"), F.col(name).bitwiseAND(_LOW).alias("low"))
    mixed = F.aggregate(_keys(secret, name, ROUNDS), halves, lambda h, key: F.struct(
        h["low"].alias("high"), h["high"].bitwiseXOR(_scrambled(key, h["low"])).alias("low")))
    return F.when(F.col(name).isNotNull(), F.shiftleft(mixed["high"], 32).bitwiseOR(mixed["low"]))


def invented_name(name: str, secret: str) -> Column:
    """Three syllables chosen by the employee's id; NULL stays NULL."""
    drawn = _scrambled(_keys(secret, name, 1)[0], F.coalesce(F.col("employee_id").cast("string"), F.lit("")))
    syllables = F.array(*map(F.lit, _SYLLABLES))
    parts = [F.get(syllables, F.shiftright(drawn, 4 * i).bitwiseAND(15).cast("int")) for i in range(3)]
    return F.when(F.col(name).isNotNull(), F.initcap(F.concat(*parts)))


def pseudonymized(table: DataFrame, secret: str) -> DataFrame:
    """The table with new ids and names, all other columns unchanged."""
    def column(name: str) -> Column:
        if name in REPLACED_IDS:
            return replaced_id(name, secret)
        return invented_name(name, secret) if name in REPLACED_NAMES else F.col(name)

    return table.select(*[column(name).alias(name) for name in table.columns])
