"""Expressions for raw log lines.

A delivery line is ``user_id,item_id,cat_id,seller_id,brand_id,time_stamp,action_type``.
One trailing carriage return is removed, trailing empty fields do not count, and fields
are compared untrimmed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whole-line patterns over a line without its trailing empty fields.  They end in \z, since
# $ would also match before a final line terminator.
SEVEN_FIELDS = r"^[^,]*(,[^,]*){6}\z"
# Valid line shape: digit ids, optional digits, four-digit day, signed action.
VALID_SHAPE = r"^[0-9]+,[0-9]*,[0-9]*,[0-9]*,[0-9]*,[0-9]{4},[+-]?[0-9]+\z"
# Same shape with digit counts that always fit (ids 64-bit, action 32-bit).
VALID_SHORT = r"^[0-9]{1,18},[0-9]{0,18},[0-9]{0,18},[0-9]{0,18},[0-9]{0,18},[0-9]{4},[+-]?[0-9]{1,9}\z"

SIGNED_INT = r"^[+-]?[0-9]+\z"


def strip_cr(line: Column) -> Column:
    """The line without one trailing carriage return."""
    return F.regexp_replace(line, r"\r\z", "")


def strip_trailing_empty(body: Column) -> Column:
    """The line without its trailing empty fields."""
    return F.regexp_replace(body, r",+\z", "")


def split_fields(body: Column) -> Column:
    """Comma-split fields after dropping trailing empty fields."""
    return F.split(strip_trailing_empty(body), ",")


def is_signed_int(token: Column) -> Column:
    return token.rlike(SIGNED_INT)


def parse_signed_int(token: Column, type_: str = "bigint") -> Column:
    """Integer value of an optionally signed digit string; NULL if not one or too large."""
    return F.when(is_signed_int(token), token.try_cast(type_))


def id_value(token: Column) -> Column:
    """Digits to bigint, empty to NULL (callers check the pattern first)."""
    return F.when(token != "", token.try_cast("bigint"))
