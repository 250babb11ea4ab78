"""Ordinal codes of slope difficulty and colour.

Values are matched exactly: case and padding matter, so ' medium' or 'Hard'
are unknown. An unknown or NULL value gets the negative sentinel, which keeps
it far from every known code once scaled.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Difficulty codes: easy 1, medium 2, hard 3; anything else -3.
DIFFICULTY_CODES = {"easy": 1, "medium": 2, "hard": 3}
DIFFICULTY_UNKNOWN = -3

# Colour codes: blue 1, red 2, black 3, orange 4; anything else -4.
COLOUR_CODES = {"blue": 1, "red": 2, "black": 3, "orange": 4}
COLOUR_UNKNOWN = -4


def _code(col: Column, codes: dict[str, int], unknown: int) -> Column:
    expr = None
    for value, code in codes.items():
        expr = (F.when(col == value, F.lit(code)) if expr is None
                else expr.when(col == value, F.lit(code)))
    return expr.otherwise(F.lit(unknown))


def difficulty_code(col: Column) -> Column:
    return _code(col, DIFFICULTY_CODES, DIFFICULTY_UNKNOWN)


def colour_code(col: Column) -> Column:
    return _code(col, COLOUR_CODES, COLOUR_UNKNOWN)


def difficulty_code_sql(col: str) -> str:
    arms = " ".join(f"WHEN {col} = '{v}' THEN {c}" for v, c in DIFFICULTY_CODES.items())
    return f"CASE {arms} ELSE {DIFFICULTY_UNKNOWN} END"


def colour_code_sql(col: str) -> str:
    arms = " ".join(f"WHEN {col} = '{v}' THEN {c}" for v, c in COLOUR_CODES.items())
    return f"CASE {arms} ELSE {COLOUR_UNKNOWN} END"
