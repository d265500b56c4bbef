"""Number syntax for text lines, as JVM-side column expressions.

A number is an optional sign and decimal digits, with single underscores allowed
between digits; any Unicode decimal digit counts (full-width '１２３' is 123).
Floats add a fraction ('5', '5.', '.5', '5.25'), an optional exponent, and 'nan',
'inf' or 'infinity' in any case. Surrounding white space is the Unicode white space
of ``str.isspace``; a byte-order mark is not white space.

The character classes are derived from the Unicode tables by rule at import time.
"""

from __future__ import annotations

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F

_MAX = sys.maxunicode + 1


def _ranges(pred) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    start = None
    for cp in range(_MAX):
        ok = pred(chr(cp))
        if ok and start is None:
            start = cp
        elif not ok and start is not None:
            out.append((start, cp - 1))
            start = None
    if start is not None:
        out.append((start, _MAX - 1))
    return out


def _java_class(ranges) -> str:
    def esc(cp: int) -> str:
        return f"\\x{{{cp:X}}}"
    body = "".join(esc(a) if a == b else f"{esc(a)}-{esc(b)}" for a, b in ranges)
    return f"[{body}]"


_SPACE_RANGES = _ranges(str.isspace)
_DIGIT_RANGES = _ranges(str.isdecimal)

SPACE = _java_class(_SPACE_RANGES)
DIGIT = _java_class(_DIGIT_RANGES)
# Digit runs use a plain character-class loop, which Java matches without recursion;
# only the (rare) underscore groups repeat.
_DIGITS = f"{DIGIT}++(?:_{DIGIT}++)*+"

INT_PATTERN = f"^[+-]?{_DIGITS}$"
FLOAT_PATTERN = (
    f"^[+-]?(?:{_DIGITS}(?:\\.(?:{_DIGITS})?)?|\\.{_DIGITS})(?:[eE][+-]?{_DIGITS})?$"
)
SPECIAL_PATTERN = "^(?i)[+-]?(?:nan|inf|infinity)$"

_NON_ASCII_DIGITS = "".join(
    chr(cp) for a, b in _DIGIT_RANGES for cp in range(a, b + 1) if not ("0" <= chr(cp) <= "9")
)
_AS_ASCII = "".join(str(int(ch)) for ch in _NON_ASCII_DIGITS)


def strip_space(col: Column) -> Column:
    """Remove surrounding Unicode white space (a byte-order mark is kept)."""
    return F.regexp_replace(col, f"^{SPACE}+|{SPACE}+$", "")


def split_space(col: Column) -> Column:
    """Tokens of an already stripped line, split on runs of white space."""
    return F.split(col, f"{SPACE}+")


def _ascii_digits(token: Column) -> Column:
    return F.regexp_replace(F.translate(token, _NON_ASCII_DIGITS, _AS_ASCII), "_", "")


def is_int_token(token: Column) -> Column:
    return token.rlike(INT_PATTERN)


def is_float_token(token: Column) -> Column:
    return token.rlike(FLOAT_PATTERN) | token.rlike(SPECIAL_PATTERN)


def int_value(token: Column) -> Column:
    """The 64-bit value of a valid integer token; null when it does not fit."""
    return F.when(is_int_token(token), _ascii_digits(token).try_cast("bigint"))


def float_value(token: Column) -> Column:
    """Nearest double of a valid float token; beyond the double range it is an infinity."""
    low = F.lower(token)
    special = F.when(low.contains("nan"), F.lit(float("nan"))).when(
        low.startswith("-"), F.lit(float("-inf"))
    ).otherwise(F.lit(float("inf")))
    return F.when(token.rlike(SPECIAL_PATTERN), special).when(
        token.rlike(FLOAT_PATTERN), _ascii_digits(token).try_cast("double")
    )


def token_problem(token: Column, kind: Column) -> Column:
    """Null for a good token of ``kind`` ('int' or 'float'), else 'bad_token' or 'out_of_range'."""
    is_int = kind == F.lit("int")
    return (
        F.when(is_int & ~is_int_token(token), F.lit("bad_token"))
        .when(is_int & int_value(token).isNull(), F.lit("out_of_range"))
        .when(~is_int & ~is_float_token(token), F.lit("bad_token"))
    )
