"""Quoting and literal helpers for building SQL expression strings."""

import json
import re


def identifier(name: str) -> str:
    """Quote a column name so that it can safely contain any character."""
    return "`" + name.replace("`", "``") + "`"


def literal(text: str) -> str:
    """Quote text as a string literal. Braces are escaped to prevent Spark's ``${...}`` variable substitution."""
    return "'" + re.sub(r"([\\'{])", r"\\\1", text) + "'"


def constant(value: list | dict, data_type: str) -> str:
    """Convert a nested Python value to a single expression that Catalyst constant-folds during planning."""
    return f"from_json({literal(json.dumps(value))}, {literal(data_type)})"


def let(name: str, value: str, body: str) -> str:
    """Evaluate ``value`` once and bind it to ``name`` within ``body``.

    A lambda that references a string or binary column copies it from the row for every element,
    whereas a bound variable is accessed by reference.
    """
    return f"transform(array({value}), {name} -> {body})[0]"


def indexes(count: str) -> str:
    """Build the array 0, 1, ..., count - 1. Unlike ``sequence``, a count of 0 yields an empty array."""
    return f"IF({count} > 0, sequence(0, {count} - 1), array())"


def ceil_div(dividend: str, divisor: int | str) -> str:
    """Divide a non-negative integer, rounding up."""
    return f"((bigint({dividend}) + {divisor} - 1) div {divisor})"


def earlier_than(column: str, cutoff: str) -> str:
    """Check whether a ``TIMESTAMP_NTZ`` value is before ``cutoff``, regardless of the session time zone."""
    return f"({column} < CAST({literal(cutoff)} AS TIMESTAMP_NTZ))"
