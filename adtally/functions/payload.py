"""Strict parsing of untrusted JSON. These expressions never raise, whatever the input."""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "error",
}

# Sentinel keys for the JSON envelope. They are random so that a payload cannot forge them.
_OPENING = secrets.token_hex(6)
_CLOSING = secrets.token_hex(6)


def with_parsed_json(
    df: DataFrame, output_col: str, json_col: str, data_type: str
) -> DataFrame:
    """Parse ``json_col`` as ``data_type`` into ``output_col``, which is null unless the entire string is valid.

    By itself, ``from_json`` ignores content after the first value and returns partial results on error. The payload is
    therefore wrapped between two sentinel keys of a map, which has exactly those keys only if the payload is a single
    value. The envelope is unwrapped with a generator so that downstream filters do not each reparse the JSON.
    """
    envelope = F.from_json(
        F.concat(
            F.lit(f'{{"sealed":{{"{_OPENING}":'),
            json_col,
            F.lit(f',"{_CLOSING}":null}}}}'),
        ),
        f"sealed MAP<STRING, {data_type}>, error STRING",
        _STRICT_JSON_OPTIONS,
    )
    is_valid = f"envelope.error IS NULL AND map_keys(envelope.sealed) = array('{_OPENING}', '{_CLOSING}')"
    return (
        df.withColumn("envelope", envelope)
        .selectExpr(
            "*",
            f"explode(array(CASE WHEN {is_valid} THEN map_values(envelope.sealed)[0] END)) AS {output_col}",
        )
        .drop("envelope")
    )


def mark_bracketed_strings(json_col: str, prefix: str) -> Column:
    """Prepend ``prefix`` to every JSON string that starts with ``{`` or ``[``. ``json_col`` must be valid JSON.

    Spark returns an object or array as JSON text when it is read as a string. The prefix distinguishes actual strings
    from those values. A quote after a backslash never opens a string, so no other string is changed.
    """
    return F.regexp_replace(json_col, r'(?<!\\)"(?=[{\[]|\\u00[57][bB])', f'"{prefix}')


def extract_scalar(struct_col: str, path: str, json_col: str) -> Column:
    """Extract field ``path`` from a struct parsed from ``json_col``, or return null if it is an object or array.

    Only values that start with a bracket, such as a GUID in braces, are rechecked against the raw JSON.
    """
    value = F.col(f"{struct_col}.{path}")
    json_path = f"$.{path}"
    is_string = ~_is_bracketed(
        F.get_json_object(mark_bracketed_strings(json_col, " "), json_path)
    )
    reparsed_value = F.when(is_string, F.get_json_object(json_col, json_path))
    return F.when(_is_bracketed(value), reparsed_value).otherwise(value)


def parse_integer_id(text: str) -> Column:
    """Parse an ID as a BIGINT. Returns null unless it is an optionally signed digit string that fits in 64 bits."""
    return F.expr(
        rf"CASE WHEN {text} RLIKE r'^[+-]?\d+\z' THEN try_cast({text} AS BIGINT) END"
    )


def _is_bracketed(value: Column) -> Column:
    return value.startswith("{") | value.startswith("[")
