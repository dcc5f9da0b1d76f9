"""Extract fields from JSON objects while preserving their JSON types and original number formatting.

Every field is read as a string, which cannot fail, so whether the input is a valid object never depends on the
requested fields. The JSON type is inferred from the first character. To make that unambiguous, values are tagged before
parsing: a string that starts like another type gets a `~` prefix, and a number that the parser would reformat becomes a
string with a `~` suffix.

Spark's parser stops after the first value and would accept `{...} junk`. The input is therefore wrapped in an envelope
that only parses if nothing follows the object. It ends with a lone `~` sentinel, which cannot occur in tagged input.
"""

import re
from collections.abc import Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    concat,
    from_json,
    get,
    greatest,
    length,
    lit,
    octet_length,
    regexp_replace,
    replace,
    sequence,
    split,
    substr,
    when,
)

from tallymill.functions.parsing import to_integer

_PARSER_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "error",
    "maxStringLen": str(2**31 - 1),
}
# Spark's parser is limited to 1,000 digits per number and 1,000 nesting levels, including the envelope's.
_PARSER_LIMIT = 990

_STRING_BODY = r'(?>[^"\\]*)(?:\\.[^"\\]*)*+'
_WHITESPACE = r"[ \t\n\r]*+"
_NUMBER = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?"
_ESCAPED_ASCII = r"\\u00[2-7]"
_PLAIN_INTEGER = r"(?:0|-?[1-9]\d{0,18}+)(?![\d.eE])"
_AMBIGUOUS_STRING_START = r'[-\d\[{~\\]|true"|false"'
_STRING = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u\p{XDigit}{4})*+"'
_SCALAR = rf"{_WHITESPACE}(?:{_STRING}|{_NUMBER}|true|false|null){_WHITESPACE}"
_MEMBER = rf"{_WHITESPACE}{_STRING}{_WHITESPACE}:{_SCALAR}"
_FLAT_CONTAINER = rf"(?:\[(?:{_SCALAR}(?:,{_SCALAR})*+|{_WHITESPACE})\]|\{{(?:{_MEMBER}(?:,{_MEMBER})*+|{_WHITESPACE})\}})"


def parse_envelope(text: Column, field_types: Mapping[str, str]) -> Column:
    """Parse top-level fields of `text` into an envelope for `extract_single_object`.

    `field_types` maps each field name to a key of `READERS`. Other fields are skipped without being decoded.
    """
    fields_ddl = ", ".join(f"`{name}`: string" for name in field_types)
    prepared = when(
        _needs_tags(text, field_types), _tag_values(_limit_nesting_depth(text))
    ).otherwise(text)
    wrapped = concat(lit('{"objects":['), prepared, lit(',{"closed":"~"}]}'))
    schema = f"objects array<struct<{fields_ddl}, closed: string>>, error string"
    return from_json(
        when(~_has_non_ascii_escape(text), wrapped), schema, _PARSER_OPTIONS
    )


def _needs_tags(text: Column, field_types: Mapping[str, str]) -> Column:
    """Cheaply check whether `text` may need tagging, which costs more than parsing and is a no-op for most input."""
    typed_fields = (
        name
        for name, field_type in field_types.items()
        if field_type in ("string", "boolean")
    )
    patterns = [
        _ESCAPED_ASCII,
        *(
            f'"{re.escape(name)}"{_WHITESPACE}:{_WHITESPACE}"(?:{_AMBIGUOUS_STRING_START})'
            for name in typed_fields
        ),
    ]
    may_reformat = text.contains("-0") | text.rlike(
        rf"\d[.eE][-+\deE]++{_WHITESPACE}[,\]}}]"
    )
    is_edge_case = (
        (octet_length(text) > _PARSER_LIMIT)
        | text.contains("~")
        | (may_reformat & ("text" in field_types.values()))
    )
    return reduce(or_, map(text.rlike, patterns), is_edge_case)


def _tag_values(text: Column) -> Column:
    skip_pattern = rf'"(?!{_AMBIGUOUS_STRING_START}){_STRING_BODY}"|{_PLAIN_INTEGER}|"{_STRING_BODY}"{_WHITESPACE}:|[^"\d-]'
    value_pattern = rf'\G((?:(?:{skip_pattern})[^"\d-]*)*+)(?:({_NUMBER})(?={_WHITESPACE}[,\]}}])|"({_STRING_BODY})")'
    return regexp_replace(text, value_pattern, '$1"$2~$3"')


def _limit_nesting_depth(text: Column) -> Column:
    """If `text` is nested too deeply to parse, replace well-formed inner arrays and objects with null, level by level."""

    def track_depth(acc: Column, bracket: Column) -> Column:
        current_depth = acc[0] + when(bracket.isin("[", "{"), 1).otherwise(-1)
        return array(current_depth, greatest(acc[1], current_depth))

    def drop_level(acc: Column, _: Column) -> Column:
        innermost_pattern = rf'\G((?:[^"\[{{]++|{_STRING}|(?!{_FLAT_CONTAINER})[\[{{])*+){_FLAT_CONTAINER}'
        return regexp_replace(acc, innermost_pattern, "$1 null ")

    brackets = split(regexp_replace(text, rf'"{_STRING_BODY}"?|[^"\[\]{{}}]++', ""), "")
    max_depth = aggregate(brackets, lit([0, 0]), track_depth)[1]
    is_too_deep = (octet_length(text) > 2 * _PARSER_LIMIT) & (max_depth > _PARSER_LIMIT)
    return when(
        is_too_deep, aggregate(sequence(lit(2), max_depth), text, drop_level)
    ).otherwise(text)


def _has_non_ascii_escape(text: Column) -> Column:
    """Detect non-ASCII characters in a Unicode escape. Spark's parser misreads some as hex digits and decodes garbage."""
    without_escaped_backslashes = replace(text, lit("\\\\"), lit(" "))
    is_candidate = text.contains("\\u") & (length(text) != octet_length(text))
    return is_candidate & without_escaped_backslashes.rlike(
        r"\\u\p{XDigit}{0,3}\P{ASCII}"
    )


def extract_single_object(envelope: Column) -> Column:
    """Return the fields of a parsed envelope, or null if the input was not exactly one JSON object."""
    objects = envelope["objects"]
    return when(
        (get(objects, 1)["closed"] == "~") & envelope["error"].isNull(), get(objects, 0)
    )


def json_string(value: Column) -> Column:
    """Return the field's value if it is a JSON string, otherwise null."""
    first_char = value.substr(1, 1)
    is_non_string = first_char.isin(*"-0123456789[{") | value.isin("true", "false")
    return when(first_char == "~", substr(value, lit(2))).when(~is_non_string, value)


def json_boolean(value: Column) -> Column:
    """Return the field's value if it is a JSON boolean, otherwise null."""
    return when(value.isin("true", "false"), value == "true")


def json_integer(value: Column) -> Column:
    """Return the field's value if it is a quoted or unquoted 64-bit integer, otherwise null."""
    return to_integer(
        when(value.startswith("~"), substr(value, lit(2))).otherwise(value)
    )


def json_text(value: Column) -> Column:
    """Return the field's value if it is a string, otherwise its compact JSON with the original number formatting."""
    nested_tag_pattern = rf'("{_STRING_BODY}":)|"({_NUMBER})~"|(")~?({_STRING_BODY}")'
    return (
        when(~value.contains("~"), value)
        .when(
            value.startswith("[") | value.startswith("{"),
            regexp_replace(value, nested_tag_pattern, "$1$2$3$4"),
        )
        .otherwise(regexp_replace(value, rf"\A~|\A({_NUMBER})~\z", "$1"))
    )


READERS = {
    "string": json_string,
    "boolean": json_boolean,
    "bigint": json_integer,
    "text": json_text,
}
