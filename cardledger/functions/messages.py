"""Encode and decode the wire format: one UTF-8 JSON object per transaction.

A typed ``from_json`` is too lenient: it ignores trailing text, parses a quoted ``"NaN"`` as a
number and mishandles duplicate keys. Fields are therefore parsed as strings and cast afterwards.
To preserve JSON types, every string in the payload first gets a one-letter prefix. Every number
is then quoted so that it is not altered by a round trip through a double. A *token* is a prefixed
string, the JSON text of any other value, or null::

    {"id": 7, "zip": "02134", "amount": "7"}   ->   id: 7   zip: s02134   amount: s7
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from cardledger.functions.clock import format_timestamp
from cardledger.schema import FIELDS

_STRING_PREFIX = "s"
_REST_OF_STRING = r'((?:[^"\\]++|\\.)*+"?)'
_NUMBER = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+|NaN|-?Infinity"
# Each match resumes where the last ended, so none starts inside a string. Keys are not matched
# as numbers.
_UP_TO_NEXT_NUMBER = (
    rf'\G((?:"(?:[^"\\]++|\\.)*+"|[^"\dNI-]++)*+)((?>{_NUMBER}))(?!\s*+:)'
)
_WIRE_DATE = rf"^{_STRING_PREFIX}(?!0000)\d{{4}}-\d\d-\d\d \d\d:\d\d:\d\d\z"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "error",
}

# Value patterns for plain messages. Each pattern captures nothing for null.
_PLAIN_STRING = r'(?:null|"([^"\\\x00-\x1f]++)")'
_PLAIN_VALUES = {
    "id": r"([1-9]\d*+)",
    "amount": r"(?:null|(-?(?:0|[1-9]\d*+)(?:\.\d++)?))",
    "use_chip": r"(?:null|(true|false))",
}


def encode_record(record: Column) -> Column:
    """Serialise a record struct to JSON bytes, including null fields."""
    wire_record = record.withField("date", format_timestamp(record["date"]))
    json_text = F.to_json(wire_record, {"ignoreNullFields": "false"})
    # Spark quotes non-finite numbers. Unquote them so consumers do not parse them as strings.
    return F.regexp_replace(
        json_text, '"amount":"(NaN|-?Infinity)"', '"amount":$1'
    ).cast("binary")


def payload_to_text(payload: Column) -> Column:
    """Decode a payload as UTF-8, returning null if it is invalid."""
    return F.try_validate_utf8(payload.cast("string"))


def split_plain(text: Column) -> Column:
    """Tokenise a *plain* message: one with all ten fields in schema order and no escapes.

    This fast path covers most messages with a single regex, in a quarter of the time of
    ``parse_fields``. For any other message, ``is_plain`` is false on the result.
    """
    field_patterns = (
        f'"{name}": ?{_PLAIN_VALUES.get(name, _PLAIN_STRING)}' for name in FIELDS
    )
    message_pattern = r"(?s)^(?:\{" + ", ?".join(field_patterns) + r"\}\z|.*)"
    replacement = '"'.join(
        f"{_get_field_prefix(name)}${group}" for group, name in enumerate(FIELDS, 1)
    )
    return F.split(F.regexp_replace(text, message_pattern, replacement), '"')


def is_plain(tokens: Column) -> Column:
    """Check whether ``split_plain`` matched the message. Never returns null."""
    return (F.get(tokens, 0) != "").eqNullSafe(True)


def _get_field_prefix(name: str) -> str:
    return "" if name in _PLAIN_VALUES else _STRING_PREFIX


def parse_fields(text: Column) -> Column:
    """Parse the ten record fields of any message. Pass the result to ``extract_single_object``."""
    fields_ddl = ", ".join(f"{_STRING_PREFIX}{name} string" for name in FIELDS)
    return _parse_json(text, f"struct<{fields_ddl}, closed string>")


def parse_all_fields(text: Column) -> Column:
    """Parse all top-level fields. Use ``extract_single_object`` to get the token-to-token map."""
    return _parse_json(text, "map<string, string>")


def _parse_json(text: Column, object_type: str) -> Column:
    # The sentinel object is the second item only if the payload is exactly one JSON value. Its key
    # has no prefix, so no payload can spoof it.
    prefixed = F.regexp_replace(text, f'"{_REST_OF_STRING}', f'"{_STRING_PREFIX}$1')
    quoted = F.regexp_replace(prefixed, _UP_TO_NEXT_NUMBER, '$1"$2"')
    wrapped = F.concat(F.lit('{"items":['), quoted, F.lit(',{"closed":1}]}'))
    return F.from_json(
        wrapped, f"items array<{object_type}>, error string", _STRICT_JSON_OPTIONS
    )


def extract_single_object(parsed: Column) -> Column:
    """Return the parsed object, or null unless the payload is exactly one complete JSON object."""
    has_sentinel = F.get(parsed["items"], 1)["closed"].isNotNull()
    return F.when(has_sentinel & parsed["error"].isNull(), F.get(parsed["items"], 0))


def get_plain_token(tokens: Column, name: str) -> Column:
    """Return a field's token from ``split_plain``; null for a null field or a non-plain message."""
    token = F.get(tokens, FIELDS.index(name))
    return F.when(token != _get_field_prefix(name), token)


def get_plain_entries(tokens: Column) -> Column:
    """Return a plain message's fields as map entries in the ``parse_all_fields`` format."""
    entries = (
        F.struct(
            F.lit(_STRING_PREFIX + name).alias("key"),
            get_plain_token(tokens, name).alias("value"),
        )
        for name in FIELDS
    )
    return F.array(*entries)


def get_parsed_token(fields: Column, name: str) -> Column:
    """Return a field's token from the ``parse_fields`` object; null for a missing or null field."""
    return fields[_STRING_PREFIX + name]


def token_type(token: Column) -> Column:
    """Return a token's JSON type: string, number, boolean, null, object or array."""
    return (
        F.when(token.isNull(), "null")
        .when(token.startswith(_STRING_PREFIX), "string")
        .when(token.startswith("{"), "object")
        .when(token.startswith("["), "array")
        .when(token.isin("true", "false"), "boolean")
        .otherwise("number")
    )


def token_to_text(token: Column) -> Column:
    """Return a string's content or any other value's JSON text, preserving number formatting."""
    original_json = F.regexp_replace(
        token, f'("){_STRING_PREFIX}{_REST_OF_STRING}|"([^"]*+)"', "$1$2$3"
    )
    return F.when(
        token.startswith(_STRING_PREFIX), _strip_string_prefix(token)
    ).otherwise(original_json)


def _strip_string_prefix(token: Column) -> Column:
    return F.substr(token, F.lit(len(_STRING_PREFIX) + 1))


def token_to_int(token: Column) -> Column:
    """Parse a 64-bit JSON integer, or return null."""
    return token.try_cast("bigint")


def token_to_number(token: Column) -> Column:
    """Parse a JSON number, including unquoted ``NaN`` and ``Infinity``, or return null."""
    return token.try_cast("double")


def token_to_flag(token: Column) -> Column:
    """Parse a JSON boolean, or return null."""
    return F.when(token == "true", True).when(token == "false", False)


def token_to_timestamp(token: Column) -> Column:
    """Parse a valid ``yyyy-MM-dd HH:mm:ss`` string as ``timestamp_ntz``, or return null."""
    return F.when(
        token.rlike(_WIRE_DATE), _strip_string_prefix(token).try_cast("timestamp_ntz")
    )
