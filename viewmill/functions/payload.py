"""Parsing and serialization of the JSON payload of a view message."""

from collections.abc import Callable, Collection

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from viewmill import schemas
from viewmill.functions.clock import format_iso_timestamp

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

_TIMESTAMP_KEY_PATTERN = r'_timestamp"\s*+:\s*+'
_DATE_PATTERN = r'"\d\d\d\d-\d\d-\d\d'
_NONSTANDARD_TIMESTAMP_PATTERN = (
    rf"{_TIMESTAMP_KEY_PATTERN}(?!{_DATE_PATTERN}T\d\d:\d\d:)"
)

# Spark fills in the current date for strings without one, and overflows on numbers with 13 or more digits.
_INVALID_TIMESTAMP_PATTERN = rf'({_TIMESTAMP_KEY_PATTERN})(?!{_DATE_PATTERN})(?:"[^"\\\x00-\x1f]*+"|-?[1-9][0-9]{{12,}}+(?![.eE]))'

# Spark only parses a UTC offset if it follows the seconds field.
_MISSING_SECONDS_PATTERN = (
    rf"({_TIMESTAMP_KEY_PATTERN}{_DATE_PATTERN}T\d\d:\d\d)(?=[-+Z])"
)

# Matches a possibly truncated JSON string. Group 1 captures everything after the opening quote.
_JSON_STRING_PATTERN = r'"((?:[^"\\]++|\\.)*+"?)'

# Nearly all messages use the canonical format: the schema's fields in order, with simple values.
_EXPECTED_JSON_TYPES = dict(
    zip(schemas.VIEW.names, ("string", "string", "string", "number", "number"))
)
_SIMPLE_VALUE_PATTERNS = {"string": r'"[\w:.+-]*+"', "number": "[1-9][0-9]{0,9}+"}
_CANONICAL_FIELDS_PATTERN = ", ?".join(
    f'"{name}": ?{_SIMPLE_VALUE_PATTERNS[json_type]}'
    for name, json_type in _EXPECTED_JSON_TYPES.items()
)
_CANONICAL_PAYLOAD_PATTERN = rf"\A\{{{_CANONICAL_FIELDS_PATTERN}\}}\z"


def decode_payload(value: Column) -> Column:
    """Decode message bytes to a string, or return null if they are not valid UTF-8."""
    return F.try_validate_utf8(value.cast("string"))


def _sanitize_timestamps(payload: Column) -> Column:
    """Repair or null out timestamps that Spark would misparse. Cheaper than strictly parsing every timestamp."""
    sanitized = F.regexp_replace(
        F.regexp_replace(payload, _INVALID_TIMESTAMP_PATTERN, "$1null"),
        _MISSING_SECONDS_PATTERN,
        "$1:00",
    )
    return F.when(payload.rlike(_NONSTANDARD_TIMESTAMP_PATTERN), sanitized).otherwise(
        payload
    )


def parse_view(
    payload: Column, time_zone: str = "UTC", exclude_fields: Collection[str] = ()
) -> Column:
    """Parse a payload into a view struct, omitting ``exclude_fields``. Naive timestamps are read in ``time_zone``.

    An invalid value nulls only its own field. If the payload is not a JSON object, all fields are null.
    """
    schema = StructType(
        [field for field in schemas.VIEW if field.name not in exclude_fields]
    )
    return F.from_json(
        _sanitize_timestamps(payload),
        schema,
        {**_STRICT_JSON_OPTIONS, "timeZone": time_zone},
    )


def serialize_view() -> Column:
    """Serialize the current row's view to JSON, with all five fields in order and explicit nulls."""
    view = F.struct(
        "view_id",
        format_iso_timestamp("start_timestamp").alias("start_timestamp"),
        format_iso_timestamp("end_timestamp").alias("end_timestamp"),
        "banner_id",
        "campaign_id",
    )
    return F.to_json(view, {"ignoreNullFields": "false"})


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once no matter how often ``func`` references it."""
    return F.transform(F.array(value), func)[0]


def _parse_single_object(
    text: Column, options: dict[str, str] = _STRICT_JSON_OPTIONS
) -> Column:
    """Parse the top-level fields into a string map, or return null unless the text is exactly one JSON object.

    ``from_json`` ignores anything after the first value. To detect trailing content, the text is wrapped in an array
    and followed by a sentinel, which is the second element only if nothing follows the object. The sentinel is the
    text's own MD5 digest, so the text cannot contain it.
    """
    sentinel = F.md5(text)
    wrapped = F.concat(F.lit("["), text, F.lit(',{"seal":"'), sentinel, F.lit('"}]'))
    parsed = F.from_json(wrapped, "array<map<string,string>>", options)
    return _evaluate_once(
        parsed,
        lambda elements: F.when(
            F.get(elements, 1)["seal"] == sentinel, F.get(elements, 0)
        ),
    )


def parse_json_objects(text: Column) -> Column:
    """Parse a JSON array or a single value into an array of string maps, with null for each non-object element.

    Single-quoted strings are allowed. Array elements that are double-encoded objects are also parsed as objects.
    """
    options = _STRICT_JSON_OPTIONS | {"allowSingleQuotes": "true"}
    elements = F.when(
        text.rlike(r"\A\s*\["), F.from_json(text, "array<string>", options)
    ).otherwise(F.array(text))
    return F.transform(elements, lambda element: _parse_single_object(element, options))


def is_json_object(text: Column) -> Column:
    """Check that the entire text is a single well-formed JSON object."""
    return _parse_single_object(text).isNotNull()


def _json_type(tagged_value: Column) -> Column:
    first_char = F.substring(tagged_value, 1, 1)
    return (
        F.when(first_char.isNull(), "null")
        .when(first_char == "s", "string")
        .when(first_char == "{", "object")
        .when(first_char == "[", "array")
        .when(first_char.isin("t", "f"), "boolean")
        .otherwise("number")
    )


def _typed_field(name: Column, json_type: Column) -> Column:
    return F.struct(name.alias("field_name"), json_type.alias("json_type"))


def field_types(payload: Column) -> Column:
    """Return the field_name and json_type of each distinct top-level key, or null if the payload is not a JSON object.

    The number 5 and the string "5" are indistinguishable once parsed as strings, so every string is first tagged
    with an ``s`` prefix. As a fast path, canonical payloads are matched by a regex and skip parsing.
    """

    def infer_types(tagged_fields: Column) -> Column:
        keys = F.array_distinct(F.map_keys(tagged_fields))
        return F.transform(
            keys,
            lambda key: _typed_field(
                F.substr(key, F.lit(2)), _evaluate_once(tagged_fields[key], _json_type)
            ),
        )

    canonical_types = F.array(
        *(
            _typed_field(F.lit(name), F.lit(json_type))
            for name, json_type in _EXPECTED_JSON_TYPES.items()
        )
    )
    inferred_types = _evaluate_once(
        _parse_single_object(F.regexp_replace(payload, _JSON_STRING_PATTERN, '"s$1')),
        infer_types,
    )
    return F.when(payload.rlike(_CANONICAL_PAYLOAD_PATTERN), canonical_types).otherwise(
        inferred_types
    )
