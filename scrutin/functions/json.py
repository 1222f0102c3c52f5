"""JSON payload decoding and JSON-type tests.

Payloads arrive as bytes. ``from_json`` with an explicit schema decodes the
declared fields in one pass; fields whose JSON *type* matters are decoded as
VARIANT so that a rule can tell ``0`` from ``"0"``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A JSON number equal to zero, as printed by ``to_json`` of a VARIANT.
_ZERO_NUMBER = r"^-?0+(\.0*)?([eE][-+]?[0-9]+)?$"
_NUMBER_TYPES = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL.*)$"


def payload_text(value: Column) -> Column:
    """UTF-8 text of a binary payload; NULL when the bytes are not UTF-8."""
    text = value.cast("string")
    return F.when(F.call_function("is_valid_utf8", text), text)


def is_object(text: Column) -> Column:
    """Whether ``text`` is one JSON object; false for arrays, scalars, ``null``,
    and empty, malformed or missing text.

    Parsed as the only element of an array, the text may hold nothing after the
    object. A repeated field name is allowed (see ``ensure_utc``)."""
    alone = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    second = F.try_variant_get(alone, "$[1]", "variant")
    return alone.isNotNull() & second.isNull() & text.rlike(r"\A[ \t\r\n]*\{")


def object_fields(text: Column, known: Column | None = None) -> Column:
    """Top-level field names when ``text`` is one JSON object, else NULL. ``known``
    saves the test where its outcome is at hand."""
    return F.when(is_object(text) if known is None else known, F.json_object_keys(text))


def has_field(fields: Column, name: str) -> Column:
    """True when the object carries ``name`` (even with a null value)."""
    return F.coalesce(F.array_contains(fields, F.lit(name)), F.lit(False))


def json_type(v: Column) -> Column:
    """Type name of a VARIANT value: STRING, BIGINT, BOOLEAN, VOID, ARRAY<..>."""
    return F.call_function("schema_of_variant", v)


def is_json_string(v: Column) -> Column:
    return F.coalesce(json_type(v) == F.lit("STRING"), F.lit(False))


def variant_text(v: Column) -> Column:
    """String view of a VARIANT field: a JSON string gives its text, any other
    value its JSON text, JSON null or an absent field gives NULL."""
    return F.call_function("variant_get", v, F.lit("$"), F.lit("string"))


_TOKEN = r'"(?:[^"\\]|\\.)*+"|[\[\]{}:,]|[^\s"\[\]{}:,]+'


def has_numbers(text: Column) -> Column:
    """Whether any field in the JSON ``text`` holds a number. Cheap, and rarely
    true of votes, whose codes are strings."""
    return F.coalesce(text.rlike(r'"[ \t\r\n]*:[ \t\r\n]*-?[0-9]'), F.lit(False))


def top_level_number(text: Column, name: str) -> Column:
    """The number that the JSON object ``text`` holds in its own field ``name``, as
    it is spelled there; NULL if the field holds anything else. Fields of nested
    objects are passed over, and of a repeated field the last counts."""
    start = F.struct(F.lit(0).alias("depth"), F.lit("").alias("before"), F.lit(False).alias("next"), F.lit(None).cast("string").alias("value"))

    def read(state: Column, token: Column) -> Column:
        own = state["depth"] == 1
        inner = F.when(token.isin("{", "["), 1).when(token.isin("}", "]"), -1).otherwise(0)
        return F.struct(
            (state["depth"] + inner).alias("depth"),
            token.alias("before"),
            (own & (token == ":") & (state["before"] == F.lit(f'"{name}"'))).alias("next"),
            F.when(own & state["next"], token).otherwise(state["value"]).alias("value"),
        )

    value = F.aggregate(F.regexp_extract_all(text, F.lit(_TOKEN), 0), start, read, lambda state: state["value"])
    return F.when(value.rlike("^-?[0-9]"), value)


def number_as_received(text: Column, name: str, parsed: Column, numbers: Column) -> Column:
    """``parsed``, or where that is a number which parsing may have respelled
    (``1e5`` as ``100000.0``), the number in field ``name`` of the JSON ``text``.
    Whole numbers keep their digits, and only text with ``numbers`` is searched."""
    respelled = parsed.rlike(r'\A(-?[0-9]+\.[0-9]+(E-?[0-9]+)?|"-?Infinity")\z')
    return F.when(numbers & respelled, F.coalesce(top_level_number(text, name), parsed)).otherwise(parsed)


def is_falsy(v: Column) -> Column:
    """Truthiness test of a decoded JSON value.

    Absent, ``null``, ``""``, ``false``, ``[]``, ``{}`` and any zero number are
    falsy; ``" "`` and ``"0"`` are not. No trimming.
    """
    printed = F.to_json(v)
    is_zero_number = json_type(v).rlike(_NUMBER_TYPES) & printed.rlike(_ZERO_NUMBER)
    return (
        v.isNull()
        | F.call_function("is_variant_null", v)
        | printed.isin('""', "false", "[]", "{}", "null")
        | F.coalesce(is_zero_number, F.lit(False))
    )


def first_present(m: Column, aliases: list[str], default: Column | None = None) -> Column:
    """First alias of map ``m`` whose value is neither NULL nor ``""``."""
    picks = [F.nullif(F.try_element_at(m, F.lit(a)), F.lit("")) for a in aliases]
    if default is not None:
        picks.append(default)
    return F.coalesce(*picks)


def compact_json(*fields: tuple[str, Column]) -> Column:
    """Compact UTF-8 JSON object holding ``fields`` in order; nulls kept."""
    return F.to_json(
        F.struct(*[c.alias(name) for name, c in fields]), {"ignoreNullFields": "false"}
    )


def with_field(text: Column, name: str, value: Column) -> Column:
    """JSON object text with field ``name`` set to ``value`` (a string),
    every other field kept with its JSON type; NULL unless ``text`` is an
    object."""
    fields = F.from_json(text, "map<string,variant>")
    kept = F.map_filter(fields, lambda k, _: k != F.lit(name))
    as_variant = F.call_function("variant_get", F.parse_json(F.to_json(F.array(value))), F.lit("$[0]"))
    added = F.create_map(F.lit(name), as_variant)
    return F.to_json(F.map_concat(kept, added))
