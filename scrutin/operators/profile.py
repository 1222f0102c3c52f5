"""Which fields messages carry, and of which type."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scrutin.functions import json as J
from scrutin.operators.quality import distinct_messages
from scrutin.schemas import MESSAGE_KEY, VOTE_FIELDS

ABSENT = "absent"
EMPTY = "e"  # a string without characters
LETTERS = {"string": "s", "boolean": "b", "null": "v", "object": "o", "array": "a", "number": "n", ABSENT: "-"}


def json_kind(value: Column) -> Column:
    """The JSON type of a VARIANT value, by its name in JSON."""
    kind = J.json_type(value)
    named = F.when(kind == "STRING", "string").when(kind == "BOOLEAN", "boolean").when(kind == "VOID", "null")
    return named.when(kind.startswith("OBJECT"), "object").when(kind.startswith("ARRAY"), "array").otherwise("number")


def _letter(value: Column) -> Column:
    """The JSON type of a VARIANT value as one of ``LETTERS``, or ``EMPTY``."""
    letters = F.create_map(*(F.lit(x) for pair in LETTERS.items() for x in pair))
    return F.when(F.to_json(value) == '""', F.lit(EMPTY)).otherwise(F.element_at(letters, json_kind(value)))


def message_shapes(records: DataFrame) -> DataFrame:
    """``(topic, partition, offset, timestamp, declared, others)`` of each record whose
    payload is a JSON object: a letter for the type of each declared field, in their
    order, and name and letter of each other field."""
    payload = J.payload_text(F.col("value"))
    objects = records.withColumn("payload", payload).where(J.is_object(F.col("payload")))
    fields = objects.withColumn("fields", F.try_variant_get(F.try_parse_json("payload"), "$", "map<string,variant>"))
    names = F.array(*map(F.lit, VOTE_FIELDS))
    declared = F.transform(
        names,
        lambda name: F.when(F.map_contains_key("fields", name), _letter(F.element_at("fields", name))).otherwise(F.lit(LETTERS[ABSENT])),
    )
    others = F.filter(F.map_entries("fields"), lambda e: ~e["key"].isin(*VOTE_FIELDS))
    others = F.transform(others, lambda e: F.struct(e["key"].alias("field"), _letter(e["value"]).alias("letter")))
    return fields.select(*MESSAGE_KEY, "timestamp", F.array_join(declared, "").alias("declared"), others.alias("others"))


def field_profile(records: DataFrame) -> DataFrame:
    """``(field, json_type, declared, messages, empty, first_seen, last_seen)`` over
    the messages whose payload is a JSON object, each once.

    Only the object's own fields count, the last where a name repeats. Messages
    that lack a declared field stand under type "absent". Messages are reduced to
    their shapes before copies are looked for, so that a task holds some hundred
    bytes of each, and shapes are counted before they are taken apart."""
    seen = F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen")
    once = distinct_messages(message_shapes(records)).select("declared", "others", F.col("timestamp").alias("first_seen"), F.col("timestamp").alias("last_seen"))
    shapes = once.groupBy("declared", "others").agg(F.count(F.lit(1)).alias("n"), *seen)
    named = F.transform(
        F.array(*map(F.lit, VOTE_FIELDS)),
        lambda name, i: F.struct(name.alias("field"), F.col("declared").substr(i + 1, F.lit(1)).alias("letter")),
    )
    kinds = F.create_map(*(F.lit(x) for kind, letter in [*LETTERS.items(), ("string", EMPTY)] for x in (letter, kind)))
    return (
        shapes.select("n", "first_seen", "last_seen", F.explode(F.concat(named, "others")).alias("f"))
        .groupBy("f.field", F.element_at(kinds, F.col("f.letter")).alias("json_type"))
        .agg(F.sum("n").alias("messages"), F.sum(F.when(F.col("f.letter") == EMPTY, F.col("n")).otherwise(0)).alias("empty"), *seen)
        .select("field", "json_type", F.col("field").isin(*VOTE_FIELDS).alias("declared"), "messages", "empty", "first_seen", "last_seen")
    )
