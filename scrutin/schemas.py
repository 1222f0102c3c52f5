"""Declared schemas. Nothing is ever inferred: codes such as ``01004`` or
``2A004`` must stay text, and JSON payloads are decoded field by field."""

from pyspark.sql import types as T

# Message envelope shared by every topic, shaped like Spark's Kafka source.
RECORD_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
    ]
)

MESSAGE_KEY = ["topic", "partition", "offset"]

# The sixteen declared fields of a vote event, in wire order.
VOTE_FIELDS = [
    "vote_id",
    "election_id",
    "event_time",
    "city_code",
    "city_name",
    "department_code",
    "region_code",
    "polling_station_id",
    "candidate_id",
    "candidate_name",
    "candidate_party",
    "candidate_block",
    "channel",
    "signature_ok",
    "voter_hash",
    "ingestion_ts",
]

VOTE_SCHEMA = T.StructType(
    [
        T.StructField(f, T.BooleanType() if f == "signature_ok" else T.StringType())
        for f in VOTE_FIELDS
    ]
)

# Fields whose JSON type matters to the quality rules or the record key are
# decoded as VARIANT so that ``0`` and ``"0"`` (or ``false`` and ``"false"``)
# stay distinguishable; the others decode straight to their declared type.
VARIANT_FIELDS = ("vote_id", "candidate_id", "city_code")

WIRE_SCHEMA = T.StructType(
    [
        T.StructField(f.name, T.VariantType() if f.name in VARIANT_FIELDS else f.dataType)
        for f in VOTE_SCHEMA.fields
    ]
)

# Columns of the reject projection, before ``error_reason``.
REJECT_FIELDS = [
    "vote_id",
    "election_id",
    "event_time",
    "city_code",
    "polling_station_id",
    "candidate_id",
    "channel",
    "signature_ok",
    "voter_hash",
    "ingestion_ts",
]

CANDIDATE_SCHEMA = T.StructType(
    [
        T.StructField("candidate_id", T.StringType()),
        T.StructField("candidate_name", T.StringType()),
        T.StructField("party", T.StringType()),
        T.StructField("political_block", T.StringType()),
    ]
)

COMMUNE_SCHEMA = T.StructType(
    [
        T.StructField("nom", T.StringType()),
        T.StructField("code", T.StringType()),
        T.StructField("codeDepartement", T.StringType()),
        T.StructField("codeRegion", T.StringType()),
        T.StructField("population", T.LongType()),
    ]
)

# Column order of the commune dimension once loaded.
COMMUNE_COLUMNS = ["code", "nom", "codeDepartement", "codeRegion", "population"]

COMMUNE_SOURCE_SCHEMA = T.StructType(
    COMMUNE_SCHEMA.fields
    + [
        T.StructField(
            "centre",
            T.StructType(
                [
                    T.StructField("type", T.StringType()),
                    T.StructField("coordinates", T.ArrayType(T.DoubleType())),
                ]
            ),
        )
    ]
)

DEPARTMENT_SOURCE_SCHEMA = T.StructType(
    [
        T.StructField("type", T.StringType()),
        T.StructField(
            "properties",
            T.StructType(
                [T.StructField("code", T.StringType()), T.StructField("nom", T.StringType())]
            ),
        ),
        T.StructField("geometry", T.StringType()),
    ]
)

CITY_MINUTE_SCHEMA = T.StructType(
    [
        T.StructField("city_code", T.StringType()),
        T.StructField("minute_bucket", T.StringType()),
        T.StructField("candidate_id", T.StringType()),
        T.StructField("votes_count", T.LongType()),
    ]
)

CANDIDATE_CITY_SCHEMA = T.StructType(
    [
        T.StructField("candidate_id", T.StringType()),
        T.StructField("city_code", T.StringType()),
        T.StructField("minute_bucket", T.StringType()),
        T.StructField("votes_count", T.LongType()),
    ]
)

DEPARTMENT_BLOCK_SCHEMA = T.StructType(
    [
        T.StructField("department_code", T.StringType()),
        T.StructField("block", T.StringType()),
        T.StructField("votes_count", T.LongType()),
    ]
)

CITY_MINUTE_KEY = ["city_code", "minute_bucket", "candidate_id"]
CANDIDATE_CITY_KEY = ["candidate_id", "city_code", "minute_bucket"]
DEPARTMENT_BLOCK_KEY = ["department_code", "block"]
