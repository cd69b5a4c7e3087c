"""Payment wire format: magic byte 0, a four-byte big-endian schema ID, then one Avro record."""

import logging
from collections.abc import Callable, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    concat,
    conv,
    length,
    lit,
    struct,
    substr,
    substring,
    when,
)
from pyspark.sql.pandas.types import to_arrow_type

from tillwatch.functions.clock import truncate_to_second
from tillwatch.schemas import BINARY, LOG_POSITION, PAYMENT, PAYMENT_DEFAULTS
from tillwatch.sources import avro

logger = logging.getLogger(__name__)

MAGIC_BYTE = b"\x00"
FRAME_HEADER_BYTES = 5

# The registry is serialized with every task, so its size is capped.
MAX_SCHEMA_VERSIONS = 10_000

# Values further from the epoch overflow Spark's timestamp type and would fail the whole batch.
MAX_TIMESTAMP_MS = (2**63 - 1) // 1000

# Maps each schema ID to its field names and Avro types, in wire order.
Registry = Mapping[int, Mapping[str, str]]

# Returns the currently registered schema versions. Consumers call it for every batch.
RegistrySource = Callable[[], Registry]


def parse_payment_fields(schema_json: str) -> dict[str, str]:
    """Parse and validate a schema's field types. Payment fields without a default are required."""
    fields = avro.parse_field_types(schema_json)
    for field in PAYMENT:
        expected = field.dataType.typeName()
        if (
            fields.get(field.name, expected if field.name in PAYMENT_DEFAULTS else None)
            != expected
        ):
            raise ValueError(
                f"a payment schema needs the {expected} field {field.name!r}"
            )
    return fields


def load_registry(schemas: DataFrame) -> Registry:
    """Load the schema registry from a table of ``schema_id`` and ``schema_json``.

    An unusable version is skipped with a warning, so only its messages are quarantined.
    """
    versions = schemas.select("schema_id", "schema_json").take(MAX_SCHEMA_VERSIONS + 1)
    if len(versions) > MAX_SCHEMA_VERSIONS:
        raise ValueError(
            f"the registry holds more than {MAX_SCHEMA_VERSIONS} schema versions"
        )
    registry = {}
    for schema_id, schema_json in versions:
        try:
            registry[schema_id] = parse_payment_fields(schema_json)
        except (ValueError, KeyError, TypeError) as exc:
            logger.warning("schema %s cannot be used: %r", schema_id, exc)
    return registry


def framed_schema_id() -> Column:
    """Return the unsigned schema ID from ``msg_value``, or null if it has no valid frame header."""
    value = col("msg_value")
    has_header = (length(value) >= FRAME_HEADER_BYTES) & (
        substring(value, 1, 1) == lit(MAGIC_BYTE)
    )
    return when(has_header, conv(F.hex(substring(value, 2, 4)), 16, 10).cast("long"))


def decode_bodies(
    schema_ids: pa.Array, bodies: pa.Array, registry: Registry
) -> pa.Array:
    """Decode each body with its writer schema into a payment struct, or null if decoding fails."""
    ids = schema_ids.fill_null(-1).to_numpy()
    chunks = []
    take_indices = np.full(len(ids), -1)
    chunk_offset = 0
    for schema_id in registry.keys() & set(np.unique(ids[ids >= 0]).tolist()):
        row_indices = np.flatnonzero(ids == schema_id)
        columns, is_valid = avro.decode(bodies.take(row_indices), registry[schema_id])
        for name, default in PAYMENT_DEFAULTS.items():
            columns.setdefault(name, pa.repeat(default, len(row_indices)))
        timestamps_ms = columns["timestamp_ms"].to_numpy()
        is_valid &= (-MAX_TIMESTAMP_MS <= timestamps_ms) & (
            timestamps_ms <= MAX_TIMESTAMP_MS
        )
        chunks.append(
            pc.make_struct(*map(columns.get, PAYMENT.names), field_names=PAYMENT.names)
        )
        take_indices[row_indices[is_valid]] = chunk_offset + np.flatnonzero(is_valid)
        chunk_offset += len(row_indices)
    if not chunks:
        return pa.nulls(len(ids), to_arrow_type(PAYMENT))
    return pa.concat_arrays(chunks).take(pa.array(take_indices, mask=take_indices < 0))


def decoded_payment(registry: Registry) -> Column:
    """Decode ``msg_value`` into a payment struct with defaults applied, or null on failure."""

    @arrow_udf(PAYMENT)
    def decode_payment(schema_ids: pa.Array, bodies: pa.Array) -> pa.Array:
        return decode_bodies(schema_ids, bodies, registry)

    # Spark would inline a deterministic UDF into every filter on its result and decode twice.
    decode_udf = decode_payment.asNondeterministic()
    return decode_udf(
        framed_schema_id(), substr("msg_value", lit(FRAME_HEADER_BYTES + 1))
    )


def decode_payments(messages: DataFrame, registry: Registry) -> DataFrame:
    """Add ``schema_id`` and either the decoded ``payment`` struct or a rejection ``cause``."""
    schema_id = col("schema_id")
    cause = (
        when(col("msg_value").isNull(), "no_value")
        .when(schema_id.isNull(), "bad_frame")
        .when(~schema_id.isin(list(registry)), "unknown_schema")
        .when(col("payment").isNull(), "bad_body")
    )
    return messages.withColumns(
        {"schema_id": framed_schema_id(), "payment": decoded_payment(registry)}
    ).withColumn("cause", cause)


def extract_valid_payments(decoded_df: DataFrame) -> DataFrame:
    """Return the valid payments as flattened rows with their log position and ``event_time``."""
    return (
        decoded_df.where(col("payment").isNotNull())
        .select(*LOG_POSITION.names, "schema_id", "payment.*")
        .withColumn("event_time", truncate_to_second("timestamp_ms"))
    )


def encode_payments(
    payments: DataFrame, schema_json: str, schema_id: int, *headers: str
) -> DataFrame:
    """Encode payments as binary ``msg_key`` (user ID) and ``msg_value`` (framed Avro record).

    The columns named in ``headers`` are passed through.
    """
    if not 0 <= schema_id < 2**32:
        raise ValueError(f"schema id {schema_id} does not fit into four bytes")
    fields = parse_payment_fields(schema_json)

    @arrow_udf(BINARY)
    def encode_payment(records: pa.Array) -> pa.Array:
        return avro.encode(records.flatten(), list(fields.values()))

    frame_header = lit(MAGIC_BYTE + schema_id.to_bytes(4, "big"))
    return payments.fillna(PAYMENT_DEFAULTS).select(
        col("user_id").cast("binary").alias("msg_key"),
        concat(frame_header, encode_payment(struct(*fields))).alias("msg_value"),
        *headers,
    )
