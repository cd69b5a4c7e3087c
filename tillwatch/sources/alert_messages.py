"""Alert message serialization: one JSON object per message, keyed by user."""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    explode_outer,
    from_json,
    get,
    is_valid_utf8,
    lit,
    regexp_replace,
    schema_of_variant,
    struct,
    timestamp_seconds,
    to_json,
    unix_seconds,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, DataType, VariantType

from tillwatch.schemas import (
    ALERT,
    DOUBLE,
    LOG_POSITION,
    LONG,
    STRING,
    TIMESTAMP,
    record,
)

_TIME_FORMAT = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSXXX", "timeZone": "UTC"}
# Matches the ISO 8601 extended and basic formats. Captures year through second, then the offset.
_ISO_TIMESTAMP_PATTERN = r"\A(\d{4})-?(\d\d)-?(\d\d)T(\d\d):?(\d\d)(?::?(\d\d)(?:[.,]\d+)?)?(Z|[+-]\d\d(?::?\d\d)?)\z"
_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Spark's JSON parser coerces any value to a string and numbers to timestamps, so these fields are
# parsed as types that allow the original value to be validated.
_PARSE_TYPE_OVERRIDES = {STRING: VariantType(), TIMESTAMP: STRING}
_PARSE_SCHEMA = record(
    **{f.name: _PARSE_TYPE_OVERRIDES.get(f.dataType, f.dataType) for f in ALERT},
    seal=LONG,
)


def encode_alerts(alerts: DataFrame, *headers: str) -> DataFrame:
    """Encode alerts as binary ``msg_key`` (user ID) and ``msg_value`` (JSON), plus ``headers``."""
    return alerts.select(
        col("user_id").cast("binary").alias("msg_key"),
        to_json(struct(*ALERT.names), _TIME_FORMAT).cast("binary").alias("msg_value"),
        *headers,
    )


def decode_alerts(messages: DataFrame) -> DataFrame:
    """Add the decoded ``alert`` struct, and a rejection ``cause`` if it is incomplete or invalid."""
    parsed = col("_sent")
    alert = struct(
        *(_validate_field(parsed[f.name], f.dataType).alias(f.name) for f in ALERT)
    )
    is_complete = reduce(and_, (col("alert")[name].isNotNull() for name in ALERT.names))
    cause = (
        when(col("msg_value").isNull(), "no_value")
        .when(parsed.isNull(), "not_an_object")
        .when(~is_complete, "bad_field")
    )
    return (
        _with_parsed_json(messages)
        .withColumn("alert", _prevent_inlining(alert))
        .withColumn("cause", cause)
        .drop("_sent")
    )


def extract_valid_alerts(decoded_df: DataFrame) -> DataFrame:
    """Return the valid alerts as flattened rows with their log position."""
    return decoded_df.filter(col("cause").isNull()).select(
        *LOG_POSITION.names, "alert.*"
    )


def _with_parsed_json(messages: DataFrame) -> DataFrame:
    """Add the parsed payload as ``_sent``, which is null unless it is a single UTF-8 JSON object.

    The parser ignores trailing content after the first value. To detect it, the payload is wrapped
    in an array and followed by a sentinel holding its hash. The sentinel is the second element only
    if there is no trailing content.
    """
    text = col("msg_value").cast("string")
    checksum = xxhash64("msg_value")
    wrapped = concat(
        lit("["), text, lit(',{"seal":'), checksum.cast("string"), lit("}]")
    )
    pair = from_json(
        when(is_valid_utf8(text), wrapped), ArrayType(_PARSE_SCHEMA), _STRICT_JSON
    )
    parsed = when(get("_pair", 1)["seal"] == checksum, get("_pair", 0))
    return (
        messages.withColumn("_pair", _prevent_inlining(pair))
        .withColumn("_sent", _prevent_inlining(parsed))
        .drop("_pair")
    )


def _prevent_inlining(expr: Column) -> Column:
    """Prevent Spark from inlining an expensive expression into every filter on its result."""
    return explode_outer(array(expr))


def _validate_field(value: Column, data_type: DataType) -> Column:
    """Return a parsed field as its declared type, or null if it is missing or invalid."""
    if data_type == LONG:
        return when(value >= 0, value)
    if data_type == DOUBLE:
        return when(F.abs(value) < float("inf"), value)
    if data_type == STRING:
        return when(schema_of_variant(value) == "STRING", value.cast("string"))
    return _parse_iso_timestamp(value)


def _parse_iso_timestamp(text: Column) -> Column:
    """Parse an ISO 8601 timestamp with a UTC offset, truncating to whole seconds.

    Formats that Spark cannot cast directly are normalized first.
    """
    extended = regexp_replace(text, _ISO_TIMESTAMP_PATTERN, "$1-$2-$3T$4:$5:$6$7")
    with_seconds = regexp_replace(extended, r":(?!\d)", ":00")
    timestamp = coalesce(text.try_cast("timestamp"), with_seconds.try_cast("timestamp"))
    return when(
        text.rlike(_ISO_TIMESTAMP_PATTERN), timestamp_seconds(unix_seconds(timestamp))
    )
