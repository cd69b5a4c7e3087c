"""Vectorized conversion between flat Avro records and Arrow columns, one field at a time.

Spark's Avro functions require an optional package, and they accept trailing bytes and invalid
UTF-8, both of which must be quarantined here.
"""

import json
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

FIELD_TYPES = ("string", "double", "long")
MAX_VARINT_BYTES = 10

# Matches well-formed UTF-8 byte sequences as defined in RFC 3629.
_UTF8_PATTERN = (
    r"\A(?:[\x00-\x7f]|[\xc2-\xdf][\x80-\xbf]|\xe0[\xa0-\xbf][\x80-\xbf]"
    r"|[\xe1-\xec\xee\xef][\x80-\xbf]{2}|\xed[\x80-\x9f][\x80-\xbf]"
    r"|\xf0[\x90-\xbf][\x80-\xbf]{2}|[\xf1-\xf3][\x80-\xbf]{3}|\xf4[\x80-\x8f][\x80-\xbf]{2})*\z"
)


def parse_field_types(schema_json: str) -> dict[str, str]:
    """Map each field of a record schema to its Avro type, in wire order."""
    fields = {}
    for field in json.loads(schema_json)["fields"]:
        avro_type = (
            field["type"]["type"] if isinstance(field["type"], dict) else field["type"]
        )
        if avro_type not in FIELD_TYPES:
            raise ValueError(
                f"field {field['name']!r} has the unsupported type {avro_type!r}"
            )
        fields[field["name"]] = avro_type
    return fields


def decode(
    bodies: pa.Array, fields: Mapping[str, str]
) -> tuple[dict[str, pa.Array], np.ndarray]:
    """Decode Avro bodies into columns and a validity mask.

    A body is valid if it holds exactly one record. Invalid rows contain placeholder values.
    """
    reader = _Reader(bodies)
    columns = {name: getattr(reader, avro_type)() for name, avro_type in fields.items()}
    return columns, reader.intact & (reader.at == reader.end)


def encode(columns: Sequence[pa.Array], avro_types: Sequence[str]) -> pa.Array:
    """Encode each row of ``columns`` as an Avro record. The columns must not contain nulls."""
    chunks = []
    for column, avro_type in zip(columns, avro_types, strict=True):
        if column.null_count:
            raise ValueError(f"an Avro {avro_type} cannot be null")
        if avro_type == "string":
            chunks += [
                _encode_varints(pc.binary_length(column)),
                column.cast(pa.large_binary()),
            ]
        elif avro_type == "double":
            chunks.append(
                _to_binary_array(
                    column.to_numpy().astype("<f8"), np.arange(len(column) + 1) * 8
                )
            )
        else:
            chunks.append(_encode_varints(column))
    return pc.binary_join_element_wise(*chunks, pa.scalar(b"", pa.large_binary())).cast(
        pa.binary()
    )


def _to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def _encode_varints(values: pa.Array) -> pa.Array:
    signed = values.to_numpy().astype(np.int64)
    zigzag = ((signed << 1) ^ (signed >> 63)).view(np.uint64)
    shifts = np.arange(0, int(zigzag.max(initial=1)).bit_length(), 7, dtype=np.uint64)
    shifted = zigzag[:, None] >> shifts
    byte_mask = (shifted > 0) | (shifts == 0)
    varint_bytes = np.where(shifted > 0x7F, shifted | 0x80, shifted).astype(np.uint8)
    return _to_binary_array(
        varint_bytes[byte_mask], np.append(0, byte_mask.sum(axis=1).cumsum())
    )


class _Reader:
    """Vectorized Avro reader with one cursor per body.

    When a body is truncated, its ``intact`` flag is cleared and its cursor stops advancing.
    """

    def __init__(self, bodies: pa.Array) -> None:
        bodies = bodies.cast(pa.large_binary())
        _, offset_bytes, data = bodies.buffers()
        offsets = np.frombuffer(
            offset_bytes, np.int64, len(bodies) + 1, 8 * bodies.offset
        )
        # Pad the buffer so that reading a malformed last body stays in bounds.
        self.data = np.append(
            np.frombuffer(data or b"", np.uint8), np.zeros(8, np.uint8)
        )
        self.at = offsets[:-1].copy()
        self.end = offsets[1:]
        self.intact = np.ones(len(bodies), bool)

    def _take(self, sizes: np.ndarray | int) -> np.ndarray:
        start = self.at
        self.intact &= (sizes >= 0) & (sizes <= self.end - start)
        self.at = start + np.where(self.intact, sizes, 0)
        return start

    def long(self) -> pa.Array:
        zigzag = np.zeros(len(self.at), np.uint64)
        has_more = self.intact.copy()
        for byte_index in range(MAX_VARINT_BYTES):
            varint_bytes = self.data[self._take(has_more.astype(np.int64))] * has_more
            zigzag |= (varint_bytes & 0x7F).astype(np.uint64) << np.uint64(
                7 * byte_index
            )
            has_more = self.intact & (varint_bytes > 0x7F)
            if not has_more.any():
                break
        self.intact &= ~has_more
        return pa.array((zigzag >> 1).view(np.int64) ^ -(zigzag & 1).view(np.int64))

    def double(self) -> pa.Array:
        return pa.array(
            self.data[self._take(8)[:, None] + np.arange(8)].view("<f8").ravel()
        )

    def string(self) -> pa.Array:
        start = self._take(self.long().to_numpy())
        strings_and_gaps = _to_binary_array(
            self.data, np.append(0, np.column_stack([start, self.at]))
        )
        strings = strings_and_gaps.take(np.arange(1, len(strings_and_gaps), 2))
        try:
            return strings.cast(pa.string())
        except pa.ArrowInvalid:
            is_valid = pc.match_substring_regex(strings, _UTF8_PATTERN)
            self.intact &= is_valid.to_numpy(zero_copy_only=False)
            return pc.if_else(
                is_valid, strings, pa.scalar(b"", pa.large_binary())
            ).cast(pa.string())
