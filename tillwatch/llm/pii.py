"""Detect and mask PII with a semi-Markov conditional random field (CRF).

The CRF predicts entity boundaries and types from span-level features. Matches of a few fixed
patterns are always reported, regardless of the model. Documents are processed independently with
no shuffle; the model is bounded in size and serialised with each task.
"""

from collections.abc import Iterable, Sequence
from dataclasses import replace
from functools import cache
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col
from pyspark.sql.pandas.types import from_arrow_type

from tillwatch.llm.frames import unwrap, wrap
from tillwatch.llm.pii_examples import generate_synthetic_examples
from tillwatch.llm.pii_features import TRIGGER_PATTERN, TokenizedLine
from tillwatch.llm.pii_patterns import PATTERN_KINDS, pattern_spans
from tillwatch.llm.segments import (
    Example,
    Segment,
    SegmentModel,
    fit_segment_model,
    is_learnable,
)
from tillwatch.llm.text import null_to_empty

KINDS = (
    *PATTERN_KINDS,
    "secret",
    "name",
    "address",
    "national_id",
    "bank_account",
    "birth_date",
)
MAX_EXAMPLES = 3000

_SPAN_TYPE = pa.struct(
    {"kind": pa.string(), "start": pa.int64(), "end": pa.int64(), "base": pa.bool_()}
)
_FINDINGS_TYPE = pa.struct({"spans": pa.list_(_SPAN_TYPE), "masked": pa.string()})


def fit_model(
    examples: Iterable[tuple[str, Sequence[Segment]]], max_examples: int = MAX_EXAMPLES
) -> SegmentModel:
    """Train on up to ``max_examples`` lines labelled with character-offset entity spans.

    Each entity has one of the :data:`KINDS` and is expanded to token boundaries. If the anchored
    candidate spans miss an entity, such as a standalone or lower-case name, the model scores every
    span of every line, which is much slower. Lines with an entity that exceeds the maximum segment
    length are reported.
    """
    lines = list(islice(examples, max_examples))
    every_span = any(
        not is_learnable(_tokenize_example(*line, False))
        and is_learnable(_tokenize_example(*line, True))
        for line in lines
    )
    model = fit_segment_model(
        (_tokenize_example(*line, every_span) for line in lines), KINDS
    )
    return replace(model, every_span=every_span)


@cache
def default_model() -> SegmentModel:
    """Return a model trained on synthetic examples. Takes a few seconds, once per process."""
    return fit_model(generate_synthetic_examples(MAX_EXAMPLES))


def find_personal_data(
    documents: DataFrame, model: SegmentModel | None = None, *, text: str = "text"
) -> DataFrame:
    """Add ``pii`` (the detected spans) and ``masked_text`` (spans replaced with "[KIND]").

    Each span has a ``kind``, code point offsets ``start`` and ``end`` (exclusive), and a ``base``
    flag for fixed-pattern matches. Spans are sorted in :data:`KINDS` order, then by start, and
    never cross a line feed. Model spans fully covered by base spans are dropped; other overlapping
    spans are merged when masking.

    Null or empty text has no spans and is returned unchanged. Duplicate rows are processed
    independently. Each text is scanned in full, in time linear in its length.
    """
    findings = _detect_and_mask(null_to_empty(text), model or default_model())
    findings_df = wrap(documents, text=col(text), found=findings)
    return unwrap(
        findings_df,
        pii=col("found.spans"),
        masked_text=coalesce("found.masked", "text"),
    )


def model_spans(text: str, model: SegmentModel) -> list[Segment]:
    """Return the model's predicted entities for one line, with character offsets."""
    return _decode_entities(TokenizedLine(text), model)


def _decode_entities(line: TokenizedLine, model: SegmentModel) -> list[Segment]:
    return [
        Segment(line.bounds[start][0], line.bounds[end - 1][1], kind)
        for start, end, kind in model.decode(line.candidates(model.every_span))
    ]


def _tokenize_example(
    text: str, entities: Sequence[Segment], every_span: bool
) -> Example:
    line = TokenizedLine(text)
    starts, ends = np.array(line.bounds).reshape(-1, 2).T
    token_spans = [
        Segment(int(np.sum(ends <= start)), int(np.sum(starts < end)), kind)
        for start, end, kind in entities
    ]
    return list(line.candidates(every_span)), token_spans


def _matches_trigger(texts: pa.Array, model: SegmentModel) -> pa.Array:
    return pc.match_substring_regex(texts, "" if model.every_span else TRIGGER_PATTERN)


def _detect_and_mask(text: Column, model: SegmentModel) -> Column:
    @arrow_udf(from_arrow_type(_FINDINGS_TYPE))
    def scan_batch(texts: pa.Array) -> pa.Array:
        findings = [{"spans": [], "masked": None}] * len(texts)
        # Match all lines at once because the regex is recompiled on every call.
        lines = pc.split_pattern(texts, "\n")
        trigger_mask = _matches_trigger(lines.flatten(), model)
        row_offsets = lines.offsets.to_pylist()
        for row in (
            pc.list_parent_indices(lines).filter(trigger_mask).unique().to_pylist()
        ):
            content = texts[row].as_py()
            row_triggers = trigger_mask[row_offsets[row] : row_offsets[row + 1]]
            if spans := _find_spans(content, row_triggers.to_pylist(), model):
                findings[row] = {"spans": spans, "masked": _mask_spans(content, spans)}
        return pa.array(findings, _FINDINGS_TYPE)

    return scan_batch(text)


def _find_spans(text: str, trigger_mask: list[bool], model: SegmentModel) -> list[dict]:
    spans, offset, pending_cue = [], 0, []
    for line, is_triggered in zip(text.split("\n"), trigger_mask, strict=True):
        if is_triggered or pending_cue:
            tokens = TokenizedLine(line, pending_cue)
            pending_cue = tokens.open_cue()
            base_spans, covered = pattern_spans(line), np.zeros(len(line), bool)
            for start, end, _ in base_spans:
                covered[start:end] = True
            predicted_spans = [
                span
                for span in _decode_entities(tokens, model)
                if not covered[slice(*span[:2])].all()
            ]
            spans += [
                {
                    "kind": kind,
                    "start": offset + start,
                    "end": offset + end,
                    "base": i < len(base_spans),
                }
                for i, (start, end, kind) in enumerate(base_spans + predicted_spans)
            ]
        offset += len(line) + 1
    return sorted(
        spans, key=lambda span: (KINDS.index(span["kind"]), span["start"], span["end"])
    )


def _mask_spans(text: str, spans: list[dict]) -> str:
    parts, cursor = [], 0
    for span in sorted(spans, key=lambda span: span["start"]):
        if span["start"] >= cursor:
            parts += [text[cursor : span["start"]], f"[{span['kind'].upper()}]"]
        cursor = max(cursor, span["end"])
    return "".join([*parts, text[cursor:]])
