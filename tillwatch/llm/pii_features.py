"""Candidate span generation and feature extraction for the PII model."""

import re
from collections.abc import Iterator, Sequence

from tillwatch.llm.pii_patterns import (
    extract_digits,
    has_byte_parts,
    iban_remainder,
    passes_luhn,
)
from tillwatch.llm.segments import MAX_SEGMENT_TOKENS, Candidate

# Words that precede or form part of PII, grouped by the word class used in model features.
WORD_CLASSES = {
    "title": "mr mrs ms dr prof herr frau mme monsieur madame señor señora",
    "naming": "name dear sincerely signed nombre nom",
    "secret": "password passwd pwd passwort contraseña secret token api_key apikey bearer",
    "calling": "phone tel telephone mobile fax call telefon téléphone teléfono",
    "birth": "born birth birthday dob geboren né née nacido nacida",
    "living": "lives lived resides resided wohnt wohnte habite",
    "identity": "ssn passport security",
    "street": "street road avenue lane drive boulevard ave rd straße strasse weg rue calle",
    "month": (
        "january february march april may june july august september october november december"
    ),
}
# Prefixes of well-known access key formats.
KEY_PREFIXES = ("AKIA", "ASIA", "AIza", "ghp_", "sk_live_", "xoxb-")
CUE_WINDOW = 3

_WORD_TO_CLASS = {
    word: name for name, words in WORD_CLASSES.items() for word in words.split()
}
_CUE_CLASSES = ("title", "naming", "secret")
_CUE_WORDS = "|".join(" ".join(WORD_CLASSES[name] for name in _CUE_CLASSES).split())

# Prefilter: a non-matching line has no anchor token of its own, no cue word and no PII regex match.
TRIGGER_PATTERN = (
    rf"[0-9@]|[\[(]at[\])]|{'|'.join(KEY_PREFIXES)}"
    rf"|(?:^|[^A-Za-z])(?i:{_CUE_WORDS})(?:$|[^A-Za-z])"
    r"|\p{Lu}(?:\S*[^\s.,;:!?])?[\s\pZ]+\p{Lu}"
)

_TOKEN = re.compile(r"[\[(](?:at|dot)[\])]|\+?\w++(?:[.%+@/-]\w++)*+|\S")
_PII_HINT = re.compile(rf"[0-9@]|[\[(]at|^(?:{'|'.join(KEY_PREFIXES)})")
_NUMBER = re.compile(r"\+?[0-9][0-9./-]*")
_IP_ADDRESS = re.compile(r"[0-9]+(?:\.[0-9]+){3}")
_IBAN = re.compile(r"[A-Z]{2}[0-9]{2}[A-Z0-9]{11,30}")


class TokenizedLine:
    """A line's ``tokens``, with their character offsets in ``bounds``.

    ``prev_tokens`` is the result of :meth:`open_cue` for the previous line.
    """

    def __init__(self, text: str, prev_tokens: Sequence[str] = ()) -> None:
        self._lead = prev_tokens
        self.bounds = [match.span() for match in _TOKEN.finditer(text)]
        self.tokens = [text[start:end] for start, end in self.bounds]
        self._shapes: list[str | None] = [None] * len(self.tokens)

    def open_cue(self) -> list[str]:
        """Return the trailing tokens if they contain a cue word that may apply to the next line."""
        tail = [*self._lead, *self.tokens[-CUE_WINDOW:]][-CUE_WINDOW:]
        return tail if any(map(_is_cue_word, tail)) else []

    def candidates(self, every_span: bool = False) -> Iterator[Candidate]:
        """Yield spans of up to ``MAX_SEGMENT_TOKENS`` tokens, ordered by end position.

        Unless ``every_span`` is set, a span must contain an anchor: a token that has a digit, an at
        sign or an access key prefix, belongs to a sequence of capitalised words, or closely follows
        a cue word for a name or secret.
        """
        anchor_idx = -MAX_SEGMENT_TOKENS
        prev_tokens = enumerate(self._lead, -len(self._lead))
        cue_idx = max(
            (idx for idx, token in prev_tokens if _is_cue_word(token)),
            default=anchor_idx,
        )
        is_capitalised = [token[0].isupper() for token in self.tokens] + [False]
        for last_idx, token in enumerate(self.tokens):
            in_capitalised_run = is_capitalised[last_idx] and (
                is_capitalised[last_idx - 1] or is_capitalised[last_idx + 1]
            )
            if (
                every_span
                or in_capitalised_run
                or last_idx - cue_idx <= CUE_WINDOW
                or _PII_HINT.search(token)
            ):
                anchor_idx = last_idx
            if _is_cue_word(token):
                cue_idx = last_idx
            if last_idx - anchor_idx < MAX_SEGMENT_TOKENS and (
                every_span or token[-1].isalnum()
            ):
                for start in range(
                    max(last_idx + 1 - MAX_SEGMENT_TOKENS, 0), anchor_idx + 1
                ):
                    yield Candidate(
                        start, last_idx + 1, self._features(start, last_idx + 1)
                    )

    def _shape_at(self, idx: int) -> str:
        if -len(self._lead) <= idx < 0:
            return _shape(self._lead[idx])
        if not 0 <= idx < len(self.tokens):
            return "edge"
        self._shapes[idx] = self._shapes[idx] or _shape(self.tokens[idx])
        return self._shapes[idx]

    def _features(self, start: int, end: int) -> list[str]:
        shapes = [*map(self._shape_at, range(start, end))]
        prev_shapes = [
            self._shape_at(start - offset) for offset in range(1, CUE_WINDOW + 1)
        ]
        cue = next((shape for shape in prev_shapes if shape in WORD_CLASSES), "")
        span_shape = " ".join(shapes)
        span_text = "".join(self.tokens[start:end])
        digits = extract_digits(span_text)
        checksum_flags = (
            len(digits) + 4 >= len(span_text)
            and 13 <= len(digits) <= 19
            and passes_luhn(digits),
            bool(_IBAN.fullmatch(span_text)) and iban_remainder(span_text) == 1,
        )
        return [
            "bias",
            f"tokens {end - start}",
            f"shape {span_shape}",
            f"shapes {sorted(set(shapes))}",
            f"first {shapes[0]}",
            f"last {shapes[-1]}",
            f"entry {prev_shapes[0]} {shapes[0]}",
            f"exit {shapes[-1]} {self._shape_at(end)}",
            f"lead {prev_shapes[1]} {prev_shapes[0]}",
            f"cue {cue}",
            f"cued {cue} {span_shape}",
            f"digits {min(len(digits), 24)} {checksum_flags}",
            f"checked {checksum_flags}",
            f"plain words {min(shapes.count('a'), 2)}",
        ]


def _is_cue_word(token: str) -> bool:
    return _WORD_TO_CLASS.get(token.lower()) in _CUE_CLASSES


def _shape(token: str) -> str:
    """Return a token's word class or word shape, e.g. "3-4" for "555-0100" and "Aa" for "Anna"."""
    if word_class := _WORD_TO_CLASS.get(token.lower()):
        return word_class
    if token.startswith(KEY_PREFIXES) and len(token) >= 20:
        return "key"
    if _IP_ADDRESS.fullmatch(token) and has_byte_parts(token):
        return "ip"
    if _NUMBER.fullmatch(token):
        return re.sub("[0-9]+", lambda match: str(min(len(match[0]), 20)), token)[:16]
    if len(token) == 1 and not token.isalpha() or token[0] in "[(":
        return token
    if "@" in token:
        return "a@a.a" if "." in token.rpartition("@")[2] else "a@a"
    if extract_digits(token):
        return f"mixed{min(len(token).bit_length(), 6)}"
    return "A" if token.isupper() else "Aa" if token[0].isupper() else "a"
