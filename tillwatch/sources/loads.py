"""Load identifiers, used by tables and logs as idempotency keys to detect duplicate loads."""

from dataclasses import dataclass
from typing import Self

from tillwatch.sources.files import require_safe_name


@dataclass(frozen=True)
class Load:
    """A load ID. Streams use an increasing ``number``; a one-off load needs only a ``source``."""

    source: str
    number: int = 0

    def __post_init__(self) -> None:
        require_safe_name(self.source)
        if self.number < 0:
            raise ValueError(f"loads are numbered from 0, not {self.number}")

    def __str__(self) -> str:
        return f"{self.source}-{self.number}"

    @classmethod
    def parse(cls, text: str) -> Self:
        """Parse the ``<source>-<number>`` format produced by ``str``."""
        source, _, number = text.rpartition("-")
        return cls(source, int(number))
