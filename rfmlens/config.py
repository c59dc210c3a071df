"""Run parameters shared by the jobs."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class AnalysisWindow:
    """Inclusive time window of an analysis and the instant recency is measured to.

    All three are zone-less wall-clock instants written as ISO strings
    (``YYYY-MM-DD HH:MM:SS``).  They are turned into ``TIMESTAMP_NTZ`` literals from the
    string, so the session time zone never shifts them.
    """

    start: str
    end: str
    as_of: str | None = None

    @property
    def as_of_instant(self) -> str:
        return self.as_of if self.as_of is not None else self.end


#: The shop's fiscal year 2023: every line from 2023-01-01 00:00 up to and including
#: 2024-01-01 00:00, with recency measured to 2024-01-01 00:00.
FISCAL_2023 = AnalysisWindow("2023-01-01 00:00:00", "2024-01-01 00:00:00", "2024-01-01 00:00:00")

#: Prefix that marks a cancellation invoice (compared case-sensitively on the raw text).
CANCEL_PREFIX = "C"
