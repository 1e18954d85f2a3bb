"""The business parameters of a run."""

from __future__ import annotations

from dataclasses import asdict, dataclass, replace
from datetime import date, datetime


@dataclass(frozen=True)
class Settings:
    """Job parameters. Jobs never read the system clock, so reruns are reproducible.

    Attributes:
        home_company: the company whose vehicles are classified as the in-house fleet.
        as_of: the reference time for every measure that counts days from the present.
        extracted_before: excludes rows extracted at or after this timestamp; None includes all rows.
        first_day, last_day: the calendar's date range. A fact with a required date outside it is rejected.
    """

    home_company: str = "Empresa Galeao"
    as_of: datetime = datetime(2025, 10, 1)
    extracted_before: datetime | None = None
    first_day: date = date(2020, 1, 1)
    last_day: date = date(2025, 12, 31)

    def month_start(self, months_back: int) -> datetime:
        """Return the start of the month `months_back` months before `as_of`."""
        year, month = divmod(
            self.as_of.year * 12 + self.as_of.month - 1 - months_back, 12
        )
        return datetime(year, month + 1, 1)

    def back_at(self, cutoff: datetime) -> Settings:
        """Return settings for a point-in-time run as of `cutoff`, limited to rows extracted before it."""
        return replace(self, as_of=cutoff, extracted_before=cutoff)

    def to_record(self) -> dict[str, str | None]:
        return {
            name: None if value is None else str(value)
            for name, value in asdict(self).items()
        }

    @classmethod
    def from_record(cls, record: dict[str, str | None]) -> Settings:
        cutoff = record["extracted_before"]
        return cls(
            home_company=record["home_company"],
            as_of=datetime.fromisoformat(record["as_of"]),
            extracted_before=datetime.fromisoformat(cutoff) if cutoff else None,
            first_day=date.fromisoformat(record["first_day"]),
            last_day=date.fromisoformat(record["last_day"]),
        )


DEFAULTS = Settings()
