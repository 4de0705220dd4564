"""Calendar configuration: the reference day, the forecast day, and the observed and forecast slot ranges."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date


@dataclass(frozen=True)
class Calendar:
    """The days and 15-minute slots that a forecast covers.

    The reference day is fully labelled and falls on ``reference_date``. The following day is
    labelled for its first ``early_slots`` slots and is forecast from there through ``last_slot``.
    """

    reference_day: int = 48
    reference_date: date = date(2025, 2, 17)
    early_slots: int = 9
    last_slot: int = 55

    def __post_init__(self) -> None:
        if not 3 <= self.early_slots <= self.last_slot < 96:
            raise ValueError("expected 3 <= early_slots <= last_slot < 96")

    @property
    def forecast_day(self) -> int:
        return self.reference_day + 1

    @property
    def prefix(self) -> str:
        """Column name prefix for reference-day features, such as ``d48``."""
        return f"d{self.reference_day}"

    @property
    def on_reference_day(self) -> str:
        return f"day_no = {self.reference_day}"

    @property
    def in_early_window(self) -> str:
        return f"slot < {self.early_slots}"

    @property
    def in_horizon(self) -> str:
        return f"slot BETWEEN {self.early_slots} AND {self.last_slot}"


CALENDAR = Calendar()
