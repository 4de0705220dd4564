"""Job metrics reporting."""

from __future__ import annotations

import logging
from typing import Any

from pyspark.sql import DataFrame

log = logging.getLogger("demandcast")


class Report:
    """Small, named sections of metrics that are logged when added and saved with the job's output."""

    def __init__(self) -> None:
        self.sections: dict[str, list[dict[str, Any]]] = {}

    def add(self, title: str, *rows: dict[str, Any]) -> None:
        self.sections[title] = list(rows)
        for row in rows:
            log.info(
                "%s: %s",
                title,
                " ".join(f"{name}={value}" for name, value in row.items()),
            )

    def add_summary(self, title: str, summary_df: DataFrame) -> None:
        """Collect a summary (one row per fold, model or candidate) and add it, sorted by its first column."""
        self.add(
            title,
            *(
                row.asDict()
                for row in sorted(summary_df.collect(), key=lambda row: row[0])
            ),
        )
