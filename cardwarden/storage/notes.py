"""Lightweight job state that is persisted between runs."""

import json
from contextlib import suppress
from dataclasses import dataclass
from typing import Any

from pyspark.sql import SparkSession

from cardwarden.storage import files


@dataclass(frozen=True)
class JsonStateFile:
    """A versioned JSON value. Writes alternate between two files, so the previous version survives a failed write."""

    spark: SparkSession
    path: str

    def read(self) -> Any:
        """Return the latest value, or None if nothing has been written."""
        return self._latest()[1]

    def write(self, value: Any) -> None:
        """Write ``value`` as a new version if it differs from the current value."""
        version, current_value = self._latest()
        if value != current_value:
            files.write_text(
                self.spark,
                f"{self.path}.{(version + 1) % 2}.json",
                json.dumps([version + 1, value]),
            )

    def _latest(self) -> list:
        entries = [[0, None]]
        for slot in range(2):
            with suppress(json.JSONDecodeError):
                entries.append(
                    json.loads(files.read_text(self.spark, f"{self.path}.{slot}.json"))
                )
        return max(entries, key=lambda entry: entry[0])
