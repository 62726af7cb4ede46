"""Track completed steps so an interrupted job can resume where it left off."""

import json
from dataclasses import dataclass

from pyspark.sql import SparkSession

from keepbook.sources import files


@dataclass(frozen=True)
class Progress:
    """Tracks each completed step of ``run`` with a marker file, written after the step's output.

    A marker can record the ``state`` of the step's inputs and outputs. The step is then considered
    done only while that state is unchanged.
    """

    spark: SparkSession
    output_dir: str
    run: str

    def has_begun(self) -> bool:
        return bool(files.list_entry_names(self.spark, self._folder()))

    def is_done(self, step: str, state: object = None) -> bool:
        marker_path = self._marker(step)
        marker_exists = files.exists(self.spark, marker_path)
        return marker_exists and files.read_bytes(
            self.spark, marker_path
        ) == _serialize_marker(state)

    def mark_done(self, step: str, state: object = None) -> None:
        files.write_bytes(self.spark, self._marker(step), _serialize_marker(state))

    def mark_begun(self, step: str) -> None:
        """Invalidate a step's completion marker. Call this before overwriting its output."""
        files.write_json(self.spark, self._marker(step), {"done": False})

    def _folder(self) -> str:
        return files.join(self.output_dir, "_progress", self.run)

    def _marker(self, step: str) -> str:
        return files.join(self._folder(), f"{step}.json")


def _serialize_marker(state: object) -> bytes:
    return json.dumps({"done": True, "state": state}, default=str).encode()
