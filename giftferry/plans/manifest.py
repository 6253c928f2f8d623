"""Run manifest that tracks each job's current run and which jobs a full migration can skip on resume."""

from __future__ import annotations

import json
import re

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

from giftferry.sources import storage

_STARTED, _COMPLETE = "_STARTED", "_COMPLETE"


class Manifest:
    """Track the job runs in ``output_dir``::

        <job>/run-000002/                one run's outputs; marked complete once all of them are written
        _manifest/<job>/run-000002.json  the inputs and totals of a run validated by a full migration

    A run supersedes earlier runs as soon as it is marked complete. Nothing is overwritten, so an interruption at
    any point leaves the previous table, load file and rejects current and consistent with each other.
    """

    def __init__(self, spark: SparkSession, output_dir: str):
        self._spark = spark
        self._output_dir = output_dir

    def _runs(self, job_name: str) -> list[int]:
        names = storage.list_names(
            self._spark, storage.join_path(self._output_dir, job_name)
        )
        return sorted(
            int(name.removeprefix("run-"))
            for name in names
            if re.fullmatch(r"run-\d+", name)
        )

    def _folder(self, job_name: str, run_number: int) -> str:
        return storage.join_path(self._output_dir, job_name, f"run-{run_number:06}")

    def _entry_path(self, job_name: str, run_dir: str) -> str:
        return storage.join_path(
            self._output_dir,
            "_manifest",
            job_name,
            f"{run_dir.rpartition('/')[2]}.json",
        )

    def start(self, job_name: str) -> str:
        """Reserve and return the directory for a new run of ``job_name``."""
        run_dir = self._folder(job_name, max(self._runs(job_name), default=0) + 1)
        storage.write_text(self._spark, storage.join_path(run_dir, _STARTED), "")
        return run_dir

    def complete(self, run_dir: str) -> None:
        """Mark the run in ``run_dir`` as complete, making it the job's current run."""
        storage.write_text(self._spark, storage.join_path(run_dir, _COMPLETE), "")

    def current(self, job_name: str) -> str | None:
        """Return the directory of the latest completed run of ``job_name``, if any."""
        run_dirs = (
            self._folder(job_name, run_number)
            for run_number in reversed(self._runs(job_name))
        )
        return next(
            (
                d
                for d in run_dirs
                if storage.exists(self._spark, storage.join_path(d, _COMPLETE))
            ),
            None,
        )

    def finish(self, job_name: str, input_fingerprint: str, summary: dict) -> None:
        """Record the job's current run as validated. ``input_fingerprint`` identifies its snapshot and settings."""
        run_dir = self.current(job_name)
        entry = {
            "inputs": input_fingerprint,
            "bytes": storage.get_size_in_bytes(self._spark, run_dir),
            "summary": summary,
        }
        storage.write_text(
            self._spark, self._entry_path(job_name, run_dir), json.dumps(entry)
        )

    def finished(self, job_name: str, input_fingerprint: str) -> dict | None:
        """Return the current run's summary if it was validated and its inputs and output size are unchanged."""
        run_dir = self.current(job_name)
        if run_dir is None or not storage.exists(
            self._spark, self._entry_path(job_name, run_dir)
        ):
            return None
        try:
            entry = json.loads(
                storage.read_text(self._spark, self._entry_path(job_name, run_dir))
            )
        except (ValueError, Py4JJavaError):
            # An entry truncated by an interrupted write is invalid JSON or fails its checksum.
            return None
        size_matches = entry["bytes"] == storage.get_size_in_bytes(self._spark, run_dir)
        return (
            entry["summary"]
            if size_matches and entry["inputs"] == input_fingerprint
            else None
        )
