"""Persistent output folder that checkpoints step results so a long-running job can be resumed."""

import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession

from lakeflux import storage


class OutputFolder:
    """Stores each step's output in a subfolder, whose name is written to a `<step>.done` marker on completion.

    Nothing is overwritten or deleted: an interrupted step reruns in a new subfolder and its partial output remains.

    Raises:
        ValueError: if the folder contains results for a different `source`.
    """

    def __init__(self, spark: SparkSession, folder: str, source: str):
        self._spark = spark
        self._root = storage.qualify(spark, folder)
        source = storage.qualify(spark, source)
        if (recorded_source := self._recorded("source.txt", lambda: source)) != source:
            raise ValueError(
                f"{folder} holds the results for {recorded_source}, not for {source}."
            )

    def once(self, step: str, write_fn: Callable[[str], None]) -> str:
        """Return the step's output path, calling `write_fn` on a new path unless the step has already completed."""

        def run_step() -> str:
            subfolder = f"{step}_{uuid.uuid4().hex}"
            write_fn(f"{self._root}/{subfolder}")
            return subfolder

        return f"{self._root}/{self._recorded(f'{step}.done', run_step)}"

    def _recorded(self, filename: str, compute_fn: Callable[[], str]) -> str:
        marker_path = f"{self._root}/{filename}"
        if not storage.exists(self._spark, marker_path):
            storage.create_text(self._spark, marker_path, compute_fn())
        return storage.read_text(self._spark, marker_path)
