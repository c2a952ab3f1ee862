"""Saving of pipeline stages whose state is a table, so that whole pipelines can be saved.

Such a stage is written as its parameters plus a ``data`` folder, and read back by
``PipelineModel.load`` in any later session.
"""

from __future__ import annotations

from pyspark.ml.util import DefaultParamsReader, DefaultParamsWriter, MLReadable, MLReader, MLWritable, MLWriter
from pyspark.sql import SparkSession


class _Writer(MLWriter):
    def __init__(self, stage: TableStage) -> None:
        super().__init__()
        self.stage = stage

    def saveImpl(self, path: str) -> None:
        DefaultParamsWriter.saveMetadata(self.stage, path, self.sparkSession)
        self.stage.save_state(f"{path}/data")


class _Reader(MLReader):
    def __init__(self, kind: type[TableStage]) -> None:
        super().__init__()
        self.kind = kind

    def load(self, path: str) -> TableStage:
        metadata = DefaultParamsReader.loadMetadata(path, self.sparkSession)
        stage = self.kind.from_state(self.sparkSession, f"{path}/data")
        stage._resetUid(metadata["uid"])
        DefaultParamsReader.getAndSetParams(stage, metadata)
        return stage


class TableStage(MLWritable, MLReadable):
    """A pipeline stage that writes its state to a folder and is made from it again."""

    def save_state(self, path: str) -> None:
        raise NotImplementedError

    @classmethod
    def from_state(cls, spark: SparkSession, path: str) -> TableStage:
        raise NotImplementedError

    def write(self) -> MLWriter:
        return _Writer(self)

    @classmethod
    def read(cls) -> MLReader:
        return _Reader(cls)
