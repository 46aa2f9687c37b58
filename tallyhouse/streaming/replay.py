"""Replay stored extracts as streams to bootstrap or test a streaming job."""

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tallyhouse.cluster import get_hadoop_path, new_scratch_location
from tallyhouse.sources.dataset import Dataset
from tallyhouse.streaming.runner import get_max_batch_bytes

FILES_PER_BATCH = 4


@dataclass(frozen=True)
class ReplayedDataset(Dataset):
    """A dataset that streams each extract in approximately ``batches`` micro-batches.

    Batch size is capped, so large tables may need more batches. Tables are streamed in place
    unless they have too few files, in which case they are first split in scratch storage.
    """

    batches: int = 3

    def _read(self, name: str, schema: StructType) -> DataFrame:
        location, df = self._location(name), super()._read(name, schema)
        # The file count may include a _SUCCESS marker.
        if self._summary(location).getFileCount() <= self.batches:
            location = new_scratch_location(self.spark, "replay")
            rows_per_file = math.ceil(df.count() / (FILES_PER_BATCH * self.batches))
            df.write.option("maxRecordsPerFile", rows_per_file).parquet(location)
        # Batches stop short of maxBytesPerTrigger, so add headroom to the target size.
        target_bytes = math.ceil(
            self._summary(location).getLength() / (self.batches - 0.5)
        )
        max_bytes = min(max(target_bytes, 1), get_max_batch_bytes(self.spark))
        reader = self.spark.readStream.schema(schema)
        return reader.option("maxBytesPerTrigger", max_bytes).parquet(location)

    def _summary(self, location: str):
        filesystem, path = get_hadoop_path(self.spark, location)
        return filesystem.getContentSummary(path)
