"""A streaming source for CSV files arriving in a folder, parsed exactly as in batch jobs."""

import json
import sys
import uuid
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.types import StructType

from airledger.sources.csv_splits import (
    ROW_COLUMNS,
    CsvFile,
    Split,
    read_split,
    splits_of,
    walk_files,
)

# Spark plans and reads this source in processes that may not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class DeliveredFiles(DataSource):
    """Streaming CSV source. Options: ``folder``, ``journal``, ``split_bytes``, ``record_bytes``."""

    @classmethod
    def name(cls) -> str:
        return "delivered_csv"

    def streamReader(self, schema: StructType) -> DataSourceStreamReader:
        return _DeliveryStreamReader(schema.names[len(ROW_COLUMNS) :], **self.options)


class _DeliveryStreamReader(DataSourceStreamReader):
    """Records the new files found by each poll as a journal page. The offset is the page count."""

    def __init__(
        self,
        fields: list[str],
        folder: str,
        journal: str,
        split_bytes: str,
        record_bytes: str,
    ):
        self._fields, self._folder = fields, folder
        self._split_bytes = int(split_bytes)
        self._record_bytes = int(record_bytes)
        self._system, self._journal = fs.FileSystem.from_uri(quote(journal, safe=":/@"))
        self._pages, self._known = 0, set()

    def initialOffset(self) -> dict:
        return {"pages": 0}

    def latestOffset(self) -> dict:
        self._catch_up()
        if new_files := [
            file for file in walk_files(self._folder) if file.path not in self._known
        ]:
            temp_path = f"{self._journal}/{uuid.uuid4().hex}.draft"
            self._system.create_dir(self._journal)
            with self._system.open_output_stream(temp_path) as stream:
                stream.write(json.dumps(new_files).encode())
            self._system.move(temp_path, self._path(self._pages))
            self._catch_up()
        return {"pages": self._pages}

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        files = (
            file
            for page in range(start["pages"], end["pages"])
            for file in self._page(page)
        )
        return [
            InputPartition((tuple(file), *split[1:]))
            for file_index, file in enumerate(files)
            for split in splits_of(file, file_index, self._split_bytes)
        ]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        file, *split_args = partition.value
        split = Split(CsvFile(*file), *split_args)
        return read_split(split, self._fields, self._record_bytes, in_order=True)

    def _catch_up(self) -> None:
        while self._system.get_file_info(self._path(self._pages)).is_file:
            self._known.update(file.path for file in self._page(self._pages))
            self._pages += 1

    def _page(self, page: int) -> list[CsvFile]:
        with self._system.open_input_stream(self._path(page)) as stream:
            return [CsvFile(*file) for file in json.loads(stream.read())]

    def _path(self, page: int) -> str:
        return f"{self._journal}/{page}.json"
