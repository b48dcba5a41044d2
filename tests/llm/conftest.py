import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from airledger.llm.queries import default_tokenizer
from tests.llm.support import CONFLICTING_COLUMNS
from tests.support import build_arrow_table

SCHEMAS = {
    "documents": "doc_id long, text string, n_chars long",
    "labels": "doc_id long, quality int",
    "benchmark": "item_id long, text string",
}


@pytest.fixture(scope="session")
def corpus(frame):
    """Build a multi-partition DataFrame from (doc_id, text) rows, adding conflicting columns."""

    def create_docs(rows):
        docs = frame("doc_id long, text string", rows).repartition(3)
        return docs.withColumns(
            {name: F.lit(None).cast("string") for name in CONFLICTING_COLUMNS}
        )

    return create_docs


@pytest.fixture(scope="session")
def tokenizer():
    return Tokenizer.from_file(default_tokenizer())


@pytest.fixture
def folder(spark, tmp_path):
    """Write the three input tables from rows and return their directory."""

    def write_input_tables(**tables):
        for name, ddl in SCHEMAS.items():
            columns = [column.split()[0] for column in ddl.split(", ")]
            rows = [dict(zip(columns, row)) for row in tables.get(name, [])]
            pq.write_table(build_arrow_table(rows, ddl), tmp_path / f"{name}.parquet")
        return str(tmp_path)

    return write_input_tables
