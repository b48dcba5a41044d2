"""A five-stage pipeline that turns raw documents into packed training sequences.

Each stage reads the previous stage's output. All but the last return the columns of ``documents``.
``sf_dir`` is the folder containing the ``documents``, ``labels`` and ``benchmark`` tables.
No stage modifies the caller's session or depends on session state from another stage.
"""

from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.llm.decontamination import drop_contaminated
from airledger.llm.frames import release_shuffle_files, with_small_batches
from airledger.llm.jaccard_join import drop_near_duplicates
from airledger.llm.packing import pack_documents
from airledger.llm.pii import mask_personal_data
from airledger.llm.quality_classifier import drop_low_quality, train_classifier
from airledger.llm.queries import (
    CONTEXT_TIERS,
    END_ID,
    default_tokenizer,
    read_table,
    read_trusted_documents,
)
from airledger.storage.files import FileSystemClient
from airledger.storage.scratch import make_scratch_path


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as low quality, treating null text as empty.

    All documents are kept if there are no labels.
    """
    docs = with_small_batches(docs)
    return drop_low_quality(
        docs, train_classifier(docs, read_trusted_documents(spark, sf_dir))
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact duplicates, near duplicates and repeated rows.

    Each group keeps one row with its lowest id. Documents with empty text are kept.
    """
    return drop_near_duplicates(with_small_batches(docs))


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage. Null and empty texts are kept."""
    return drop_contaminated(
        with_small_batches(docs), read_table(spark, sf_dir, "benchmark")
    )


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask PII and recompute ``n_chars``. Null text stays null and has a null ``n_chars``."""
    masked = mask_personal_data(docs)
    if "n_chars" not in docs.columns:
        return masked
    return masked.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into sequences, returning one row per chunk with its token ids and position.

    Empty text produces only the end token.
    """
    return pack_documents(
        with_small_batches(docs), default_tokenizer(), END_ID, CONTEXT_TIERS
    )


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("near_duplicates", keep_one_per_group),
    ("decontamination", keep_uncontaminated),
    ("personal_data", hide_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``documents``, storing each result as Parquet in the shared folder.

    Each stage's output is deleted once the next is written, so at most two copies exist at once.
    """
    *cleaning_stages, (result_name, packing_stage) = STAGES
    docs = read_table(spark, sf_dir, "documents")
    work_dir = make_scratch_path(spark, "pipeline")
    with ExitStack() as cleanup_stack:
        for _, stage in cleaning_stages:
            with cleanup_stack.pop_all():
                folder = cleanup_stack.enter_context(
                    FileSystemClient(spark, work_dir).draft_folder(work_dir)
                )
                docs = _materialize(spark, stage(spark, docs, sf_dir), folder)
            release_shuffle_files(spark)
        return _materialize(
            spark, packing_stage(spark, docs, sf_dir), f"{work_dir}/{result_name}"
        )


def _materialize(spark: SparkSession, df: DataFrame, folder: str) -> DataFrame:
    df.write.parquet(folder, compression="zstd")
    return spark.read.schema(df.schema).parquet(folder)
