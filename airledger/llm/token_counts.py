"""Count tokens using the corpus's pre-token vocabulary, without building per-document token ids."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airledger.llm.batches import (
    split_batches,
    segment_ids,
    lookup_indices,
    segment_sums,
)
from airledger.llm.frames import (
    DOCUMENT_KEY,
    release_shuffle_files,
    select_keyed_texts,
    select_texts,
)
from airledger.llm.tokenizing import broadcast_tokenizer, create_encoder
from airledger.storage.scratch import materialize_to_parquet

_MAX_COMMON_PRETOKEN_LENGTH = 32
_MAX_PENDING_COUNTS = 400_000


def count_tokens(
    docs: DataFrame, tokenizer_path: str, max_broadcast_rows: int = 500_000
) -> DataFrame:
    """Return ``doc_id``, UTF-8 size (``n_bytes``) and token count (``n_tokens``) for each row.

    Each distinct pre-token is encoded once, and its piece count is joined to the per-document
    pre-token frequencies. Up to ``max_broadcast_rows`` of the most frequent short pre-tokens are
    broadcast, which keeps the hot keys and most rows out of the shuffle join used for the rest.

    No BOS or EOS token is added, and a special token's string inside a text counts as that token.
    Null text is treated as empty and counts as 0. Duplicate rows and rows with null or duplicate
    ids each get their own count.
    """
    tokenizer = broadcast_tokenizer(docs.sparkSession, tokenizer_path)
    vocabulary = materialize_to_parquet(_build_vocabulary(docs, tokenizer), "pretokens")
    release_shuffle_files(docs.sparkSession)
    usage = _count_pretoken_usage(
        docs, tokenizer, _broadcast_common(vocabulary, max_broadcast_rows)
    )
    # Subtotal rows have a null join key. Salt it to avoid skew, with invalid UTF-8 so it never matches.
    salted_key = "concat(X'FF', binary(string(xxhash64(doc_id, text_hash))))"
    totals = (
        usage.withColumn("pretoken", F.expr(f"coalesce(pretoken, {salted_key})"))
        .join(vocabulary.select("pretoken", "pieces"), "pretoken", "left")
        .groupBy(*DOCUMENT_KEY)
        .agg(
            F.expr(
                "sum(times * coalesce(pieces, 1)) DIV count_if(pieces IS NULL) AS n_tokens"
            )
        )
    )
    sizes = select_keyed_texts(docs).select(
        *DOCUMENT_KEY, F.octet_length("text").alias("n_bytes")
    )
    join_condition = F.expr(
        "sizes.doc_id <=> totals.doc_id AND sizes.text_hash = totals.text_hash"
    )
    joined = sizes.alias("sizes").join(totals.alias("totals"), join_condition, "left")
    return joined.selectExpr("sizes.doc_id", "bigint(n_bytes) AS n_bytes", "n_tokens")


def _build_vocabulary(docs: DataFrame, tokenizer: Broadcast) -> DataFrame:
    """Return each distinct ``pretoken`` with its frequency (``times``) and number of ``pieces``."""

    def merge_counts(counts: list[pa.Table]) -> list[pa.RecordBatch]:
        groups = pa.concat_tables(counts).group_by("pretoken", use_threads=False)
        totals = groups.aggregate([("times", "sum")])
        return totals.rename_columns({"times_sum": "times"}).to_batches()

    def count_pretokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = create_encoder(tokenizer.value)
        pending = []
        for batch in split_batches(batches):
            pretokens = encoder.pretokens(batch["text"])
            counts = np.bincount(pretokens.codes)
            pending.append(
                pa.table(
                    {"pretoken": pretokens.distinct.cast(pa.binary()), "times": counts}
                )
            )
            if sum(map(len, pending)) > _MAX_PENDING_COUNTS:
                yield from merge_counts(pending)
                pending = []
        if pending:
            yield from merge_counts(pending)

    def add_piece_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in batches:
            encoder = encoder or create_encoder(tokenizer.value)
            yield batch.append_column(
                "pieces", pa.array(encoder.piece_counts(batch["pretoken"]))
            )

    return (
        select_texts(docs)
        .mapInArrow(count_pretokens, "pretoken binary, times long")
        .groupBy("pretoken")
        .agg(F.sum("times").alias("times"))
        .mapInArrow(add_piece_counts, "pretoken binary, times long, pieces long")
    )


def _broadcast_common(vocabulary: DataFrame, row_budget: int) -> Broadcast:
    """Broadcast up to ``row_budget`` of the most frequent short pre-tokens.

    Selects whole log-frequency buckets to avoid sorting the vocabulary.
    """
    candidates = vocabulary.filter(
        F.octet_length("pretoken") <= _MAX_COMMON_PRETOKEN_LENGTH
    )
    candidates = candidates.withColumn("level", F.expr("int(4 * log2(times))"))
    buckets = []
    for bucket, n_rows in sorted(
        candidates.groupBy("level").count().collect(), reverse=True
    ):
        row_budget -= n_rows
        if row_budget >= 0:
            buckets.append(bucket)
    lookup = (
        candidates.filter(F.col("level").isin(buckets))
        .select("pretoken", "pieces")
        .toArrow()
    )
    pretokens = lookup["pretoken"].combine_chunks().cast(pa.large_binary())
    return vocabulary.sparkSession.sparkContext.broadcast(
        (pretokens, lookup["pieces"].to_numpy())
    )


def _count_pretoken_usage(
    docs: DataFrame, tokenizer: Broadcast, common_lookup: Broadcast
) -> DataFrame:
    """Emit a token subtotal for each row's common pre-tokens and a frequency for each rare one."""

    def count_usage(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = create_encoder(tokenizer.value)
        common_pretokens, piece_counts = common_lookup.value
        piece_counts = np.append(piece_counts, 0)
        for batch in split_batches(batches):
            pretokens = encoder.pretokens(batch["text"])
            keys = batch.select(DOCUMENT_KEY)
            indices = lookup_indices(pretokens.distinct, common_pretokens)
            subtotals = segment_sums(
                piece_counts[indices][pretokens.codes], pretokens.bounds
            )
            yield build_batch(keys, pa.nulls(len(batch), pa.binary()), subtotals)

            is_rare = (indices < 0)[pretokens.codes]
            stride = np.int64(max(len(indices), 1))
            pairs = (
                segment_ids(pretokens.bounds)[is_rare] * stride
                + pretokens.codes[is_rare]
            )
            pairs, counts = np.unique(pairs, return_counts=True)
            yield build_batch(
                keys.take(pairs // stride),
                pretokens.distinct.take(pairs % stride),
                counts,
            )

    def build_batch(
        keys: pa.RecordBatch, pretokens: pa.Array, counts: np.ndarray
    ) -> pa.RecordBatch:
        columns = [*keys.columns, pretokens.cast(pa.binary()), counts]
        return pa.record_batch(columns, [*DOCUMENT_KEY, "pretoken", "times"])

    schema = "doc_id long, text_hash long, pretoken binary, times long"
    return select_keyed_texts(docs).mapInArrow(count_usage, schema)
