"""An interpolated modified Kneser-Ney language model (Chen and Goodman, 1998).

Spark counts one order per shuffle, from the highest down: the distinct n-grams of one order give
the continuation counts and context totals of the next. N-grams are sharded by their full hash and
pre-aggregated before each shuffle, so frequent n-grams and frequent contexts do not cause skew.
"""

import json
import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.llm.batches import (
    TokenizedTexts,
    sizes_to_bounds,
    hash_rows,
    hash_strings,
    split_batches,
    run_starts,
    stable_argsort,
    split_words,
    segment_sums,
)
from airledger.llm.frames import release_shuffle_files, text_size, select_texts
from airledger.llm.hash_arrays import HashArrays, shards_per_volume
from airledger.llm.shards import (
    BLOCK_SCHEMA,
    Shards,
    read_shard_columns,
    downcast_unsigned,
)
from airledger.storage.files import FileSystemClient
from airledger.storage.scratch import make_scratch_path

_SHARD_BYTES = 6 * 2**20

# Words never contain a space, so it is safe to use as the end-of-text token.
_END_TOKEN = b" "
# Token id 0 is for unknown words and 1 for the beginning of a text. Known tokens follow.
_BEGIN_ID = 1

Columns = Sequence[np.ndarray]


class LanguageModel(NamedTuple):
    """A trained model's on-disk lookup tables and summary statistics."""

    vocabulary: HashArrays
    """The id and count of each token."""
    grams: list[HashArrays]
    """N-gram counts per order from 1, plus ``_context_counts`` for all but the highest order."""
    discounts: list[np.ndarray]
    """Discounts per order for counts of 0, 1, 2, and 3 or more."""
    empty_context: np.ndarray
    train_tokens: int
    distinct_tokens: int


def train_model(
    docs: DataFrame, order: int = 3, folder: str | None = None
) -> LanguageModel:
    """Train an unpruned n-gram model on ``docs`` in a new ``folder`` accessible to all workers.

    Texts are split on ASCII whitespace, A to Z are lowercased, and an end token is appended. A null
    text is treated as empty and yields only the end token. Rows are not deduplicated.
    """
    spark = docs.sparkSession
    texts = docs.select("text")
    folder = folder or make_scratch_path(spark, "language-model")
    fs = FileSystemClient(spark, folder)
    if fs.names(folder):
        raise FileExistsError(folder)
    shard_count = math.ceil(text_size(texts) / _SHARD_BYTES)
    span = shards_per_volume(fs.qualified(folder), shard_count)
    metadata = {"order": order, "shard_count": shard_count, "span": span}
    vocabulary, *ngram_tables = _create_hash_arrays(fs, folder, **metadata)
    with _stage_tables(spark, folder, [vocabulary]) as [staging_vocabulary]:
        _count_tokens(texts, staging_vocabulary)
    with _stage_tables(spark, folder, ngram_tables) as staging_tables:
        _count_ngrams(texts, vocabulary, staging_tables)
    fs.create(f"{folder}/model.json", json.dumps(metadata))
    return load_model(spark, folder)


def load_model(spark: SparkSession, folder: str) -> LanguageModel:
    """Load the model that ``train_model`` wrote to ``folder``. Fails if the model is incomplete."""
    fs = FileSystemClient(spark, folder)
    with fs.lines(f"{folder}/model.json") as lines:
        vocabulary, *ngram_tables = _create_hash_arrays(
            fs, folder, **json.loads(next(lines))
        )
    token_stats, *ngram_stats = _count_statistics(
        spark, [(vocabulary, 1), *((table, 0) for table in ngram_tables)]
    )
    total, distinct, n1, n2 = ngram_stats[0][:4]
    empty_context = np.array([total, n1, n2, distinct - n1 - n2])
    discounts = [estimate_discounts(stats[2:]) for stats in ngram_stats]
    return LanguageModel(
        vocabulary, ngram_tables, discounts, empty_context, *token_stats[:2]
    )


def score_texts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each row's ``doc_id``, ``n_tokens``, log10 probability ``score`` and ``perplexity``.

    ``n_known`` counts the tokens seen in training, and ``unigram_score`` is a baseline from a
    unigram model with add-one smoothing. All unknown words share one vocabulary entry. No shuffle
    is needed: workers memory-map the model's files and read only the pages they use.

    Null and empty texts are scored as a single end token. Rows are scored independently, so
    duplicate rows and null ids are preserved. A model trained on no rows scores every text as 0.
    """
    # Workers reuse broadcast values across tasks, so each worker memory-maps a file only once.
    mmap_cache = docs.sparkSession.sparkContext.broadcast({})

    def score_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        for table in (model.vocabulary, *model.grams):
            table.keep_open_in(mmap_cache.value)
        tokens = _tokenize(batch["text"])
        ids, counts = model.vocabulary.look_up(hash_strings(tokens.distinct))
        unigram_log_probs = np.log10(
            (counts + 1) / (model.train_tokens + model.distinct_tokens + 1)
        )
        probs = _compute_probabilities(model, tokens, downcast_unsigned(ids))
        return pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_tokens": np.diff(tokens.bounds),
                "n_known": segment_sums((counts > 0)[tokens.codes], tokens.bounds),
                "unigram_score": segment_sums(
                    unigram_log_probs[tokens.codes], tokens.bounds, float
                ),
                "score": segment_sums(np.log10(probs), tokens.bounds, float),
            }
        )

    schema = (
        "doc_id long, n_tokens long, n_known long, unigram_score double, score double"
    )
    scores = select_texts(docs).mapInArrow(
        lambda batches: map(score_batch, split_batches(batches)), schema
    )
    return scores.withColumn("perplexity", F.expr("pow(10, -score / n_tokens)"))


def estimate_discounts(count_freqs: Sequence[int]) -> np.ndarray:
    """Estimate the Kneser-Ney discounts from the number of n-grams with counts 1, 2, 3 and 4.

    Falls back to half the count when there are too few n-grams for a valid estimate.
    """
    discounts = np.arange(4) / 2
    if all(count_freqs):
        for count in (1, 2, 3):
            ratio = (
                count_freqs[0]
                / (count_freqs[0] + 2 * count_freqs[1])
                * count_freqs[count]
                / count_freqs[count - 1]
            )
            if (count + 1) * ratio < count:
                discounts[count] = count - (count + 1) * ratio
    return discounts


def _create_hash_arrays(
    fs: FileSystemClient, folder: str, order: int, shard_count: int, span: int
) -> list[HashArrays]:
    widths = {"vocabulary": 2} | {
        f"order-{n}": 1 if n == order else 5 for n in range(1, order + 1)
    }
    return [
        HashArrays(fs.make_folder(f"{folder}/{name}"), Shards(shard_count), width, span)
        for name, width in widths.items()
    ]


@contextmanager
def _stage_tables(
    spark: SparkSession, folder: str, tables: list[HashArrays]
) -> Iterator[list[HashArrays]]:
    """Yield write targets for ``tables``, then merge any staged shards into their volumes."""
    fs = FileSystemClient(spark, folder)
    volume_count = tables[0].volume_count
    if tables[0].span == 1:
        yield tables
        release_shuffle_files(spark)
        return

    def merge_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for volume_id in batch["id"].to_pylist():
                for table, staging_table in zip(tables, staging_tables):
                    table.bind(volume_id, staging_table)
        return iter(())

    with fs.draft_folder(folder) as staging_dir:
        staging_tables = [
            HashArrays(
                fs.make_folder(f"{staging_dir}/{index}"), table.shards, table.width
            )
            for index, table in enumerate(tables)
        ]
        yield staging_tables
        release_shuffle_files(spark)
        _force_execution(
            spark.range(volume_count, numPartitions=volume_count).mapInArrow(
                merge_shards, BLOCK_SCHEMA
            )
        )


def _compute_probabilities(
    model: LanguageModel, tokens: TokenizedTexts, distinct_ids: np.ndarray
) -> np.ndarray:
    ids = distinct_ids[tokens.codes]
    starts = tokens.bounds[:-1]
    probs = np.full(len(ids), 1 / (model.distinct_tokens + 1))
    context = model.empty_context[:, None]
    # Append an n-gram of only begin tokens as the context of each text's first token.
    columns = [
        np.append(column, _BEGIN_ID)
        for column in _build_ngrams(ids, starts, len(model.grams))
    ]
    prev_indices = np.arange(len(ids)) - 1
    prev_indices[starts] = len(ids)
    for order, (table, discounts) in enumerate(
        zip(model.grams, model.discounts), start=1
    ):
        if order == 1:
            entries = table.look_up(hash_rows([np.append(distinct_ids, _BEGIN_ID)]))
            entries = entries.take(np.append(tokens.codes, -1), axis=1)
        else:
            entries = table.look_up(hash_rows(columns[-order:]))
        counts, totals = entries[0, :-1], context[0]
        backoff_mass = sum(
            discount * successors
            for discount, successors in zip(discounts[1:], context[1:])
        )
        smoothed_counts = (
            counts - discounts[np.minimum(counts, 3)] + backoff_mass * probs
        )
        np.divide(smoothed_counts, totals, out=probs, where=totals > 0)
        context = entries[1:].take(prev_indices, axis=1)
    return probs


def _tokenize(texts: pa.Array) -> TokenizedTexts:
    words = split_words(texts)
    return TokenizedTexts(
        pa.concat_arrays([words.distinct, pa.array([_END_TOKEN], words.distinct.type)]),
        np.insert(words.codes, words.bounds[1:], len(words.distinct)),
        words.bounds + np.arange(len(words.bounds)),
    )


def _build_ngrams(ids: np.ndarray, starts: np.ndarray, order: int) -> Columns:
    """Return the n-gram ending at each token, as one column per position."""
    columns = [ids]
    for _ in range(order - 1):
        columns.insert(0, np.roll(columns[0], 1))
        columns[0][starts] = _BEGIN_ID
    return columns


def _sum_by_key(keys: Columns, counts: Columns) -> tuple[np.ndarray, Columns, Columns]:
    """Group by ``keys`` and return the key hashes, the distinct keys and the summed ``counts``."""
    hashes = hash_rows(keys)
    sort_indices = stable_argsort(hashes)
    bounds = np.append(
        np.flatnonzero(run_starts(hashes[sort_indices])), len(sort_indices)
    )
    first_indices = sort_indices[bounds[:-1]]
    totals = [
        downcast_unsigned(np.diff(sizes_to_bounds(column[sort_indices])[bounds]))
        for column in counts
    ]
    return hashes[first_indices], [column[first_indices] for column in keys], totals


def _context_counts(counts: np.ndarray) -> Columns:
    """Return each n-gram's contribution to its context: its count and flags for 1, 2 and 3+."""
    return [counts, counts == 1, counts == 2, counts > 2]


def _count_tokens(texts: DataFrame, vocabulary: HashArrays) -> None:
    shards = vocabulary.shards

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            tokens = _tokenize(batch["text"])
            hashes = hash_strings(tokens.distinct)
            yield shards.deal(hashes, [hashes, np.bincount(tokens.codes)])

    def write_shard(blocks: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if columns := read_shard_columns(blocks):
            _, [hashes], [counts] = _sum_by_key(columns[:1], columns[1:])
            # Frequent tokens get small ids, which compress well in the later shuffles.
            sort_indices = np.argsort(counts, kind="stable")[::-1]
            ids = (
                _BEGIN_ID
                + 1
                + shards.of(hashes)
                + shards.count * np.arange(len(sort_indices))
            )
            vocabulary.write(hashes[sort_indices], [ids, counts[sort_indices]])
        return iter(())

    _force_execution(
        shards.shuffle(texts.mapInArrow(count_partition, BLOCK_SCHEMA)).mapInArrow(
            write_shard, BLOCK_SCHEMA
        )
    )


def _count_ngrams(
    texts: DataFrame, vocabulary: HashArrays, tables: list[HashArrays]
) -> None:
    shards = vocabulary.shards

    def aggregate_and_shard(ngrams: Columns, counts: Columns) -> pa.RecordBatch:
        hashes, ngrams, counts = _sum_by_key(ngrams, counts)
        return shards.deal(hashes, [*ngrams, *counts])

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            tokens = _tokenize(batch["text"])
            ids = downcast_unsigned(
                vocabulary.look_up(hash_strings(tokens.distinct))[0]
            )[tokens.codes]
            yield aggregate_and_shard(
                _build_ngrams(ids, tokens.bounds[:-1], len(tables)),
                [np.ones(len(ids), bool)],
            )

    def make_shard_writer(order: int):
        def write_shard(blocks: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            if columns := read_shard_columns(blocks):
                hashes, ngrams, counts = _sum_by_key(columns[:order], columns[order:])
                tables[order - 1].write(hashes, counts)
                if order > 1:
                    yield aggregate_and_shard(*_lower_order_ngrams(ngrams, counts[0]))

        return write_shard

    blocks = texts.mapInArrow(count_partition, BLOCK_SCHEMA)
    for order in range(len(tables), 0, -1):
        blocks = shards.shuffle(blocks).mapInArrow(
            make_shard_writer(order), BLOCK_SCHEMA
        )
    _force_execution(blocks)


def _lower_order_ngrams(ngrams: Columns, counts: np.ndarray) -> tuple[Columns, Columns]:
    """Return n-gram suffixes with their continuation counts and prefixes with context counts."""
    zeros = np.zeros(len(counts), bool)
    suffixes = [*ngrams[1:], counts > 0, *[zeros] * 4]
    prefixes = [*ngrams[:-1], zeros, *_context_counts(counts)]
    columns = [np.concatenate(pair) for pair in zip(suffixes, prefixes)]
    return columns[: len(ngrams) - 1], columns[len(ngrams) - 1 :]


def _count_statistics(
    spark: SparkSession, columns: list[tuple[HashArrays, int]]
) -> list[list[int]]:
    """Return each count column's total and how many of its values are positive, 1, 2, 3 and 4."""
    names = ["total", "positive", "ones", "twos", "threes", "fours"]

    def summarise_shard(shard_id: int) -> Iterator[dict]:
        for index, (table, column) in enumerate(columns):
            counts, frequencies = table.histogram(shard_id, column)
            terms = [counts, counts > 0, *(counts == count for count in (1, 2, 3, 4))]
            yield {"place": index} | {
                name: int(frequencies @ term) for name, term in zip(names, terms)
            }

    def summarise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if rows := [
                row
                for shard_id in batch["id"].to_pylist()
                for row in summarise_shard(shard_id)
            ]:
                yield pa.RecordBatch.from_pylist(rows)

    schema = ", ".join(f"{name} long" for name in ["place", *names])
    shard_stats = spark.range(columns[0][0].shards.count).mapInArrow(
        summarise_partition, schema
    )
    totals = {
        index: sums
        for index, *sums in shard_stats.groupBy("place").sum(*names).collect()
    }
    return [totals.get(index, [0] * len(names)) for index in range(len(columns))]


def _force_execution(df: DataFrame) -> None:
    df.write.format("noop").mode("append").save()
