"""Write a corpus as binary files of token ids and read it back with random access.

A store is an output directory containing ``shards`` in the :mod:`direct_codes` format and a Parquet
``manifest`` with each shard's start offset. Only files listed in the manifest are read, so orphan
files from failed or retried tasks are harmless.
"""

import os
import uuid
import zlib
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import format_string, length

from crystal_screen.functions import sql
from crystal_screen.kernels.ragged import to_lists
from crystal_screen.llm.corpus import share, select_texts
from crystal_screen.llm.direct_codes import Shard, encode_shard
from crystal_screen.llm.tokenization import Encoder
from crystal_screen.llm.words import portions
from crystal_screen.operators.ordering import with_running_totals
from crystal_screen.sources.commits import OutputFolder, atomic_overwrite
from crystal_screen.sources.folders import Folder
from crystal_screen.storage import Location, materialize

SHARD_TEXT_BYTES = 6 * 2**20
SHARDS_PER_TASK = 32
_STRIPE_BITS = 20
_MANIFEST_SCHEMA = "file string, start bigint, n_tokens bigint, n_documents bigint"


def write_tokens(
    docs: DataFrame,
    output_dir: str,
    tokenizer_path: str,
    eos_token_id: int,
    order_by_id: bool = True,
    shard_text_bytes: int = SHARD_TEXT_BYTES,
) -> "TokenStore":
    """Tokenize each row's text, append ``eos_token_id`` and write the ids, overwriting any existing store.

    Documents are sorted by ascending ``doc_id``, with nulls first and ties broken by text hash. If
    ``order_by_id`` is false, there is no shuffle and input order is preserved, as a pre-shuffled mixture
    requires. For a direct file scan, this is the original write order regardless of how Spark splits the
    input; for any other DataFrame it is partition order.

    Duplicate rows are all written, a null or empty text yields only the EOS token, and a very long text gets its
    own shard. Other columns are ignored regardless of name, and empty input yields a store with no shards.
    ``tokenizer_path`` is local to the driver; executors do not need access to it.
    """
    spark = docs.sparkSession
    # Workers reuse broadcast values across tasks, which preserves the encoder's cache.
    encoder = share(spark, Encoder(Path(tokenizer_path).read_text(encoding="utf-8")))
    texts = _order_by_doc_id(docs) if order_by_id else _with_file_split(docs)

    with atomic_overwrite(spark, output_dir) as store_dir:
        uri = Location(spark, store_dir).uri

        def write_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            # Each task has a single core, so disable tokenizer multithreading.
            os.environ["TOKENIZERS_PARALLELISM"] = "false"
            for shard_idx, batch in enumerate(
                portions(_split_batches_by_file_split(batches), shard_text_bytes)
            ):
                token_ids, lengths = encoder.value.encode(batch["text"])
                token_ids = np.insert(token_ids, lengths.cumsum(), eos_token_id)
                shard_path = f"shards/{TaskContext.get().partitionId():08d}/{shard_idx:08d}-{uuid.uuid4().hex[:12]}.dac"
                Folder(uri).write_all(
                    {shard_path: encode_shard(batch["doc_id"], lengths + 1, token_ids)}
                )
                shard_stats = {
                    "n_tokens": [len(token_ids)],
                    "n_documents": [len(batch)],
                }
                yield pa.record_batch(
                    {
                        "stretch": batch["stretch"][:1],
                        "file": [shard_path],
                        **shard_stats,
                    }
                )

        shards = texts.mapInArrow(
            write_shards,
            "stretch string, file string, n_tokens bigint, n_documents bigint",
        )
        with_offsets = with_running_totals(
            materialize(shards), [], ["stretch", "file"], "n_tokens"
        )
        manifest = with_offsets.selectExpr(
            "file", "before_n_tokens AS start", "n_tokens", "n_documents"
        )
        manifest.write.parquet(f"{store_dir}/manifest")
    return TokenStore(spark, output_dir)


class TokenStore:
    """Reader for the latest committed token store in a directory. ``manifest`` has one row per shard file."""

    def __init__(self, spark: SparkSession, output_dir: str):
        self.folder = OutputFolder(spark, output_dir).current()
        self.manifest = spark.read.schema(_MANIFEST_SCHEMA).parquet(
            f"{self.folder}/manifest"
        )
        self._uri = Location(spark, self.folder).uri

    def documents(self) -> DataFrame:
        """Return ``doc_id``, ``start``, ``n_tokens`` and ``ids`` for each document."""
        return self._read("ids", "array<bigint>", _read_token_ids)

    def checksums(self) -> DataFrame:
        """Like :meth:`documents`, but replace ``ids`` with ``ids_crc32``, the CRC-32 of the little-endian 32-bit ids."""
        return self._read("ids_crc32", "bigint", _compute_checksums)

    def ids_at(self, positions: DataFrame) -> DataFrame:
        """Look up the ``token_id`` at each corpus ``position`` by range reads, dropping null or out-of-range positions."""
        uri = self._uri

        def lookup_tokens(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for shard_path in batch["file"].unique().to_pylist():
                    rows = batch.filter(pc.equal(batch["file"], shard_path))
                    with Folder(uri).open(shard_path) as shard_file:
                        token_ids = Shard(shard_file).ids_at(rows["place"].to_numpy())
                    yield pa.record_batch(
                        {
                            "position": rows["position"],
                            "token_id": token_ids.astype(np.int64),
                        }
                    )

        stripes_expr = f"explode(sequence(start >> {_STRIPE_BITS}, (start + n_tokens - 1) >> {_STRIPE_BITS}))"
        striped_positions = sql.add(
            positions.selectExpr("bigint(position) AS position"),
            stripe=f"position >> {_STRIPE_BITS}",
        )
        candidates = sql.add(
            striped_positions.join(
                sql.add(self.manifest, stripe=stripes_expr), "stripe"
            ),
            place="position - start",
        )
        requests = candidates.filter("place >= 0 AND place < n_tokens").select(
            "position", "file", "place"
        )
        return requests.sortWithinPartitions("position").mapInArrow(
            lookup_tokens, "position bigint, token_id bigint"
        )

    def _read(
        self,
        column_name: str,
        data_type: str,
        extract_column: Callable[[Shard], pa.Array],
    ) -> DataFrame:
        uri = self._uri

        def read_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for entry in (entry for batch in batches for entry in batch.to_pylist()):
                shard = Shard(Folder(uri).read(entry["file"]))
                starts = entry["start"] + shard.doc_offsets[:-1]
                lengths = np.diff(shard.doc_offsets)
                yield pa.record_batch(
                    {
                        "doc_id": shard.doc_ids,
                        "start": starts,
                        "n_tokens": lengths,
                        column_name: extract_column(shard),
                    }
                )

        parallelism = self.manifest.sparkSession.sparkContext.defaultParallelism
        entries = self.manifest.repartition(
            max(parallelism, self.manifest.count() // SHARDS_PER_TASK), "file"
        )
        return entries.mapInArrow(
            read_shards,
            f"doc_id bigint, start bigint, n_tokens bigint, {column_name} {data_type}",
        )


def _order_by_doc_id(docs: DataFrame) -> DataFrame:
    with_sort_keys = sql.add(
        select_texts(docs), text_hash="xxhash64(text)", origin="spark_partition_id()"
    )
    return with_sort_keys.orderBy("doc_id", "text_hash", "origin").selectExpr(
        "doc_id", "text", "'' AS stretch"
    )


def _with_file_split(docs: DataFrame) -> DataFrame:
    """Add a ``stretch`` column that identifies each row's input file split and sorts in write order.

    Spark assigns splits to tasks by size, so task order does not reflect write order.
    """
    if (
        not docs.inputFiles()
        or docs._jdf.queryExecution().analyzed().nodeName() != "LogicalRelation"
    ):
        return select_texts(docs, "'' AS stretch")
    metadata = docs.metadataColumn("_metadata")
    split_key = format_string(
        "%05d %s %019d",
        length(metadata.file_path),
        metadata.file_path,
        metadata.file_block_start,
    )
    return select_texts(
        docs.select("doc_id", "text", split_key.alias("stretch")), "stretch"
    )


def _split_batches_by_file_split(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        run_ends = pc.run_end_encode(batch["stretch"]).run_ends.to_pylist()
        yield from (batch[start:end] for start, end in pairwise([0, *run_ends]))


def _read_token_ids(shard: Shard) -> pa.Array:
    return to_lists(pa.array(shard.ids(), pa.int64()), np.diff(shard.doc_offsets))


def _compute_checksums(shard: Shard) -> pa.Array:
    return pa.array(
        map(zlib.crc32, np.split(shard.ids(), shard.doc_offsets[1:-1])), pa.int64()
    )
