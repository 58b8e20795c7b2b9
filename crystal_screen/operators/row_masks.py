"""Prefilter a Parquet table with row bitmasks when there are too many join keys to broadcast.

Only each row's key hash and file position are shuffled. Matching positions are stored as one bit each,
in a small *mask* per fixed-size row range (``stretch``) of a file. A scan task then loads only the
masks for the row ranges it reads, so its memory use is independent of the number of keys.
"""

from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, expr, xxhash64

from crystal_screen.functions import sql
from crystal_screen.operators.skew import salted_join
from crystal_screen.sources.folders import Folder
from crystal_screen.storage import Location, new_temp_path, scratch_tables

# 128 KB per mask. Must be a multiple of 64.
ROWS_PER_MASK = 2**20

_WORD_DTYPE = np.dtype("<i8")
# Logical plan nodes in which each output row derives from exactly one input row.
_ROW_WISE_PLAN_NODES = {"Project", "Filter", "Generate"}


def can_be_masked(rows: DataFrame) -> bool:
    """Return whether each row derives from one Parquet row through only projections, filters and explodes."""
    node = rows._jdf.queryExecution().analyzed()
    has_metadata = node.getMetadataAttributeByNameOpt("_metadata").isDefined()
    while node.nodeName() in _ROW_WISE_PLAN_NODES:
        node = node.child()
    if not has_metadata or node.nodeName() != "LogicalRelation":
        return False
    return (
        "row_index"
        in rows.select(rows.metadataColumn("_metadata")).schema[0].dataType.names
    )


def build_mask_condition(rows: DataFrame, build_df: DataFrame, key: str) -> Column:
    """Return a non-null predicate on ``rows`` that is true where ``key`` is in ``build_df``, including null keys.

    False positives occur only on 64-bit hash collisions, or for rows exploded from the same source row as a
    match. The masks stay in shared storage until the application exits, so they survive executor loss.
    """
    metadata = rows.metadataColumn("_metadata")
    n_words = ROWS_PER_MASK // 64
    offset = metadata.row_index % ROWS_PER_MASK
    range_id = xxhash64(metadata.file_path, metadata.row_index - offset)
    mask_dir = Location(rows.sparkSession, new_temp_path(rows.sparkSession, "masks"))
    mask_dir.create_folder()
    mask_dir.discard_on_exit()
    uri = mask_dir.uri
    key_hash = expr(f"xxhash64({key})").alias("hash")
    _write_masks(
        rows.select(key_hash, range_id.alias("stretch"), offset.alias("slot")),
        build_df.select(key_hash),
        uri,
        n_words,
    )

    @arrow_udf("boolean")
    def probe_masks(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        load_mask = lru_cache(maxsize=2)(partial(_read_mask, Folder(uri), n_words))
        for batch in batches:
            range_ids, offsets = (column.to_numpy() for column in batch)
            words = np.empty(len(offsets), _WORD_DTYPE)
            for current_id in np.unique(range_ids).tolist():
                in_range = range_ids == current_id
                words[in_range] = load_mask(current_id)[offsets[in_range] // 64]
            yield pa.array((words >> offsets % 64) & 1 == 1)

    return probe_masks(range_id, offset)


def _write_masks(
    places: DataFrame, build_hashes: DataFrame, uri: str, n_words: int
) -> None:
    """Write a mask for every row range in ``places``, even those with no matches. Task retries are idempotent."""

    def write_mask(words: pa.Table) -> pa.Table:
        mask = np.zeros(n_words, _WORD_DTYPE)
        mask[words["word"].to_numpy()] = words["bits"].to_numpy()
        Folder(uri).write_all(
            {_get_mask_filename(words["stretch"][0].as_py()): mask.tobytes()}
        )
        return words.select(["stretch"])[:1]

    with scratch_tables() as store:
        places = store(places)
        matched = salted_join(places, build_hashes.distinct(), ["hash"], "left_semi")
        set_bits = matched.selectExpr(
            "stretch", "slot DIV 64 AS word", "1L << int(slot % 64) AS bit"
        )
        defaults = places.select("stretch").distinct().selectExpr("stretch", "0L", "0L")
        words = sql.aggregate(
            set_bits.union(defaults).repartition("stretch"),
            ["stretch", "word"],
            bits="bit_or(bit)",
        )
        store(words.groupBy("stretch").applyInArrow(write_mask, "stretch bigint"))


def _read_mask(folder: Folder, n_words: int, stretch: int) -> np.ndarray:
    """Read a mask, or return all ones if it is missing: Spark may probe rows that another filter later drops."""
    (content,) = folder.read_all([_get_mask_filename(stretch)])
    return (
        np.full(n_words, -1, _WORD_DTYPE)
        if content is None
        else np.frombuffer(content, _WORD_DTYPE, n_words)
    )


def _get_mask_filename(stretch: int) -> str:
    return f"{stretch % 2**64:016x}.mask"
