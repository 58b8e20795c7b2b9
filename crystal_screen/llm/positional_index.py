"""Build a positional inverted index over a corpus and run phrase and proximity searches against it.

The index is partitioned by document, as in search engines: each *segment* covers a few megabytes of text
and has one row per term, holding that term's positions in the segment. This keeps posting lists short even for
the most frequent terms, and all posting lists needed for a match are in the same segment. The row with a null
term lists the segment's documents.

Text is tokenized into runs of letters a to z, digits and non-ASCII characters, after ASCII lowercasing.
"""

import io
import uuid
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import feather
from pyspark import TaskContext
from pyspark.sql import DataFrame

from crystal_screen.functions import sql
from crystal_screen.kernels.ragged import (
    enumerate_in_chunks,
    enumerate_items,
    lengths_to_offsets,
    to_lists,
    to_structs,
)
from crystal_screen.llm.corpus import select_texts
from crystal_screen.llm.varints import pack_sorted, unpack_sorted
from crystal_screen.llm.words import (
    NOT_PUNCTUATION,
    Words,
    slice_by_size,
    portions,
    is_run_start,
    extract_words,
)
from crystal_screen.operators.prefilter import prefilter_by_key
from crystal_screen.sources.folders import Folder
from crystal_screen.storage import (
    Location,
    collect_bounded,
    materialize,
    new_temp_path,
    write_table,
)

SEGMENT_BYTES = 2**23
QUERY_BLOCK_BYTES = 2**22
MAX_QUERY_BLOCKS = 100_000
PAIRS_AT_ONCE = 2**18

_INDEX_SCHEMA = "segment bigint, term string, postings binary, documents array<struct<doc_id bigint, n_words bigint>>"
_MATCHES_SCHEMA = "segment bigint, doc_no bigint, doc_id bigint, item_id string, start bigint, end bigint"
_HITS_SCHEMA = "segment bigint, doc_no bigint, item_ids array<string>, ranges array<struct<start bigint, end bigint>>"
_EMPTY_RANGES = pa.array([], pa.struct({"start": pa.int64(), "end": pa.int64()}))
_POSITION_LIMIT = 2**31
# Integer pairs are packed into one key (first * base + second) so that a single sort orders by both.
_PAIR_KEY_BASE = 2**32


def build_index(docs: DataFrame, segment_bytes: int = SEGMENT_BYTES) -> DataFrame:
    """Index every word of every row without a shuffle. Materialize the result before searching it.

    Rows with a null or duplicate ID are indexed as separate documents, like any other row. A very long text gets
    its own segment.
    """

    def index_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_segment = TaskContext.get().partitionId() << 32
        for segment, batch in enumerate(
            portions(batches, segment_bytes), first_segment
        ):
            yield _build_inverted_segment(segment, batch)

    return select_texts(docs).mapInArrow(index_partition, _INDEX_SCHEMA)


def indexed_documents(index: DataFrame) -> DataFrame:
    """Return the ``segment``, ``doc_no``, ``doc_id`` and ``n_words`` of each indexed document."""
    exploded_df = index.selectExpr(
        "segment", "posexplode(documents) AS (doc_no, document)"
    )
    return exploded_df.selectExpr("segment", "bigint(doc_no) AS doc_no", "document.*")


def search(
    index: DataFrame,
    items: DataFrame,
    window: int,
    slop: int = 0,
    block_bytes: int = QUERY_BLOCK_BYTES,
) -> DataFrame:
    """Search the index for every ``window``-word n-gram of the query items (``item_id``, ``text``).

    An item shorter than the window is searched as a single phrase; an item with no words matches nothing.
    ``slop`` allows up to that many extra words between the words of a window, which must still appear in order.
    Overlapping matches of the same item are merged. Each output row has the document identifiers used by
    :func:`indexed_documents`, the ``item_id`` as a string, and the word offsets ``start`` and ``end`` (exclusive).

    Items are preprocessed on the executors in blocks of about ``block_bytes``. The index is read once, and each
    segment is searched one query block at a time.
    """
    return _search(
        index, items, window, slop, block_bytes, _Segment.by_item, _MATCHES_SCHEMA
    )


def search_by_document(
    index: DataFrame,
    items: DataFrame,
    window: int,
    slop: int = 0,
    block_bytes: int = QUERY_BLOCK_BYTES,
) -> DataFrame:
    """Like :func:`search`, but return one row per document with its sorted ``item_ids`` and merged ``ranges``.

    Matches are not duplicated per item, so the result stays small even when many items share the same window.
    """
    return sql.aggregate(
        _search(
            index, items, window, slop, block_bytes, _Segment.by_document, _HITS_SCHEMA
        ),
        ["segment", "doc_no"],
        item_ids="sort_array(array_distinct(array_compact(flatten(collect_list(item_ids)))))",
        ranges="flatten(collect_list(ranges))",
    )


def _build_inverted_segment(segment: int, portion: pa.RecordBatch) -> pa.RecordBatch:
    terms, n_words = extract_words(portion["text"], NOT_PUNCTUATION)
    terms = terms.dictionary_encode()
    term_ids = terms.indices.to_numpy().astype(np.int64)
    positions = np.sort(term_ids << 32 | np.arange(len(term_ids))).astype(np.int32)
    sizes = np.append(0, np.bincount(term_ids))
    documents = to_lists(
        to_structs(doc_id=portion["doc_id"], n_words=n_words), np.array([len(portion)])
    )
    return pa.record_batch(
        {
            "segment": np.full(len(sizes), segment),
            "term": pa.concat_arrays([pa.nulls(1, pa.string()), terms.dictionary]),
            "postings": pack_sorted(positions, sizes),
            "documents": pa.concat_arrays(
                [documents, pa.nulls(len(sizes) - 1, documents.type)]
            ),
        }
    )


@dataclass
class _Phrases:
    """The distinct windows (n-grams) in a block of query items, stored as rows of indices into ``terms``.

    Short windows are padded with their last term. ``uses`` holds sorted, packed (window, item) keys that map each
    window to the items containing it.
    """

    terms: pa.StringArray
    item_ids: pa.StringArray
    windows: np.ndarray
    lengths: np.ndarray
    uses: np.ndarray

    @classmethod
    def of(cls, block: pa.Table, width: int) -> "_Phrases":
        words = Words.of(block["text"].combine_chunks(), NOT_PUNCTUATION)
        terms = words.strings().dictionary_encode()
        item, start, length = words.windows(width)
        term_ids = terms.indices.to_numpy()[
            start[:, None] + np.minimum(np.arange(width), length[:, None] - 1)
        ]
        distinct, window = np.unique(
            np.c_[term_ids, length.astype(np.int32)], axis=0, return_inverse=True
        )
        pair_keys = _deduplicate_sorted(window * _PAIR_KEY_BASE + item)
        return cls(
            terms.dictionary,
            block["item_id"].combine_chunks(),
            distinct[:, :-1],
            distinct[:, -1],
            pair_keys,
        )

    @classmethod
    def from_bytes(cls, content: bytes, width: int) -> "_Phrases":
        columns = feather.read_table(
            pa.BufferReader(content), use_threads=False
        ).columns
        terms, item_ids, windows, lengths, pair_keys = (
            column[0].values for column in columns
        )
        return cls(
            terms,
            item_ids,
            windows.to_numpy().reshape(-1, width),
            lengths.to_numpy(),
            pair_keys.to_numpy(),
        )

    def to_bytes(self) -> bytes:
        buffer, arrays = io.BytesIO(), vars(self) | {"windows": self.windows.ravel()}
        table = pa.table(
            {
                name: to_lists(values, np.array([len(values)]))
                for name, values in arrays.items()
            }
        )
        feather.write_feather(table, buffer)
        return buffer.getvalue()


class _Postings:
    """A segment's posting lists for the given terms, as one sorted array of packed (term ID, position) keys."""

    def __init__(self, rows: pa.Table, terms: pa.StringArray):
        posting_lists = pa.table(
            {"term": pc.index_in(rows["term"], terms), "postings": rows["postings"]}
        )
        posting_lists = posting_lists.drop_null().sort_by("term")
        positions, sizes = unpack_sorted(posting_lists["postings"].combine_chunks())
        self.sizes = np.zeros(len(terms), np.int64)
        self.sizes[posting_lists["term"].to_numpy()] = sizes
        self._offsets = lengths_to_offsets(self.sizes)
        self._keys = np.append(
            np.repeat(np.arange(len(terms)) << 32, self.sizes) + positions,
            len(terms) << 32,
        )

    def nth(self, term: np.ndarray, n: np.ndarray) -> np.ndarray:
        return self._keys[self._offsets[term] + n] & 0xFFFFFFFF

    def next_from(self, term: np.ndarray, position: np.ndarray) -> np.ndarray:
        """Return each term's first position at or after ``position``, or ``_POSITION_LIMIT`` if there is none."""
        base = term.astype(np.int64) << 32
        return np.minimum(
            self._keys[np.searchsorted(self._keys, base + position)] - base,
            _POSITION_LIMIT,
        )


class _Segment:
    """A single index segment that yields its matches in bounded batches, either by item or by document."""

    def __init__(self, rows: pa.Table, slop: int):
        self._rows, self._slop = rows, slop
        self._doc_ids, n_words = rows["documents"].combine_chunks().flatten().flatten()
        self._doc_starts = lengths_to_offsets(n_words.to_numpy())

    def by_item(self, blocks: Iterable[_Phrases]) -> Iterator[dict]:
        for phrases in blocks:
            window, starts, ends = self._matches(phrases)
            offsets = lengths_to_offsets(
                np.bincount(window, minlength=len(phrases.windows))
            )
            item, window = np.divmod(
                np.sort(
                    phrases.uses % _PAIR_KEY_BASE * _PAIR_KEY_BASE
                    + phrases.uses // _PAIR_KEY_BASE
                ),
                _PAIR_KEY_BASE,
            )
            for pair_idx, local_idx in _enumerate_in_group_chunks(
                item, np.diff(offsets)[window]
            ):
                match_idx = offsets[window[pair_idx]] + local_idx
                base = item[pair_idx] * _PAIR_KEY_BASE
                (item_idx, _), (start, end) = np.divmod(
                    _merge_ranges(base + starts[match_idx], base + ends[match_idx]),
                    _PAIR_KEY_BASE,
                )
                (doc_no, ranges), item_ids = self._locate(
                    start, end
                ), phrases.item_ids.take(item_idx)
                yield {
                    "doc_no": doc_no,
                    "doc_id": self._doc_ids.take(doc_no),
                    "item_id": item_ids,
                    **ranges,
                }

    def by_document(self, blocks: Iterable[_Phrases]) -> Iterator[dict]:
        """For each matched document, yield a row of item IDs per block and one row of ranges across all blocks."""
        max_end = np.zeros(self._doc_starts[-1], np.int64)
        for phrases in blocks:
            window, start, end = self._matches(phrases)
            np.maximum.at(max_end, start, end)
            doc_no, window = np.divmod(
                _deduplicate_sorted(self._document_at(start) * _PAIR_KEY_BASE + window),
                _PAIR_KEY_BASE,
            )
            offsets = lengths_to_offsets(np.bincount(phrases.uses // _PAIR_KEY_BASE))
            for pair_idx, local_idx in _enumerate_in_group_chunks(
                doc_no, np.diff(offsets)[window]
            ):
                hits = _deduplicate_sorted(
                    doc_no[pair_idx] * _PAIR_KEY_BASE
                    + phrases.uses[offsets[window[pair_idx]] + local_idx]
                    % _PAIR_KEY_BASE
                )
                yield _group_by_document(
                    hits // _PAIR_KEY_BASE,
                    phrases.item_ids.take(hits % _PAIR_KEY_BASE),
                    _EMPTY_RANGES,
                )
        doc_no, ranges = self._locate(
            *_merge_ranges(np.flatnonzero(max_end), max_end[max_end > 0])
        )
        yield _group_by_document(
            doc_no, pa.array([], pa.string()), to_structs(**ranges)
        )

    def _matches(self, phrases: _Phrases) -> np.ndarray:
        """Return :func:`_intersect_postings` matches in window order, excluding any that cross a document boundary."""
        match_chunks = _intersect_postings(
            _Postings(self._rows, phrases.terms), phrases, self._slop
        )
        matches = _, start, end = np.concatenate(
            [np.empty((3, 0), np.int64), *match_chunks], axis=1
        )
        return matches[:, end <= self._doc_starts[self._document_at(start) + 1]]

    def _document_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self._doc_starts, positions, "right") - 1

    def _locate(self, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, dict]:
        doc_no = self._document_at(start)
        return doc_no, {
            "start": start - self._doc_starts[doc_no],
            "end": end - self._doc_starts[doc_no],
        }


def _search(
    index: DataFrame,
    items: DataFrame,
    window: int,
    slop: int,
    block_bytes: int,
    emit_matches: Callable[[_Segment, Iterable[_Phrases]], Iterator[dict]],
    schema: str,
) -> DataFrame:
    if window < 1 or slop < 0:
        raise ValueError(
            "The window must be positive and the slop must not be negative."
        )
    spark = index.sparkSession
    temp_dir = new_temp_path(spark, "phrases")
    uri = Location(spark, temp_dir).uri

    def search_segment(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        blocks = (_Phrases.from_bytes(Folder(uri).read(file), window) for file in files)
        for columns in emit_matches(
            _Segment(pa.Table.from_batches(batches), slop), blocks
        ):
            yield pa.record_batch(
                {"segment": pa.repeat(key[0], len(columns["doc_no"])), **columns}
            )

    try:
        blocks_df = write_table(
            _write_query_blocks(items, window, block_bytes, uri), f"{temp_dir}/terms"
        )
        files = [
            row.file
            for row in collect_bounded(
                blocks_df.select("file"), MAX_QUERY_BLOCKS, "blocks of items"
            )
        ]
        postings_df = prefilter_by_key(
            index,
            blocks_df.selectExpr("explode(array_append(terms, NULL)) AS term"),
            "term",
        )
        return materialize(
            postings_df.groupBy("segment").applyInArrow(search_segment, schema)
        )
    finally:
        Location(spark, temp_dir).discard()


def _write_query_blocks(
    items: DataFrame, window: int, block_bytes: int, uri: str
) -> DataFrame:
    """Write query blocks to the shared directory and return each block's ``file`` and ``terms``.

    Files left by failed task attempts are not listed.
    """

    def write_block(block: pa.Table) -> pa.Table:
        phrases = _Phrases.of(block, window)
        file = f"blocks/{uuid.uuid4().hex}.arrow"
        Folder(uri).write_all({file: phrases.to_bytes()})
        return pa.table(
            {
                "file": [file],
                "terms": to_lists(phrases.terms, np.array([len(phrases.terms)])),
            }
        )

    texts_df = items.selectExpr(
        "string(item_id) AS item_id", "make_valid_utf8(text) AS text"
    ).filter("text != ''")
    (n_blocks,) = texts_df.selectExpr(
        f"coalesce(ceil(sum(octet_length(text)) / {block_bytes}), 1)"
    ).first()
    bucketed_df = sql.add(
        texts_df.distinct(), block=f"pmod(xxhash64(item_id, text), {n_blocks})"
    )
    return bucketed_df.groupBy("block").applyInArrow(
        write_block, "file string, terms array<string>"
    )


def _intersect_postings(
    postings: _Postings, phrases: _Phrases, slop: int
) -> Iterator[np.ndarray]:
    """Yield chunks of matches as arrays with three rows: window index, start and end.

    Candidate start positions come from each window's rarest term and are filtered by its other terms in order of
    increasing frequency. The terms of each remaining candidate are then matched in phrase order to find its end.
    """
    sizes = postings.sizes[phrases.windows]
    matchable_idx = np.flatnonzero(sizes.all(axis=1))
    windows = phrases.windows[matchable_idx]
    lengths = phrases.lengths[matchable_idx]
    sizes = sizes[matchable_idx]
    offsets_by_frequency = np.minimum(np.argsort(sizes, axis=1), lengths[:, None] - 1)
    for window, candidate_idx in enumerate_in_chunks(sizes.min(axis=1) * (slop + 1)):
        posting_idx, shift = np.divmod(candidate_idx, slop + 1)
        offset = offsets_by_frequency[window, 0]
        start = postings.nth(windows[window, offset], posting_idx) - offset - shift
        for offsets in offsets_by_frequency.T[1:]:
            offset = offsets[window]
            within_slop = (
                postings.next_from(windows[window, offset], start + offset)
                <= start + offset + slop
            )
            window = window[within_slop]
            start = start[within_slop]
        start = end = postings.next_from(windows[window, 0], start)
        for offset, terms in enumerate(windows[window].T):
            end = np.where(
                offset < lengths[window], postings.next_from(terms, end) + 1, end
            )
        yield np.stack([matchable_idx[window], start, end])[
            :, end - start <= lengths[window] + slop
        ]


def _deduplicate_sorted(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[is_run_start(values)]


def _enumerate_in_group_chunks(
    groups: np.ndarray, sizes: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Apply :func:`enumerate_items` in bounded chunks, never splitting a run of equal ``groups`` values."""
    bounds = np.append(np.flatnonzero(is_run_start(groups)), len(groups))
    for chunk in slice_by_size(
        np.diff(lengths_to_offsets(sizes)[bounds]), PAIRS_AT_ONCE
    ):
        parent_idx, local_idx = enumerate_items(
            sizes[bounds[chunk.start] : bounds[chunk.stop]]
        )
        yield bounds[chunk.start] + parent_idx, local_idx


def _merge_ranges(start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Merge overlapping ranges and return their starts and ends in sorted order."""
    order = np.argsort(start)
    start = start[order]
    max_end = np.maximum.accumulate(end[order])
    is_range_start = start >= np.append(0, max_end)[:-1]
    return np.stack([start[is_range_start], max_end[np.roll(is_range_start, -1)]])


def _group_by_document(
    doc_no: np.ndarray, item_ids: pa.Array, ranges: pa.Array
) -> dict:
    """Group either ``item_ids`` or ``ranges`` by the sorted ``doc_no``; the other array must be empty."""
    doc_no, counts = np.unique(doc_no, return_counts=True)
    list_columns = (
        to_lists(values, counts * bool(len(values))) for values in (item_ids, ranges)
    )
    return {"doc_no": doc_no, **dict(zip(("item_ids", "ranges"), list_columns))}
