"""Quality filtering by comparing each document with a statistical profile of its language.

Each text is summarized by two histograms: one of character classes, and one of words, with a bin for
each of the language's most common words and one for all others. Symbol-heavy text, all-caps text,
menus and keyword lists have a large Jensen-Shannon distance (range 0 to 1) from the language's profile.
Words are whitespace-delimited and case-sensitive.
"""

import unicodedata
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from crystal_screen.functions import sql
from crystal_screen.kernels.ragged import to_lists
from crystal_screen.llm.corpus import (
    COUNT_BATCH_BYTES,
    map_text_batches,
    share,
    sum_by_text,
    select_texts,
)
from crystal_screen.llm.words import (
    Words,
    make_byte_set,
    combine_hashes,
    to_code_points,
    is_in,
    split_long_texts,
    portions,
    is_run_start,
)
from crystal_screen.operators.ordering import top_per_group
from crystal_screen.storage import collect_bounded

N_COMMON_WORDS = 32
MAX_LANGUAGES = 10_000
CHARACTER_CLASSES = (
    "lower",
    "upper",
    "caseless",
    "digit",
    "space",
    "stop",
    "punctuation",
    "symbol",
    "other",
)

_NGRAM_BATCH_SIZE = 2**18
_SYMBOLS = "#*$%&|<>"
_STOP_PUNCTUATION = ".,"
# Keys are Unicode general categories or their one-letter major classes.
_CATEGORY_TO_CLASS = {
    "Ll": "lower",
    "Lu": "upper",
    "L": "caseless",
    "M": "caseless",
    "N": "digit",
    "P": "punctuation",
    "S": "symbol",
}
_COUNTS_SCHEMA = pa.schema(
    {"lang": pa.string(), "kind": pa.string(), "entry": pa.string(), "n": pa.int64()}
)
_RESULT_SCHEMA = """doc_id bigint, n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint,
    n_repeat_words bigint, base_failed boolean, kept boolean, reference_lang string,
    character_distance double, word_distance double"""


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for filtering out low-quality documents.

    A document fails the base rules if it has fewer than ``min_words`` words, or if more than
    ``repeat_percent`` percent of them are in repeated n-grams of ``repeat_window`` words. Otherwise the
    distance thresholds apply. Short texts have two safeguards: a histogram with too few samples is not
    checked, and each threshold is raised by ``noise_margin`` times the divergence expected from sampling
    noise. This includes the profile's own sampling noise, so low-resource languages are filtered leniently.
    """

    min_words: int = 20
    repeat_window: int = 8
    repeat_percent: int = 30
    character_distance: float = 0.26
    word_distance: float = 0.28
    min_judged_characters: int = 100
    min_judged_words: int = 50
    noise_margin: float = 1.5


@dataclass(frozen=True)
class LanguageProfile:
    """A language's counts per character class and per common word. The last word bin counts all other words."""

    class_counts: np.ndarray
    words: list[str]
    word_counts: np.ndarray


def fit_language_profiles(
    docs: DataFrame,
    thresholds: QualityThresholds = QualityThresholds(),
    n_common_words: int = N_COMMON_WORDS,
) -> dict[str, LanguageProfile]:
    """Fit a profile for each ``lang`` from all its documents that pass the base rules, with no minimum sample size.

    Rows with a null language are skipped, and empty input yields no profiles. Word frequency ties are broken
    by code point order, and duplicate rows are counted each time they occur.
    """

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches, COUNT_BATCH_BYTES):
            yield from _count_by_language(
                pa.concat_batches(
                    [
                        _filter_by_base_rules(sub_batch, thresholds)
                        for sub_batch in portions([batch])
                    ]
                )
            )

    texts = select_texts(docs, "string(lang) AS lang").filter("lang IS NOT NULL")
    partial_counts = texts.mapInArrow(
        count_partition, "lang string, kind string, entry string, n bigint"
    )
    counts = sql.aggregate(partial_counts, ["lang", "kind", "entry"], n="sum(n)")
    top_counts = top_per_group(
        counts,
        ["lang", "kind"],
        [desc("n"), "entry"],
        max(n_common_words, len(CHARACTER_CLASSES)),
    )
    language_stats = sql.aggregate(
        top_counts,
        ["lang"],
        n_words="sum(n) FILTER (WHERE kind = 'total')",
        classes="collect_list(struct(entry, n)) FILTER (WHERE kind = 'class')",
        words=f"sort_array(collect_list(struct(entry, n)) FILTER (WHERE kind = 'word' AND rank <= {n_common_words}))",
    )
    profiles = {}
    for lang, n_words, classes, words in sorted(
        collect_bounded(language_stats, MAX_LANGUAGES, "languages")
    ):
        class_counts = np.array([dict(classes)[name] for name in CHARACTER_CLASSES])
        words = dict(words)
        word_counts = np.array([*words.values(), n_words - sum(words.values())])
        profiles[lang] = LanguageProfile(class_counts, list(words), word_counts)
    return profiles


def evaluate_quality(
    docs: DataFrame,
    profiles: Mapping[str, LanguageProfile],
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Return quality metrics and a ``kept`` flag for every row, including rows with a null or duplicate id.

    ``word_chars`` counts code points in words, ``n_symbols`` the characters in ``#*$%&|<>``, ``n_dup_lines``
    the non-blank lines that duplicate an earlier line, and ``n_repeat_words`` the words in repeated n-grams.
    A document with a null ``lang`` is compared with the nearest profile, with ties broken by language name;
    ``reference_lang`` identifies the profile used. If a language has no profile, only the base rules apply.

    Null and empty texts get zero counts and null distances, and fail the base rules. Very long texts are
    processed in chunks without truncation; only one hash per word is retained across chunks. Other columns
    are ignored regardless of name, and empty input yields an empty result.
    """
    broadcast_profiles = share(docs.sparkSession, dict(sorted(profiles.items())))

    def evaluate_batch(batch: pa.RecordBatch) -> dict:
        metrics = _TextMetrics()
        comparison = _ProfileComparison(batch["lang"], broadcast_profiles.value)
        n_symbols = 0
        for chunk, words in metrics.read(batch["text"]):
            comparison.add(words)
            is_symbol = is_in(words.data, make_byte_set(_SYMBOLS.encode()))
            n_symbols += sum_by_text(is_symbol, pc.binary_length(chunk).to_numpy())
        (n_repeat_words, base_failed), class_counts = (
            metrics.base_rules(thresholds),
            metrics.classes,
        )
        nearest_lang, distances, is_outlier = comparison.verdicts(
            class_counts, thresholds
        )
        return {
            "doc_id": batch["doc_id"],
            "n_words": metrics.n_words,
            "word_chars": class_counts.sum(axis=1)
            - class_counts[:, CHARACTER_CLASSES.index("space")],
            "n_symbols": n_symbols,
            "n_dup_lines": [
                _count_duplicate_lines(text)
                for text in batch["text"].cast(pa.binary()).to_pylist()
            ],
            "n_repeat_words": n_repeat_words,
            "base_failed": base_failed,
            "kept": ~(base_failed | is_outlier),
            "reference_lang": pa.array(nearest_lang, pa.string()),
            "character_distance": pa.array(distances[0], mask=np.isinf(distances[0])),
            "word_distance": pa.array(distances[1], mask=np.isinf(distances[1])),
        }

    return map_text_batches(
        select_texts(docs, "string(lang) AS lang"), evaluate_batch, _RESULT_SCHEMA
    )


def jensen_shannon_distance(
    counts: np.ndarray, reference_counts: np.ndarray
) -> np.ndarray:
    """Return the base-2 Jensen-Shannon distance between each row of ``counts`` and ``reference_counts``."""

    def entropy(probs: np.ndarray) -> np.ndarray:
        return -(probs * np.log2(np.where(probs > 0, probs, 1))).sum(axis=-1)

    observed = counts / counts.sum(axis=1, keepdims=True)
    expected = reference_counts / reference_counts.sum()
    return np.sqrt(
        (
            entropy((observed + expected) / 2)
            - (entropy(observed) + entropy(expected)) / 2
        ).clip(0, 1)
    )


def _classify_character(character: str) -> str:
    if character.encode().isspace():
        return "space"
    if character in _SYMBOLS:
        return "symbol"
    if character in _STOP_PUNCTUATION:
        return "stop"
    category = unicodedata.category(character)
    return _CATEGORY_TO_CLASS.get(category) or _CATEGORY_TO_CLASS.get(
        category[0], "other"
    )


def _histograms(bin_ids: np.ndarray, lengths: np.ndarray, n_bins: int) -> np.ndarray:
    """Split ``bin_ids`` into consecutive segments of the given ``lengths`` and return one histogram row each."""
    flat_indices = np.repeat(np.arange(len(lengths)) * n_bins, lengths) + bin_ids
    return np.bincount(flat_indices, minlength=len(lengths) * n_bins).reshape(
        -1, n_bins
    )


def _count_character_classes(texts: pa.Array) -> np.ndarray:
    code_points, lengths = to_code_points(texts)
    class_lookup = np.bincount(code_points)
    distinct_points = np.flatnonzero(class_lookup)
    class_lookup[distinct_points] = [
        CHARACTER_CLASSES.index(_classify_character(chr(point)))
        for point in distinct_points
    ]
    return _histograms(class_lookup[code_points], lengths, len(CHARACTER_CLASSES))


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


class _TextMetrics:
    """Accumulates the base rule metrics and character class counts (``classes``) for a batch of texts."""

    def __init__(self):
        self.n_words = 0
        self.classes = 0
        self._hashes = []

    def read(self, texts: pa.Array) -> Iterator[tuple[pa.Array, Words]]:
        """Update the metrics chunk by chunk, yielding each chunk and its words."""
        for chunk in split_long_texts(texts):
            words = Words.of(chunk, lower=False)
            self.n_words += words.counts
            self.classes += _count_character_classes(chunk)
            self._hashes.append(
                combine_hashes(words.owners().view(np.uint64), words.hashes())
            )
            yield chunk, words

    def base_rules(
        self, thresholds: QualityThresholds
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's number of words in repeated n-grams, and whether it fails the base rules."""
        n_repeat_words = sum_by_text(
            _in_repeated_ngrams(np.concatenate(self._hashes), thresholds.repeat_window),
            self.n_words,
        )
        return n_repeat_words, (self.n_words < thresholds.min_words) | (
            100 * n_repeat_words > thresholds.repeat_percent * self.n_words
        )


def _in_repeated_ngrams(word_hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Return a mask of the words that are part of a repeated n-gram.

    N-grams are compared by 64-bit hash. Each word hash includes its text's index, so they do not match across texts.
    """
    ngram_hashes = np.zeros(max(len(word_hashes) - ngram_size + 1, 0), np.uint64)
    word_mask = np.zeros(len(word_hashes), bool)
    batches = [
        (start, ngram_hashes[start : start + _NGRAM_BATCH_SIZE])
        for start in range(0, len(ngram_hashes), _NGRAM_BATCH_SIZE)
    ]
    for start, batch in batches:
        for offset in range(start, start + ngram_size):
            batch[:] = combine_hashes(batch, word_hashes[offset : offset + len(batch)])
    duplicates = np.sort(ngram_hashes)
    duplicates = duplicates[~is_run_start(duplicates)]
    for start, batch in batches if len(duplicates) else ():
        is_duplicate = (
            duplicates.take(np.searchsorted(duplicates, batch), mode="clip") == batch
        )
        for offset in range(start, start + ngram_size):
            word_mask[offset : offset + len(batch)] |= is_duplicate
    return word_mask


def _filter_by_base_rules(
    batch: pa.RecordBatch, thresholds: QualityThresholds
) -> pa.RecordBatch:
    """Return ``lang``, ``words`` and character class counts (``classes``) for rows that pass the base rules."""
    metrics = _TextMetrics()
    word_strings = pa.concat_arrays(
        [words.strings() for _, words in metrics.read(batch["text"])]
    )
    class_counts = pa.FixedSizeListArray.from_arrays(
        metrics.classes.ravel(), len(CHARACTER_CLASSES)
    )
    columns = {
        "lang": batch["lang"],
        "words": to_lists(word_strings, metrics.n_words),
        "classes": class_counts,
    }
    return pa.record_batch(columns).filter(~metrics.base_rules(thresholds)[1])


def _count_by_language(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Yield the character class counts, per-word counts and total word count of each language."""
    for lang in batch["lang"].unique():
        lang_rows = batch.filter(pc.equal(batch["lang"], lang))
        words = lang_rows["words"].flatten()
        class_counts = (
            lang_rows["classes"].flatten().to_numpy().reshape(len(lang_rows), -1)
        )
        counts_by_kind = {
            "class": (CHARACTER_CLASSES, class_counts.sum(axis=0)),
            "word": words.value_counts().flatten(),
            "total": ([""], [len(words)]),
        }
        for kind, (entries, counts) in counts_by_kind.items():
            yield pa.record_batch(
                [
                    pa.repeat(lang, len(counts)),
                    pa.repeat(kind, len(counts)),
                    entries,
                    counts,
                ],
                _COUNTS_SCHEMA,
            )


class _ProfileComparison:
    """Accumulates common-word histograms for a batch of texts and compares them with each candidate profile."""

    def __init__(self, langs: pa.Array, profiles: Mapping[str, LanguageProfile]):
        self._references = profiles
        self._rows = {}
        self._common = {}
        for lang, profile in profiles.items():
            if len(rows := np.flatnonzero(pc.equal(langs, lang).fill_null(True))):
                self._rows[lang], self._common[lang] = rows, np.zeros(
                    (len(rows), len(profile.word_counts)), np.int64
                )

    def add(self, words: Words) -> None:
        word_lists = to_lists(words.strings(), words.counts)
        for lang, rows in self._rows.items():
            common_words = self._references[lang].words
            bin_ids = pc.index_in(
                word_lists.take(rows).flatten(), pa.array(common_words, pa.string())
            ).fill_null(len(common_words))
            self._common[lang] += _histograms(
                bin_ids.to_numpy(), words.counts[rows], len(common_words) + 1
            )

    def verdicts(
        self, class_counts: np.ndarray, thresholds: QualityThresholds
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each text's reference language, character and word distances, and whether either is too large."""

        def compare_histograms(
            counts: np.ndarray, expected: np.ndarray, threshold: float, min_samples: int
        ) -> tuple[np.ndarray, ...]:
            distance = jensen_shannon_distance(counts, expected)
            n_samples = counts.sum(axis=1)
            sampling_noise = (
                (len(expected) - 1)
                / (8 * np.log(2))
                * (1 / n_samples + 1 / expected.sum())
            )
            return distance, (n_samples >= min_samples) & (
                distance**2 > threshold**2 + thresholds.noise_margin * sampling_noise
            )

        nearest_lang = np.full(len(class_counts), None)
        distances = np.full((2, len(class_counts)), np.inf)
        is_outlier = np.zeros(len(class_counts), bool)
        for lang, word_counts in self._common.items():
            profile = self._references[lang]
            has_words = word_counts.any(axis=1)
            rows = self._rows[lang][has_words]
            word_counts = word_counts[has_words]
            char_distance, is_char_outlier = compare_histograms(
                class_counts[rows],
                profile.class_counts,
                thresholds.character_distance,
                thresholds.min_judged_characters,
            )
            word_distance, is_word_outlier = compare_histograms(
                word_counts,
                profile.word_counts,
                thresholds.word_distance,
                thresholds.min_judged_words,
            )
            is_nearer = char_distance + word_distance < distances[:, rows].sum(axis=0)
            rows = rows[is_nearer]
            nearest_lang[rows], is_outlier[rows] = (
                lang,
                (is_char_outlier | is_word_outlier)[is_nearer],
            )
            distances[:, rows] = char_distance[is_nearer], word_distance[is_nearer]
        return nearest_lang, distances, is_outlier
