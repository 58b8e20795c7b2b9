"""Score texts with a class-based bigram language model (Brown et al., 1992).

A token's probability is P(class | previous class) * P(token | class). Texts are split on whitespace,
with A to Z lower-cased, and terminated by one end token. Both factors use add-0.5 smoothing,
and the ``RARE`` class reserves one such pseudocount for unseen words.

Counts cover the full training corpus, and the exchange algorithm assigns every word a class. The vocabulary stays
a DataFrame: its most frequent words are looked up in a size-limited broadcast, and occurrences of all other words
are joined against it. The broadcast size does not affect classes or scores.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from crystal_screen.functions import sql
from crystal_screen.kernels.ragged import to_lists, to_structs
from crystal_screen.llm.corpus import (
    map_text_batches,
    pack_runs,
    share,
    sum_by_text,
    select_texts,
    unpack_runs,
    word_counts,
)
from crystal_screen.llm.exchange import END, FIRST_WORD, RARE
from crystal_screen.llm.word_classes import (
    ClusteringSettings,
    Tiling,
    classify,
    count_bigrams,
)
from crystal_screen.llm.words import extract_words
from crystal_screen.operators.ordering import with_positions
from crystal_screen.operators.skew import salted_join
from crystal_screen.storage import materialize, scratch_tables

SMOOTHING_PRIOR = 0.5
# A broadcast entry holds a word of at most this many bytes, plus its numeric fields.
_MAX_BROADCAST_WORD_LENGTH = 100
_ENTRY_BYTES = 128
_LOOKUP_BYTES = 2**22
_NOT_BROADCAST = -1
_UNMATCHED_WORDS_SCHEMA = "others array<struct<word string, before int, after int>>"


@dataclass(frozen=True)
class ClassModel:
    """A trained model: the vocabulary (``words``), class bigram counts (``pairs``) and class sizes (``members``).

    The vocabulary has the columns ``word``, ``n`` (count), ``number`` (ID in descending count order) and ``class_no``.
    Class sizes include the end token and the unseen-word token.
    """

    words: DataFrame
    pairs: np.ndarray
    members: np.ndarray

    @property
    def n_tokens(self) -> int:
        return int(self.pairs.sum())

    @property
    def n_distinct(self) -> int:
        return int(self.members.sum()) - FIRST_WORD + (self.n_tokens > 0)

    def log_steps(self) -> np.ndarray:
        """Return, per class pair, the term to add to log10(count + ``SMOOTHING_PRIOR``) for a token's log10 probability."""
        smoothed = self.pairs + SMOOTHING_PRIOR
        class_totals = self.pairs.sum(axis=0) + SMOOTHING_PRIOR * self.members.clip(1)
        return np.log10(
            smoothed
            / smoothed[:, self.members > 0].sum(axis=1, keepdims=True)
            / class_totals
        )


def train_class_model(
    docs: DataFrame, settings: ClusteringSettings = ClusteringSettings()
) -> ClassModel:
    """Train on every text in full, including duplicates. A null or empty text counts as one end token.

    Frequency ties are broken in code point order. If several classes give the same gain, a word keeps its current
    class if that is one of them, and otherwise takes the first. With empty input, every word is unseen. Extra
    columns are ignored regardless of their names, and the result does not depend on partitioning.
    """
    texts = select_texts(docs).select("text")
    with scratch_tables() as store:
        ranked_words = with_positions(
            store(sql.add(word_counts(texts), rarity="-n")),
            [],
            ["rarity", "word"],
            store,
        )
        vocabulary = ranked_words.selectExpr(
            "word", "n", f"position + {FIRST_WORD} AS number"
        )
        broadcast_vocab, join_vocab = _split_vocabulary(
            vocabulary, settings.broadcast_bytes
        )
        broadcast = share(
            docs.sparkSession,
            (
                broadcast_vocab["word"].combine_chunks(),
                _build_value_lookup(broadcast_vocab["number"]),
            ),
        )

        def encode_batch(batch: pa.RecordBatch) -> dict:
            _, token_ids, lengths, unmatched = _look_up_tokens(
                batch["text"], *broadcast.value
            )
            return {"tokens": pack_runs(token_ids, lengths), "others": unmatched}

        corpus = store(
            _with_row_no(
                map_text_batches(
                    texts,
                    encode_batch,
                    f"tokens binary, {_UNMATCHED_WORDS_SCHEMA}",
                    _LOOKUP_BYTES,
                )
            )
        )
        n_words, n_occurrences = vocabulary.selectExpr(
            "count(*)", "coalesce(sum(n), 0)"
        ).first()
        tiling = Tiling(FIRST_WORD + n_words, n_occurrences + corpus.count(), settings)
        joined = _join_unmatched_words(corpus, join_vocab, "number").select(
            "before", "own", "after"
        )
        bigrams = count_bigrams(corpus.select("tokens"), _broadcast_bigrams, tiling)
        classes, pair_counts = classify(
            bigrams.union(count_bigrams(joined, _joined_bigrams, tiling)), tiling
        )
        words = materialize(
            vocabulary.join(classes, "number").select("word", "n", "number", "class_no")
        )
    class_sizes = np.bincount([END, RARE], minlength=settings.n_classes)
    for class_no, count in words.groupBy("class_no").count().collect():
        class_sizes[class_no] += count
    return ClassModel(words, pair_counts, class_sizes)


def score_texts(
    docs: DataFrame,
    model: ClassModel,
    broadcast_bytes: int = ClusteringSettings.broadcast_bytes,
) -> DataFrame:
    """Score every input row, including those with null or duplicate IDs. A null or empty text counts as one end token.

    ``score`` is the log10 probability of the untruncated text, and ``perplexity`` is the inverse geometric mean of
    its token probabilities. ``unigram_score`` is the score without classes or context, and ``n_known`` is how many of
    the ``n_tokens`` were seen in training. Extra columns are ignored regardless of their names, and empty input gives
    an empty result. Only occurrences of non-broadcast words are shuffled.
    """
    broadcast_vocab, join_vocab = _split_vocabulary(model.words, broadcast_bytes)
    counts = np.append([model.pairs[END].sum(), 0], broadcast_vocab["n"].to_numpy())
    broadcast = share(
        docs.sparkSession,
        (
            broadcast_vocab["word"].combine_chunks(),
            _build_value_lookup(broadcast_vocab["class_no"]),
            counts,
        ),
    )
    # Transitions to or from a non-broadcast word are added after the join; until then they index a zero-padded last row and column.
    log_transitions = np.pad(model.log_steps(), (0, 1))

    def score_broadcast_words(batch: pa.RecordBatch) -> dict:
        *lexicon, token_counts = broadcast.value
        indices, classes, lengths, unmatched = _look_up_tokens(batch["text"], *lexicon)
        return {
            "doc_id": batch["doc_id"],
            "n_tokens": lengths,
            "n_known": sum_by_text((token_counts > 0)[indices], lengths),
            "log_counts": sum_by_text(
                np.log10(token_counts + SMOOTHING_PRIOR)[indices], lengths
            ),
            "log_steps": sum_by_text(
                log_transitions[np.roll(classes, 1), classes], lengths
            ),
            "others": unmatched,
        }

    def build_transition_expr(from_col: str, to_col: str) -> str:
        table = sql.constant(log_transitions.ravel().tolist(), "array<double>")
        width = len(log_transitions)
        return f"{table}[pmod({from_col}, {width}) * {width} + pmod({to_col}, {width})]"

    schema = f"doc_id bigint, n_tokens bigint, n_known bigint, log_counts double, log_steps double, {_UNMATCHED_WORDS_SCHEMA}"
    partial_scores = materialize(
        _with_row_no(
            map_text_batches(
                select_texts(docs), score_broadcast_words, schema, _LOOKUP_BYTES
            )
        )
    )
    unmatched_scores = sql.aggregate(
        _join_unmatched_words(
            partial_scores, join_vocab, f"coalesce(class_no, {RARE})"
        ),
        ["row_no"],
        n_seen="count(n)",
        more_counts=f"sum(log10(1 + n / {SMOOTHING_PRIOR}D))",
        more_steps=f"sum({build_transition_expr('before', 'own')} + {build_transition_expr('own', 'after')})",
    )
    total_scores = sql.add(
        partial_scores.join(unmatched_scores, "row_no", "left"),
        log_counts="log_counts + coalesce(more_counts, 0)",
        log_steps="log_steps + coalesce(more_steps, 0)",
    )
    log_total = np.log10(model.n_tokens + SMOOTHING_PRIOR * (model.n_distinct + 1))
    return total_scores.selectExpr(
        "doc_id",
        "n_tokens",
        "n_known + coalesce(n_seen, 0) AS n_known",
        f"log_counts - n_tokens * {sql.double(log_total)} AS unigram_score",
        "log_counts + log_steps AS score",
        "pow(10, -(log_counts + log_steps) / n_tokens) AS perplexity",
    )


def _split_vocabulary(
    vocabulary: DataFrame, broadcast_bytes: int
) -> tuple[pa.Table, DataFrame]:
    """Split the vocabulary into an Arrow table guaranteed to fit in the broadcast and a DataFrame of the rest."""
    max_entries = broadcast_bytes // _ENTRY_BYTES
    broadcast_filter = f"number < {FIRST_WORD + max_entries} AND octet_length(word) <= {_MAX_BROADCAST_WORD_LENGTH}"
    return vocabulary.filter(broadcast_filter).toArrow(), vocabulary.filter(
        f"NOT ({broadcast_filter})"
    )


def _build_value_lookup(values: pa.ChunkedArray) -> np.ndarray:
    """Prepend entries for the end token and non-broadcast words to the IDs or classes of the broadcast words."""
    return np.append([END, _NOT_BROADCAST], values.to_numpy()).astype(np.int32)


def _look_up_tokens(
    texts: pa.Array, broadcast_words: pa.StringArray, value_lookup: np.ndarray
) -> tuple:
    """Return each token's lookup index and value, and each text's token count and unmatched words.

    Unmatched words carry the values of their neighbouring tokens. Every text is terminated by the end token,
    which therefore also precedes the first word of the next text.
    """
    words, counts = extract_words(texts)
    matches = pc.index_in(words, broadcast_words)
    indices = np.insert(
        matches.fill_null(-1).to_numpy() + FIRST_WORD, counts.cumsum(), END
    )
    values = value_lookup[indices]
    unmatched_idx = np.flatnonzero(values == _NOT_BROADCAST)
    unmatched = to_structs(
        word=words.filter(matches.is_null()),
        before=values[unmatched_idx - 1],
        after=values[unmatched_idx + 1],
    )
    return (
        indices,
        values,
        counts + 1,
        to_lists(unmatched, sum_by_text(values == _NOT_BROADCAST, counts + 1)),
    )


def _with_row_no(df: DataFrame) -> DataFrame:
    return sql.add(df, row_no="monotonically_increasing_id()")


def _join_unmatched_words(
    df: DataFrame, join_vocab: DataFrame, value_expr: str
) -> DataFrame:
    """Return each unmatched word occurrence with its ``own`` value, the one ``before``, and the one ``after`` if broadcast."""
    occurrences = df.selectExpr("row_no", "posexplode(others) AS (nth, other)").select(
        "row_no", "nth", "other.*"
    )
    joined = sql.add(salted_join(occurrences, join_vocab, ["word"]), own=value_expr)
    return sql.add(
        joined,
        before=f"if(before = {_NOT_BROADCAST}, lag(own) OVER (PARTITION BY row_no ORDER BY nth), before)",
    )


def _broadcast_bigrams(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    second = unpack_runs(batch["tokens"], np.int32)
    first = np.roll(second, 1)
    both_broadcast = (first != _NOT_BROADCAST) & (second != _NOT_BROADCAST)
    return first[both_broadcast], second[both_broadcast]


def _joined_bigrams(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    prev_ids, token_ids, next_ids = (column.to_numpy() for column in batch.columns)
    return np.append(prev_ids, token_ids[next_ids != _NOT_BROADCAST]), np.append(
        token_ids, next_ids[next_ids != _NOT_BROADCAST]
    )
