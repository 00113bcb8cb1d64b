"""Counts the tokens of whole texts under a unigram vocabulary, without building the tokens."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .textarrays import byte_set, find_words, pieces, span_hashes

SPACE = byte_set((0x20, 0x20))
MARK = "▁"  # how vocabularies write a space
CACHE_WORDS = 1_000_000
_counted: dict[int, dict[int, int]] = {}  # per vocabulary, kept while a Python worker lives


@dataclass(frozen=True)
class Vocabulary:
    """Pieces with their scores; ``by_bytes`` spells unknown characters as one token for each byte."""

    pieces: tuple[tuple[str, float], ...]
    by_bytes: bool = True

    def __post_init__(self):
        if any(MARK in piece.lstrip(MARK) for piece, _ in self.pieces):
            raise ValueError("a piece spans a word boundary, so words can't be counted alone")


def read_vocabulary(path: str) -> Vocabulary:
    """The ordinary pieces of a sentencepiece model file."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    special = (model.is_control, model.is_unknown, model.is_unused, model.is_byte)
    ids = [i for i in range(model.get_piece_size()) if not any(test(i) for test in special)]
    by_bytes = any(model.is_byte(i) for i in range(model.get_piece_size()))
    return Vocabulary(tuple((model.id_to_piece(i), model.get_score(i)) for i in ids), by_bytes)


class PieceCounter:
    """Count-only Viterbi search: the number of pieces on the best path through a word."""

    def __init__(self, vocabulary: Vocabulary):
        import ahocorasick

        self.matches = ahocorasick.Automaton()
        for piece, score in vocabulary.pieces:
            self.matches.add_word(piece, (len(piece), score))
        self.matches.make_automaton()
        self.characters = frozenset(piece for piece, _ in vocabulary.pieces if len(piece) == 1)
        self.unknown = min(score for _, score in vocabulary.pieces) - 10
        self.by_bytes = vocabulary.by_bytes

    def count(self, word: str) -> int:
        """Pieces of the segmentation with the highest total score.

        Of equal totals the one whose last piece is longest wins at each
        character, as in the common tokenizers.  A character that is no piece
        is unknown; neighbouring unknown ones are one token, unless spelled
        by bytes.
        """
        size = len(word)
        best = [0.0] + [float("-inf")] * size
        count = [0] * (size + 1)
        if not self.characters.issuperset(word):
            return self._count_with_unknown(word, best, count)
        # Matches come by their end, the longest first, so a later one must be better to win.
        for end, (length, score) in self.matches.iter(word):
            total = best[end + 1 - length] + score
            if total > best[end + 1]:
                best[end + 1] = total
                count[end + 1] = count[end + 1 - length] + 1
        return count[size]

    def _count_with_unknown(self, word: str, best: list[float], count: list[int]) -> int:
        ending: list[list[tuple[int, float]]] = [[] for _ in best]
        for end, match in self.matches.iter(word):
            ending[end + 1].append(match)
        last_unknown = 0
        for end, character in enumerate(word, 1):
            for length, score in ending[end]:
                if best[end - length] + score > best[end]:
                    best[end], count[end] = best[end - length] + score, count[end - length] + 1
            if character not in self.characters and best[end - 1] + self.unknown > best[end]:
                best[end] = best[end - 1] + self.unknown
                joined = last_unknown == end - 1 > 0
                count[end] = count[end - 1] + (len(character.encode()) if self.by_bytes else 1 - joined)
                last_unknown = end
        return count[-1]


def count_tokens(texts: pa.Array, counter: PieceCounter, known: dict[int, int]) -> np.ndarray:
    """Tokens of each text; ``known`` keeps the counts of words met before, by hash.

    No piece crosses from a word into the space before the next, so a text
    splits there into words that are counted alone.
    """
    filled = pc.fill_null(texts, "").cast(pa.large_string())
    empty = np.asarray(pc.equal(pc.binary_length(filled), 0))
    spaced = pc.binary_join_element_wise(pa.scalar(" ", pa.large_string()), filled, pa.scalar("", pa.large_string()))
    out = []
    for piece in pieces(spaced):
        words = find_words(piece, SPACE)
        # A word starts with the spaces before it; spaces at the end of a text are a word of their own.
        starts = np.concatenate([words.ends, piece.offsets[:-1]])
        starts = np.unique(starts[starts < len(piece.data)])
        ends = np.append(starts[1:], len(piece.data))
        hashes, first, place = np.unique(span_hashes(piece.data, starts, ends), return_index=True, return_inverse=True)
        counts = np.empty(len(hashes), dtype=np.int64)
        if len(known) > CACHE_WORDS:
            known.clear()
        for i, (h, start, end) in enumerate(zip(hashes.tolist(), starts[first].tolist(), ends[first].tolist(), strict=True)):
            found = known.get(h)
            if found is None:
                found = known[h] = counter.count(piece.data[start:end].tobytes().decode().replace(" ", MARK))
            counts[i] = found
        sums = np.concatenate([[0], np.cumsum(counts[place])])
        bounds = np.searchsorted(starts, piece.offsets)
        out.append(sums[bounds[1:]] - sums[bounds[:-1]])
    return np.where(empty, 0, np.concatenate(out or [np.zeros(0, np.int64)]))


def with_token_counts(docs: DataFrame, vocabulary: Vocabulary, text_col: str = "text", count_col: str = "n_tokens") -> DataFrame:
    """Add the number of tokens of each whole text, replacing an input column of that name.

    Spaces are kept and one is put before the text, as the vocabulary's
    tokenizer does.  An empty or null text has no tokens.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    @F.arrow_udf("bigint")
    def count(texts: pa.Array) -> pa.Array:
        key = hash(shared.value)
        if key not in _counted:
            _counted.clear()
            _counted[key] = {}
        return pa.array(count_tokens(texts, _counter(shared.value), _counted[key]))

    return docs.withColumn(count_col, count(F.col(text_col).cast("string")))


_counters: dict[int, PieceCounter] = {}


def _counter(vocabulary: Vocabulary) -> PieceCounter:
    key = hash(vocabulary)
    if key not in _counters:
        _counters.clear()
        _counters[key] = PieceCounter(vocabulary)
    return _counters[key]
