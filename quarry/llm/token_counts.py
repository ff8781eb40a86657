"""Token counts under a unigram vocabulary, without building the tokens.

An Aho-Corasick automaton finds every vocabulary piece in a word in one pass, and dynamic
programming carries the best score and the number of pieces that give it.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame

from quarry.llm import arrays

SPACE = "▁"
#: Below the lowest score of the vocabulary, the score of a character that no piece covers.
UNKNOWN_PENALTY = 10.0
#: Distinct words whose counts a task remembers at once.
REMEMBERED_WORDS = 500_000

_WORDS = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")


def read_vocabulary(path: str) -> tuple[dict[str, float], bool]:
    """Pieces with their scores, and whether unknown characters become byte tokens.

    ``path`` names a SentencePiece model file; the scores of any kind of model are taken as
    unigram scores. Control, unknown and byte pieces never match text."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    ids = range(model.get_piece_size())
    pieces = {model.id_to_piece(i): model.get_score(i) for i in ids if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))}
    return pieces, any(model.is_byte(i) for i in ids)


class Counter(dict):
    """Tokens of each word, worked out when a word is first looked up."""

    def __init__(self, pieces: dict[str, float], byte_fallback: bool):
        super().__init__()
        crossing = next((p for p in pieces if SPACE in p.lstrip(SPACE)), None)
        if crossing:
            raise ValueError(f"piece {crossing!r} spans two words; texts can't be counted word by word")
        self.matches = ahocorasick.Automaton()
        for piece, score in pieces.items():
            self.matches.add_word(piece, (len(piece), score))
        self.matches.make_automaton()
        self.letters = frozenset(p for p in pieces if len(p) == 1)
        self.unknown = min(pieces.values()) - UNKNOWN_PENALTY
        self.byte_fallback = byte_fallback

    def _matches(self, word: str) -> Iterator[tuple[int, tuple[int, float]]]:
        """All pieces in the word by end, longest first; last a character that is no piece itself."""
        found: list[list[tuple[int, float]]] = [[] for _ in word]
        for end, piece in self.matches.iter(word):
            found[end].append(piece)
        for end, pieces in enumerate(found):
            yield from ((end, piece) for piece in pieces)
            if word[end] not in self.letters:
                yield end, (1, self.unknown)

    def __missing__(self, word: str) -> int:
        """Tokens on the best path over the word.

        Pieces that end at one place come from the longest to the shortest, and only a better
        score replaces a path; so of equal scores the longer last piece wins, as in the tokenizers."""
        # Place -1, the last one, is the start of the word.
        scores, counts = [-math.inf] * len(word) + [0.0], [0] * (len(word) + 1)
        if self.letters.issuperset(word):
            for end, (length, score) in self.matches.iter(word):
                if (reached := scores[end - length] + score) > scores[end]:
                    scores[end] = reached
                    counts[end] = counts[end - length] + 1
        else:
            unknown = [False] * (len(word) + 1)
            for end, (length, score) in self._matches(word):
                if (reached := scores[end - length] + score) > scores[end]:
                    scores[end] = reached
                    unknown[end] = length == 1 and word[end] not in self.letters
                    # An unknown character is as many tokens as bytes, or a run of them one token.
                    added = 1 if not unknown[end] else len(word[end].encode()) if self.byte_fallback else not unknown[end - length]
                    counts[end] = counts[end - length] + added
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        self[word] = found = counts[len(word) - 1]
        return found

    def count(self, text: str) -> int:
        """Tokens of a text, which the tokenizer begins with one more space unless it is empty."""
        return sum(map(self.__getitem__, _WORDS.findall(SPACE + text.replace(" ", SPACE)))) if text else 0


def count_tokens(docs: DataFrame, vocabulary: tuple[dict[str, float], bool]) -> DataFrame:
    """``docs`` without its text, with ``n_tokens``. Null and empty texts have none.

    The vocabulary is the only thing sent to the tasks. An ``n_tokens`` column of ``docs`` is replaced."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    carried = [c for c in docs.columns if c not in ("text", "n_tokens")]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = Counter(*shared.value)
        for batch in arrays.slices(batches):
            counts = [counter.count(t or "") for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in carried), pa.array(counts, pa.int64())], names=[*carried, "n_tokens"])

    fields = "".join(f"`{c}` {docs.schema[c].dataType.simpleString()}, " for c in carried)
    return docs.select(*carried, "text").mapInArrow(count, fields + "n_tokens long")
