"""Token counts of a unigram tokenizer without building its tokens.

An Aho-Corasick automaton lists every vocabulary piece that ends at each
character. Dynamic programming keeps only the best score and the number of
pieces up to there. Pieces never cross a space, so words are counted one by one
and each task counts a word once.
"""

from __future__ import annotations

import math
import os
from collections import Counter
from dataclasses import dataclass

import ahocorasick
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Stands for the space before a word.
MARK = "▁"
#: An unknown character scores this much less than the worst piece.
UNKNOWN_PENALTY = 10.0
#: Words that a task remembers before it starts afresh.
REMEMBERED_WORDS = 500_000


@dataclass
class Vocabulary:
    """Pieces with their log probabilities; unknown characters fall back to one token for each UTF-8 byte."""

    scores: dict[str, float]

    @property
    def unknown(self) -> float:
        return min(self.scores.values(), default=0.0) - UNKNOWN_PENALTY


def read_vocabulary(path: str) -> Vocabulary:
    """The pieces of a sentencepiece model file, without its control and byte pieces.

    Files of merge ranks have no probabilities: there, a piece's rank gives its
    log probability by Zipf's law.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    ids = [i for i in range(model.vocab_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
    scores = [model.get_score(i) for i in ids]
    if all(s == int(s) for s in scores):
        scores = [-math.log(2 + k) for k in range(len(ids))]
    return Vocabulary(dict(zip(map(model.id_to_piece, ids), scores)))


class PieceCounter:
    """Counts the pieces of the best segmentation."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.scores, self.unknown, self.known = vocabulary.scores, vocabulary.unknown, {}
        self.automaton = ahocorasick.Automaton()
        for piece, score in vocabulary.scores.items():
            self.automaton.add_word(piece, (len(piece), score))
        if len(self.automaton):
            self.automaton.make_automaton()

    def word(self, word: str) -> int:
        """The number of tokens of one word, its mark included.

        Of equal scores, the segmentation whose last piece is longest wins. An
        unknown character is a choice only where no piece of that one character
        exists.
        """
        n = len(word)
        best, count = [-math.inf] * (n + 1), [0] * (n + 1)
        best[0] = 0.0
        reached = 0
        matches = self.automaton.iter(word) if len(self.automaton) else ()
        for last, (size, score) in matches:  # by end, and the longest piece first
            end = last + 1
            while reached < last:  # ends that only an unknown character reaches
                reached += 1
                self._unknown(word, reached, best, count)
            start = end - size
            if size == 1 and best[start] == -math.inf:
                continue
            if best[start] + score > best[end]:
                best[end], count[end] = best[start] + score, count[start] + 1
        while reached < n:
            reached += 1
            self._unknown(word, reached, best, count)
        return count[n]

    def _unknown(self, word: str, end: int, best: list[float], count: list[int]) -> None:
        char = word[end - 1]
        if char not in self.scores and best[end - 1] + self.unknown > best[end]:
            best[end], count[end] = best[end - 1] + self.unknown, count[end - 1] + len(char.encode())

    def text(self, text: str | None) -> int:
        """The number of tokens of a text; a missing or empty one has none."""
        if not text:
            return 0
        words = text.replace(MARK, " ").split(" ")
        if len(self.known) > REMEMBERED_WORDS:
            self.known.clear()
        total = 0
        for word, times in Counter(words[1:] if not words[0] else words).items():
            tokens = self.known.get(word)
            if tokens is None:
                tokens = self.known[word] = self.word(MARK + word)
            total += tokens * times
        return total


def count_tokens(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Each row as the struct ``document``, with ``n_tokens``.

    Only ``text`` is looked at, all of it. Missing and empty texts have no
    tokens; with an empty vocabulary every character counts as its bytes.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def rows(batches):
        counter = PieceCounter(shared.value)
        for batch in batches:
            counts = [counter.text(t.as_py()) for t in batch.column("document").field("text")]
            yield pa.RecordBatch.from_arrays([batch.column("document"), pa.array(counts, pa.int64())], names=["document", "n_tokens"])

    packed = docs.select(F.struct("*").alias("document"))
    return packed.mapInArrow(rows, T.StructType([*packed.schema.fields, T.StructField("n_tokens", T.LongType())]))


def document_tokens(spark, tables_dir: str, model_file: str | None = None) -> DataFrame:
    """The number of tokens of every document. ``model_file`` defaults to the 32,000 pieces in ``TOKENIZER_DIR``."""
    path = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return count_tokens(docs, read_vocabulary(path)).select("document.doc_id", "n_tokens")
