import os
import random

import pytest
from tokenizers import Tokenizer, models, pre_tokenizers

from ledgerlift.llm.token_counts import PieceCounter, Vocabulary, count_tokens, read_vocabulary


def library_counter(vocabulary):
    """The tokenizers library's unigram model over the same pieces, with tokens for single bytes."""
    pieces = [("<unk>", min(vocabulary.scores.values())), *vocabulary.scores.items()]
    pieces += [(f"<0x{b:02X}>", min(vocabulary.scores.values())) for b in range(256)]
    tokenizer = Tokenizer(models.Unigram(pieces, 0, True))
    tokenizer.pre_tokenizer = pre_tokenizers.Metaspace("▁", prepend_scheme="always", split=True)
    return lambda text: len(tokenizer.encode(text).ids)


TIES = Vocabulary({"▁": -1.0, "a": -1.0, "b": -1.0, "ab": -2.0, "aba": -3.0, "▁a": -2.0, "ba": -2.0, "bab": -2.5, "cc": -1.5})


@pytest.mark.parametrize("letters", ["ab ", "abc é", "abc\n▁ 漢"])
def test_ties_and_unknown_characters(letters):
    counter, library, rng = PieceCounter(TIES), library_counter(TIES), random.Random(5)
    for _ in range(1500):
        text = "".join(rng.choices(letters, k=rng.randint(0, 14)))
        assert counter.text(text) == library(text), text


def test_public_vocabulary(docs):
    vocabulary = read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    library = library_counter(vocabulary)
    for row in count_tokens(docs, vocabulary).select("document.text", "n_tokens").collect():
        assert row.n_tokens == library(row.text or ""), row.text


def test_no_rows_and_no_vocabulary(no_docs):
    assert count_tokens(no_docs, TIES).count() == 0
    assert PieceCounter(Vocabulary({})).text("aé") == 6  # with the mark's three bytes
