"""Phrases whose words occur together more often than apart, for each language.

Phrases are counted by sorting. Every word of a text begins a suffix, cut off
after the longest phrase. Suffixes travel to the task that owns their first
word, where a multikey quicksort parts them by one word after the other: the
suffixes that are equal in their first words are the occurrences of a phrase.
Parts with too few suffixes are given up at once, so most of the text is never
sorted to the end.

Repeated suffixes are added up before they travel. The suffixes of very common
first words are dealt over several tasks, whose counts are summed.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from ledgerlift.llm.text_arrays import LOWER, byte_hashes, find_words, mixed, text_slices
from ledgerlift.session import stable

#: Text whose suffixes are added up together before they travel.
RUN_BYTES = 4 << 20
#: Suffixes that one task sorts, and those of one first word that stay together.
TASK_SUFFIXES, WORD_SUFFIXES = 1 << 20, 1 << 18
#: Common first words are found among every so many words.
SAMPLE = 64

_BREAKS = np.zeros(256, bool)
_BREAKS[list(b".,;:!?\n\x0b\x0c\r")] = True
_WORD = ~_BREAKS
_WORD[list(b" \t")] = False


class _Words:
    """The words of some texts: places in ``vocabulary``, the piece of text that each is in, and its row."""

    def __init__(self, data: np.ndarray, bounds: np.ndarray) -> None:
        data = LOWER[data]
        starts, ends, first = find_words(data, bounds, _WORD)
        self.row = np.repeat(np.arange(len(bounds) - 1), np.diff(first))
        self.piece = np.cumsum(_BREAKS[data])[starts] + self.row if len(starts) else starts
        cuts = np.concatenate([[0], np.cumsum(ends - starts)])
        self.words = pa.Array.from_buffers(pa.large_string(), len(starts), [None, pa.py_buffer(cuts), pa.py_buffer(data[_WORD[data]])])


def _runs(batches) -> Iterator[tuple[_Words, np.ndarray, pa.Array]]:
    """Words run by run, with the language of each as a place in an array of languages."""
    for batch in batches:
        langs = batch.column("lang").dictionary_encode()
        for first, end, data, bounds in text_slices(batch.column("text"), RUN_BYTES):
            words = _Words(data, bounds)
            yield words, langs.indices.to_numpy()[first:end].astype(np.int64)[words.row], langs.dictionary


def _groups(keys: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The order that sorts by ``keys``, none below 0, and where in it each set of equal keys begins."""
    packed, span = [], 1 << 63
    for key in keys:  # as many to an integer as fit
        size = int(key.max(initial=0)) + 1
        if span * size < 1 << 62:
            packed[-1], span = packed[-1] * size + key, span * size
        else:
            packed, span = [*packed, key.astype(np.int64)], size
    order = np.argsort(packed[0]) if len(packed) == 1 else np.lexsort(packed[::-1])
    new = np.zeros(len(order), bool)
    new[:1] = True
    for key in packed:
        key = key[order]
        new[1:] |= key[1:] != key[:-1]
    return order, np.flatnonzero(new)


def _word_counts(batches):
    """For each run and language the number of words, and the estimated counts of words found in a sample."""
    for words, lang, langs in _runs(batches):
        n = np.bincount(lang, minlength=len(langs))
        sample = words.words.take(pa.array(np.arange(0, len(lang), SAMPLE))).dictionary_encode()
        seen = np.bincount(sample.indices.to_numpy(), minlength=len(sample.dictionary)) * SAMPLE
        none = pa.nulls(len(langs), pa.string())
        yield pa.RecordBatch.from_pydict({"lang": langs, "word": none, "n": n})
        yield pa.RecordBatch.from_pydict({"lang": pa.nulls(len(seen), pa.string()), "word": sample.dictionary.cast(pa.string()), "n": seen})


def _suffixes(longest: int, shares: dict[str, int]):
    """Each run's distinct suffixes, in a row for each first word and language.

    The row holds the suffixes' counts, and the words after the first, each
    followed by a space; a word that the text no longer has is empty. ``part``
    is -1 unless the first word is dealt over several tasks.
    """

    def rows(batches):
        for words, lang, langs in _runs(batches):
            coded = words.words.dictionary_encode()
            places, dictionary = coded.indices.to_numpy().astype(np.int64), coded.dictionary
            n = len(places)
            columns = [places]
            for k in range(1, longest):  # -1 where the piece of text has ended
                later = np.full(n, -1)
                later[: max(0, n - k)] = np.where(words.piece[k:] == words.piece[: max(0, n - k)], places[k:], -1)
                columns.append(later)
            vocabulary = dictionary.cast(pa.large_binary())
            cuts = np.frombuffer(vocabulary.buffers()[1], np.int64)[: len(vocabulary) + 1]
            content = np.append(byte_hashes(np.frombuffer(vocabulary.buffers()[2] or b"", np.uint8), cuts[:-1], cuts[1:]), np.uint64(0))
            parts = np.ones(len(vocabulary), np.uint64)
            common = pc.index_in(dictionary, pa.array(shares, dictionary.type)).drop_null().to_numpy()
            parts[pc.is_in(dictionary, pa.array(shares, dictionary.type)).to_numpy(zero_copy_only=False)] = np.array([*shares.values(), 1], np.uint64)[common]
            parts = parts[places]
            tail = np.zeros(n, np.uint64)
            for column in columns[1:]:
                tail = mixed(tail + content[column])
            part = (tail % parts).astype(np.int64) if n else tail.astype(np.int64)
            order, starts = _groups([lang, places, part, *[column + 1 for column in columns[1:]]])
            first, counts = order[starts], np.diff(np.append(starts, n))
            lead = [x[first] for x in (lang, places, part)]
            new = np.flatnonzero(np.concatenate([[True], np.any([x[1:] != x[:-1] for x in lead], axis=0)])) if len(first) else first
            own, cuts = first[new], np.append(new, len(first))
            ended = np.stack([column[first] for column in columns[1:]], axis=1).ravel()
            spaced = pa.concat_arrays([pc.binary_join_element_wise(dictionary, pa.scalar("", dictionary.type), pa.scalar(" ", dictionary.type)), pa.array([" "], dictionary.type)])
            text = spaced.take(pa.array(np.where(ended < 0, len(dictionary), ended)))
            text_cuts = np.frombuffer(text.buffers()[1], np.int64)[: len(text) + 1][cuts * (longest - 1)] if len(text) else np.zeros(1, np.int64)
            words_of = dictionary.take(pa.array(places[own])).cast(pa.string())
            yield pa.RecordBatch.from_pydict({"lead": pc.binary_join_element_wise(words_of, langs.take(pa.array(lang[own])), " "), "part": pa.array(np.where(parts[own] > 1, part[own], -1), pa.int32()),
                                              "n": _binary(cuts * 4, counts.astype(np.int32)), "later": _binary(text_cuts, text.buffers()[2])})

    return rows


def _binary(cuts: np.ndarray, data) -> pa.Array:
    """``data`` cut into binary values."""
    return pa.Array.from_buffers(pa.binary(), len(cuts) - 1, [None, pa.py_buffer(cuts.astype(np.int32)), pa.py_buffer(data if data is not None else b"")])


def _data(column: pa.ChunkedArray, kind) -> tuple[np.ndarray, np.ndarray]:
    """The joined contents of binary values, and the length of each."""
    values = pa.concat_arrays(column.chunks)
    cuts = np.frombuffer(values.buffers()[1], np.int32)[values.offset : values.offset + len(values) + 1]
    return np.frombuffer(values.buffers()[2] or b"", np.uint8)[cuts[0] : cuts[-1]].view(kind), np.diff(cuts)


def equal_parts(columns: np.ndarray, weights: np.ndarray, least: list[int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Multikey three-way quicksort of rows given by column: the sets of rows that are equal in their first columns.

    For each set: its number of equal columns, one of its rows, and its weight.
    A set of rows that weighs less than ``least[d]`` is given up before it is
    parted by column ``d``. Values below 0 mark the end of a row. The first
    column comes grouped from the shuffle; from then on all sets are parted in
    step, each by a value of its own. ``columns`` is changed.
    """
    least, rng = np.array([*least, 0]), np.random.default_rng(0)
    for column, few in zip(columns, least):  # values that are too rare everywhere end a row
        if few > 1:
            column[np.bincount(column + 1, weights, 1)[column + 1] < few] = -1
    rows = np.flatnonzero(columns[0] >= 0)
    order, starts = _groups([columns[0][rows]])
    rows = rows[order]
    found = [[np.ones(len(starts), np.int64), rows[starts], np.add.reduceat(weights[rows], starts) if len(rows) else starts]]
    depth = np.ones(len(starts), np.int64)
    if len(columns) == 1:
        return tuple(found[0])
    while len(rows):
        sizes = np.diff(np.append(starts, len(rows)))
        own = np.repeat(np.arange(len(starts)), sizes)
        values = columns[depth[own], rows]
        pivot = values[starts + (rng.random(len(starts)) * sizes).astype(np.int64)]
        side = 3 * own + 1 + np.sign(values - pivot[own])  # before, equal, after
        members, weight = np.bincount(side, minlength=3 * len(starts)), np.bincount(side, weights[rows], 3 * len(starts)).astype(np.int64)
        place = np.empty(len(rows), np.int64)
        begin = np.cumsum(members) - members
        for k in range(3):
            here = np.flatnonzero(side % 3 == k)
            place[here] = begin[side[here]] + np.arange(len(here)) - (np.cumsum(members[k::3]) - members[k::3])[own[here]]
        rows = rows[_inverse(place)]
        equal = np.arange(len(members)) % 3 == 1
        depth = np.repeat(depth, 3) + equal
        ended = equal & (np.repeat(pivot, 3) < 0)
        good = equal & ~ended & (weight >= least[depth - 1])
        found.append([depth[good], rows[begin[good]], weight[good]])
        stay = (members > 0) & ~ended & (depth < len(columns)) & (weight >= least[depth])
        rows, starts, depth = rows[np.repeat(stay, members)], np.cumsum(members[stay]) - members[stay], depth[stay]
    return tuple(map(np.concatenate, zip(*found)))


def _inverse(place: np.ndarray) -> np.ndarray:
    out = np.empty_like(place)
    out[place] = np.arange(len(place))
    return out


def _sorted_counts(longest: int, least: int):
    """Counts of the phrases that begin with a task's first words; those of shared first words are partial."""

    def rows(batches):
        batches = list(batches)
        if not batches:
            return
        table = pa.Table.from_batches(batches)
        for shared in (False, True):
            own = table.filter(pc.equal(pc.greater_equal(table["part"], 0), shared))
            if not own.num_rows:
                continue
            weights, sizes = _data(own["n"], np.int32)
            sizes = sizes // 4
            text, _ = _data(own["later"], np.uint8)
            ends = np.flatnonzero(text == 32)
            cuts = np.concatenate([[0], ends - np.arange(len(ends))])
            words = pa.Array.from_buffers(pa.large_string(), len(ends), [None, pa.py_buffer(cuts), pa.py_buffer(text[text != 32])]).dictionary_encode()
            later = words.indices.to_numpy().reshape(-1, longest - 1).T.astype(np.int64)
            later[later == words.dictionary.index("").as_py()] = -1
            leads = pa.concat_arrays(own["lead"].chunks).dictionary_encode()
            columns = np.vstack([np.repeat(leads.indices.to_numpy(), sizes)[None], later]).astype(np.int64)
            few = [1] * (longest - 1) + [least] if shared else [least] * longest
            depth, row, n = equal_parts(columns, weights.astype(np.int64), few)
            names = pc.split_pattern(leads.dictionary, " ", max_splits=1)
            first_words, langs = pc.list_element(names, 0), pc.list_element(names, 1)
            lead = leads.indices.take(pa.array(np.searchsorted(np.cumsum(sizes), row, "right")))
            for k in range(1, longest + 1):
                here = depth == k
                said = [words.dictionary.take(pa.array(later[j - 2][row[here]])).cast(pa.string()) for j in range(2, k + 1)]
                first = lead.filter(pa.array(here))
                yield pa.RecordBatch.from_pydict({"lang": langs.take(first), "phrase": pc.binary_join_element_wise(first_words.take(first), *said, " "), "size": pa.array(depth[here], pa.int32()), "n": n[here]})

    return rows


def phrase_counts(docs: DataFrame, words: DataFrame, longest: int = 3, least: int = 10) -> DataFrame:
    """``lang``, ``phrase``, ``size`` and ``n`` of all phrases of 1 to ``longest`` words that occur ``least`` times.

    ``words`` are the sampled word counts of the same texts; they decide only
    how the work is dealt out. Words with over ``WORD_SUFFIXES`` occurrences come
    to the driver: at most one for each so many words of the corpus.
    """
    shares = {r[0]: -(-r[1] // WORD_SUFFIXES) for r in words.where("word is not null").where(F.col("n") > WORD_SUFFIXES).select("word", "n").collect()}
    tasks = 1 + (words.where("word is null").agg(F.sum("n")).first()[0] or 0) // TASK_SUFFIXES
    suffixes = docs.mapInArrow(_suffixes(longest, shares), "lead string, part int, n binary, later binary")
    sets = suffixes.repartition(tasks, "lead", "part").mapInArrow(_sorted_counts(longest, least), "lang string, phrase string, size int, n long")
    return sets.groupBy("lang", "phrase", "size").agg(F.sum("n").alias("n")).where(F.col("n") >= least)


def collocations(docs: DataFrame, longest: int = 3, least: int = 10, absorbed: int = 50, best: int = 2000, text: str = "text", lang: str = "lang") -> DataFrame:
    """The ``best`` phrases of 2 to ``longest`` words for each language.

    Columns: ``lang``, ``rank`` from 1, ``phrase``, its count ``a``, ``l`` and
    ``r`` of the parts before and after its weakest cut, all words ``n`` of the
    language, and ``score``, a million times ``a * a / (l * r)``, rounded down.
    The weakest cut has the lowest score. Ties go to the earliest cut, and
    between phrases to the higher count, then to the first in byte order. A
    phrase is left out if a longer one holds it in ``absorbed`` percent of its
    occurrences or more.

    Letters A to Z count as lower case, and no phrase crosses punctuation or a
    line's end. Texts of a missing language count as ``und``; missing and empty
    texts have no words; repeated rows count each time. An empty table gives no
    rows. Columns other than ``text`` and ``lang`` are ignored. A text of any
    length is read whole, as one run in memory. Scores are exact below 10**16
    occurrences.
    """
    docs = docs.select(F.col(text).alias("text"), F.coalesce(F.col(lang).cast("string"), F.lit("und")).alias("lang")).where("text is not null")
    words = stable(docs.mapInArrow(_word_counts, "lang string, word string, n long").groupBy("lang", "word").agg(F.sum("n").alias("n")), "word-counts")
    counts = stable(phrase_counts(docs, words, longest, least), "phrase-counts")
    candidates = counts.where("size > 1").select("lang", "phrase", "size", F.split("phrase", " ").alias("words"), F.col("n").alias("a"))
    inner = lambda size, start: F.array_join(F.slice("words", start, size), " ")

    def parts_of(size: int) -> Column:
        return F.array(*[F.struct(F.lit(k).alias("k"), inner(k, 1).alias("before"), inner(size - k, k + 1).alias("after")) for k in range(1, size)])

    by_size = lambda what, sizes: reduce(lambda rest, size: F.when(F.col("size") == size, what(size)).otherwise(rest), sizes, F.lit(None))
    cuts = candidates.select("lang", "phrase", "a", F.explode(by_size(parts_of, range(2, longest + 1))).alias("cut")).select("lang", "phrase", "a", "cut.*")
    for part, count in (("before", "l"), ("after", "r")):
        cuts = cuts.join(counts.select("lang", F.col("phrase").alias(part), F.col("n").alias(count)), ["lang", part])
    score = F.expr("(1000000BD * cast(a as decimal(16)) * cast(a as decimal(16))) div (cast(l as decimal(19)) * cast(r as decimal(19)))")
    scored = cuts.withColumn("score", score).groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    if longest > 2:
        held = lambda size: F.array(*[inner(k, s) for k in range(2, size) for s in range(1, size - k + 2)])
        longer = candidates.where("size > 2").select("lang", F.explode(by_size(held, range(3, longest + 1))).alias("phrase"), F.col("a").alias("longer"))
        longer = longer.groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
        scored = scored.join(longer, ["lang", "phrase"], "left").where(f"longer is null or 100 * longer < {absorbed} * a")
    order = W.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    top = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
    every = words.where("word is null").select("lang", "n")
    return top.join(every, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def phrases_by_language(spark, tables_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of two and three words in each language's documents."""
    return collocations(spark.read.parquet(f"{tables_dir}/documents.parquet"))
