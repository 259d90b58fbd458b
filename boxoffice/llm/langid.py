"""Language identification by prediction by partial matching over bytes."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxoffice.llm.tables import with_fields

#: Bytes of context that the trees look back at most.
ORDER = 3
#: Labelled documents of each language that training reads, about; the choice is by hash.
TRAINING_DOCS = 2000
#: Bytes scored at once, so that a very long text needs no more memory than a short one.
SLAB = 1 << 21
UNDETERMINED = "und"

_LETTER = r"\p{L}"


@dataclass(frozen=True)
class ContextTrees:
    """Frozen byte statistics: how often each byte followed each context, by language.

    ``grams`` holds ``ORDER`` context bytes and the byte after them in one integer, most recent
    byte lowest; ``counts`` has a column for each of ``languages``.
    """

    languages: tuple[str, ...]
    grams: np.ndarray
    counts: np.ndarray


def train_trees(labelled: DataFrame, docs_per_language: int = TRAINING_DOCS) -> ContextTrees:
    """Byte contexts of a bounded sample of ``labelled`` (``doc_id``, ``text``, ``lang``).

    Rows with a null or blank text or a null ``lang`` teach nothing. A language keeps about
    ``docs_per_language`` documents, chosen by hash of ``doc_id`` and text; their whole texts
    are read. Only summed counts reach the driver.
    """
    lang, text = F.col("lang").cast("string"), F.col("text").cast("string")
    rows = labelled.where(lang.isNotNull() & text.rlike(_LETTER)).select(
        lang.alias("lang"), F.lower(text).alias("text"), F.pmod(F.xxhash64("doc_id", text), F.lit(1_000_000)).alias("pick"))
    # One row a language.
    sizes = {r["lang"]: r["count"] for r in labelled.where(lang.isNotNull()).groupBy(lang.alias("lang")).count().collect()}
    share = F.lit(0)
    for name, n in sizes.items():
        share = F.when(F.col("lang") == name, min(1_000_000, 1_000_000 * docs_per_language // n)).otherwise(share)
    rows = rows.where(F.col("pick") < share)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = np.array(batch.column("lang").to_pylist())
            texts = batch.column("text").cast(pa.binary()).to_pylist()
            for lang in np.unique(langs):
                data, starts = _letters_and_gaps([t for t, at in zip(texts, langs) if at == lang])
                own = np.delete(_grams(data), _opening(starts))
                grams, counts = np.unique(own, return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([str(lang)] * len(grams)), pa.array(grams.astype(np.int64)), pa.array(counts)],
                    ["lang", "gram", "n"])

    found = rows.select("lang", "text").mapInArrow(run, "lang string, gram long, n long")
    table = found.groupBy("lang", "gram").agg(F.sum("n").alias("n")).toArrow().to_pandas()
    if not len(table):
        return ContextTrees((), np.zeros(0, np.int64), np.zeros((0, 0)))
    wide = table.pivot(index="gram", columns="lang", values="n").fillna(0)
    return ContextTrees(tuple(map(str, wide.columns)), wide.index.to_numpy(np.int64), wide.to_numpy(np.float64))


def identify_language(docs: DataFrame, trees: ContextTrees) -> DataFrame:
    """Most likely language of every whole ``text``, beside the columns that ``docs`` has.

    Adds ``lang_pred`` and ``score``: the language whose trees code the text in the fewest bits and
    its probability among all languages, each taken as equally likely before.
    A text that is null or has no letter gets ``und`` with score 0, as do all texts when there was
    nothing to learn from. Columns of the added names are replaced. Equal code lengths go to the first language in alphabetical order.
    Repeated rows give repeated result rows.
    """
    shared = docs.sparkSession.sparkContext.broadcast((trees.languages, trees.grams, trees.counts))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        languages, *counts = shared.value
        scorer = _Scorer(*counts) if languages else None
        for batch in batches:
            *kept, lowered, lettered = batch.columns
            texts = lowered.cast(pa.binary()).to_pylist()
            known = lettered.to_numpy(zero_copy_only=False).astype(bool) & bool(languages)
            names, scores = np.full(len(texts), UNDETERMINED, object), np.zeros(len(texts))
            if known.any():
                bits = np.concatenate([scorer.code_lengths(group) for group in _groups([t for t, ok in zip(texts, known) if ok])])
                gap = np.exp2(np.maximum(bits.min(axis=1, keepdims=True) - bits, -1000))
                names[known] = np.array(languages, object)[bits.argmin(axis=1)]
                scores[known] = 1 / gap.sum(axis=1)
            yield pa.RecordBatch.from_arrays([*kept, pa.array(names, pa.string()), pa.array(scores)], schema.names)

    text = F.col("text").cast("string")
    docs = docs.drop("lang_pred", "score")
    schema = with_fields(docs, lang_pred="string", score="double")
    rows = docs.select("*", F.lower(text).alias("lowered text"), F.coalesce(text.rlike(_LETTER), F.lit(False)).alias("has a letter"))
    return rows.mapInArrow(run, schema)


def _groups(texts: list[bytes]) -> Iterator[list[bytes]]:
    """The texts in groups of about ``SLAB`` bytes."""
    ends = np.cumsum([len(t) for t in texts]) // SLAB
    for at in np.split(np.arange(len(texts)), np.flatnonzero(np.diff(ends)) + 1):
        yield texts[at[0]:at[-1] + 1]


def _letters_and_gaps(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """All texts in one byte array and where each begins.

    ``ORDER`` blanks open every text, so that none is coded in the context of the one before it.
    Each later run of ASCII bytes that are not letters becomes one blank: digits, marks and
    layout weigh nothing.
    """
    opening = b" " * ORDER
    data = np.frombuffer(opening + opening.join(texts), np.uint8)
    starts = np.concatenate(([0], np.cumsum([len(t) + ORDER for t in texts])[:-1])).astype(np.int64)
    blank = _BLANK[data]
    keep = ~blank
    keep[1:] |= ~blank[:-1]
    keep[_opening(starts)] = True
    at = np.cumsum(np.add.reduceat(keep, starts, dtype=np.int64))
    at = np.concatenate(([0], at[:-1]))
    return np.where(blank[keep], np.uint8(32), data[keep]), at


def _opening(starts: np.ndarray) -> np.ndarray:
    """Places of the opening blanks, which give context and are not coded themselves."""
    return (starts[:, None] + np.arange(ORDER)).ravel()


_BLANK = np.array([b < 128 and not (97 <= b <= 122) for b in range(256)])


def _grams(data: np.ndarray) -> np.ndarray:
    """For each byte, the ``ORDER`` bytes before it and itself; blanks stand before the first."""
    padded = np.concatenate((np.full(ORDER, 32, np.uint8), data)).astype(np.int64)
    out = np.zeros(len(data), np.int64)
    for back in range(ORDER, -1, -1):
        out = out << 8 | padded[ORDER - back:len(padded) - back]
    return out


class _Scorer:
    """Code lengths by table look-up: the table has a row for each context seen in training."""

    def __init__(self, grams: np.ndarray, counts: np.ndarray):
        alphabet = np.unique(grams & 255)
        self.letter = np.full(256, len(alphabet), np.int64)  # bytes never seen share the last place
        self.letter[alphabet] = np.arange(len(alphabet))
        self.size = len(alphabet) + 1
        symbols = self.letter[grams & 255]
        # Order -1: every byte alike. Each longer context refines the row of its own suffix.
        rows = [np.full((1, self.size, counts.shape[1]), 1 / 256)]
        self.row = np.zeros(self.size ** ORDER, np.int32)
        codes = np.zeros(len(grams), np.int64)
        before, first = np.zeros(1, np.int64), 0
        suffixes = np.zeros(1, np.int64)
        for order in range(ORDER + 1):
            if order:
                codes = codes + self.letter[grams >> (8 * order) & 255] * self.size ** (order - 1)
            contexts, place = np.unique(codes, return_inverse=True)
            shorter = np.searchsorted(suffixes, contexts % self.size ** max(order - 1, 0))
            seen = np.zeros((len(contexts), self.size, counts.shape[1]))
            np.add.at(seen, (place, symbols), counts)
            rows.append(_refine(rows[-1][shorter], seen))
            first += len(before)
            # Later, longer contexts overwrite the rows of the shorter ones they extend.
            step = self.size ** order
            if order:
                table = self.row.reshape(-1, step)
                table[:, contexts] = np.arange(first, first + len(contexts), dtype=np.int32)
            else:
                self.row[:] = first
            before, suffixes = contexts, contexts
        self.bits = -np.log2(np.concatenate(rows)).astype(np.float32).reshape(-1, counts.shape[1])

    def code_lengths(self, texts: list[bytes]) -> np.ndarray:
        """Bits of each text under each language."""
        data, starts = _letters_and_gaps(texts)
        total = np.zeros((len(texts), self.bits.shape[1]))
        for at in range(0, len(data), SLAB):
            letters = self.letter[data[max(0, at - ORDER):at + SLAB]]
            if at == 0:
                letters = np.concatenate((np.full(ORDER, self.letter[32]), letters))
            context = sum(letters[ORDER - back:len(letters) - back] * self.size ** (back - 1) for back in range(1, ORDER + 1))
            bits = self.bits[self.row[context] * np.int64(self.size) + letters[ORDER:]]
            opening = _opening(starts) - at
            bits[opening[(opening >= 0) & (opening < len(bits))]] = 0
            first, last = np.searchsorted(starts, [at, at + len(bits)], "left")
            inside = starts[first:last] - at
            if not len(inside) or inside[0]:  # the slab begins inside an earlier text
                first, inside = first - 1, np.concatenate(([0], inside))
            total[first:last] += np.add.reduceat(bits, inside, axis=0, dtype=np.float64)
        return total


def _refine(shorter: np.ndarray, seen: np.ndarray) -> np.ndarray:
    """Chances of each byte after a context, from its counts and the chances after its suffix.

    A byte seen here gets its count's share. The escape, which weighs as much as the number of
    distinct bytes seen, is spread over the other bytes as after the suffix, bytes seen here
    excluded. A language that never met the context takes the suffix as it is.
    """
    kinds = (seen > 0).sum(axis=1, keepdims=True)
    total = seen.sum(axis=1, keepdims=True) + kinds
    unseen = np.where(seen > 0, 0, shorter)
    # The place of bytes never seen in training stands for single ones, so its mass may exceed what is listed.
    rest = np.maximum(unseen.sum(axis=1, keepdims=True), 1e-12)
    mixed = np.where(seen > 0, seen, kinds * unseen / rest) / np.maximum(total, 1)
    return np.maximum(np.where(kinds > 0, mixed, shorter), 1e-12)
