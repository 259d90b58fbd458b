"""Scoring texts with a class-based bigram model whose word classes come from exchange clustering."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import compress, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxoffice.llm.tables import stored

#: Word classes found by clustering, besides one for the end of a text.
CLASSES = 64
#: Most frequent words, which are exchanged between classes one at a time. Every other word joins
#: the class that fits its neighbours among them best.
EXCHANGED_WORDS = 2048
#: Words whose counts and classes every task holds; those of all others are looked up by a join.
LISTED_WORDS = 200_000
#: Weight of the overall class shares in the share of each class after another.
SMOOTHING = 20.0
SWEEPS = 6
#: Words whose neighbours a task gathers before it hands them on.
SLAB = 1 << 20


@dataclass(frozen=True)
class ClassModel:
    """Counts of all training tokens and the class model built from them.

    ``words`` is the table of all words (``word`` as bytes, ``c``, ``class``); ``listed`` are the most
    frequent of them with their ``counts`` and ``classes``. ``moves`` has log10 of the chance of each class
    after each other, the end of a text being class ``CLASSES``, and ``places`` log10 of the add-one
    places in each class. Words not met in training count as one more word of class ``unseen``.
    """

    words: DataFrame
    listed: list[bytes]
    counts: np.ndarray
    classes: np.ndarray
    moves: np.ndarray
    places: np.ndarray
    unseen: int
    tokens: int
    distinct: int
    texts: int


_END = CLASSES
#: In a path of classes, a word that is not listed.
_OPEN = 255


def train_class_model(texts: DataFrame) -> ClassModel:
    """Model of all whole texts (column ``text``; null counts as empty).

    A-Z are lower-cased, words are separated by ASCII white space, and each text ends with one more
    token. Every count covers all texts and every word gets a class; only the most frequent words reach the driver.
    """
    spark = texts.sparkSession
    texts = texts.select(F.col("text").cast("string").alias("text"))
    counted = stored(texts.mapInArrow(_count_words, "word binary, c long").groupBy("word").agg(F.sum("c").alias("c")), "word-counts")
    ends = texts.count()
    tokens, distinct = counted.agg(F.coalesce(F.sum("c"), F.lit(0)), F.count("*")).first()

    # Frequent words first: exchange them between classes by how often they stand side by side.
    top = counted.orderBy(F.desc("c"), "word").limit(EXCHANGED_WORDS).toArrow()
    frequent = top["word"].to_pylist()
    pairs = _pair_counts(texts, frequent).astype(np.float64)
    classes = exchange_clustering(pairs, CLASSES)
    exchanged = spark.createDataFrame(list(zip(frequent, top["c"].to_pylist(), classes.tolist())), "word binary, c long, class int")

    # Then give each further word the class that explains its clustered neighbours best.
    others = _with_best_class(_neighbours(texts, frequent, classes), _class_pairs(pairs, classes, CLASSES))
    words = stored(exchanged.union(others), "word-classes")
    places, singles = np.zeros(CLASSES + 1), np.zeros(CLASSES)
    for r in words.groupBy("class").agg((F.sum("c") + F.count("*")).alias("places"), F.count_if(F.col("c") == 1).alias("singles")).collect():
        places[r["class"]], singles[r["class"]] = r["places"], r["singles"]
    unseen = int(singles.argmax())  # new words come where words seen once do
    places[unseen] += 1
    places[_END] = 1

    top = words.orderBy(F.desc("c"), "word").limit(LISTED_WORDS).toArrow()
    listed, counts, classes = top["word"].to_pylist(), top["c"].to_numpy(), top["class"].to_numpy()
    moves = _moves(_class_paths(texts.withColumn("doc_id", F.lit(None).cast("long")), words, listed, counts, classes, unseen))
    share = moves.sum(axis=0) + 1
    chance = (moves + SMOOTHING * share / share.sum()) / (moves.sum(axis=1, keepdims=True) + SMOOTHING)
    return ClassModel(words, listed, counts, classes, np.log10(chance), np.log10(np.maximum(places, 1)), unseen,
                      int(tokens) + ends, int(distinct) + (ends > 0), ends)


def score_texts(docs: DataFrame, model: ClassModel) -> DataFrame:
    """log10 probability of every whole text under the class model and under single words.

    Returns ``doc_id``, ``n_tokens`` (the end included), ``n_known`` (tokens met in training),
    ``base_score`` (add-one shares of single words) and ``score``. A null text is scored as an
    empty one. Repeated rows give repeated result rows.
    """
    moves, places = model.moves, model.places
    end_base, base_places = np.log10(model.texts + 1), np.log10(model.tokens + model.distinct + 1)
    end_known = int(model.texts > 0)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for path, known, logs in _whole_paths(batch):
                full = np.concatenate(([_END], path, [_END]))
                n = len(path) + 1
                rows.append((n, known + end_known, logs + end_base - n * base_places, logs - places[path].sum() + moves[full[:-1], full[1:]].sum()))
            at = pa.array(np.repeat(np.arange(len(rows)), batch.column("copies").to_numpy()))
            columns = zip(*rows) if rows else ((), (), (), ())
            types = (pa.int64(), pa.int64(), pa.float64(), pa.float64())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(at), *(pa.array(c, t).take(at) for c, t in zip(columns, types))],
                                             ["doc_id", "n_tokens", "n_known", "base_score", "score"])

    paths = _class_paths(docs, model.words, model.listed, model.counts, model.classes, model.unseen)
    return paths.mapInArrow(score, "doc_id long, n_tokens long, n_known long, base_score double, score double")


def _class_paths(docs: DataFrame, words: DataFrame, listed: list[bytes], counts: np.ndarray, classes: np.ndarray, unseen: int) -> DataFrame:
    """The classes of all words of each text, as :func:`_whole_paths` reads them.

    Equal rows give one row with their number, ``copies``. ``path`` has a byte for each word; the classes of
    words that are not listed are looked up and stand beside it, in ``found``.
    """
    shared = docs.sparkSession.sparkContext.broadcast((listed, np.append(np.log10(counts + 1), 0.0), np.append(classes, _OPEN).astype(np.uint8)))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        listed, logs, classes = shared.value
        number, unlisted = {w: i for i, w in enumerate(listed)}, len(listed)
        for batch in batches:
            paths, sums, keys, places, sizes = [], [], [], [], []
            for text in batch.column("text").cast(pa.binary()):
                tokens = _words(text.as_py())
                ids = np.fromiter(map(number.get, tokens, repeat(unlisted)), np.int64, len(tokens))
                paths.append(classes[ids].tobytes())
                sums.append(logs[ids].sum())
                places.append(np.flatnonzero(ids == unlisted))
                keys += compress(tokens, ids == unlisted)
                sizes.append(len(places[-1]))
            if not paths:
                continue
            # A row for each text, then one for each word to look up. The versions spread the former over the join's tasks.
            version, none = batch.column("version"), len(keys)
            at = pa.array(np.concatenate((np.arange(len(paths)), np.repeat(np.arange(len(paths)), sizes))))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(at), version.take(at),
                 pa.array([v.to_bytes(8, "big", signed=True) for v in version.to_pylist()] + keys, pa.binary()),
                 pa.concat_arrays([pa.nulls(len(paths), pa.int32()), pa.array(np.concatenate(places), pa.int32())]),
                 pa.concat_arrays([pa.array(paths, pa.binary()), pa.nulls(none, pa.binary())]),
                 pa.concat_arrays([pa.array(sums, pa.float64()), pa.nulls(none, pa.float64())])],
                ["doc_id", "version", "word", "at", "path", "logs"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("doc_id", "text").alias("version"), F.col("text").cast("string").alias("text"))
    read_rows = rows.mapInArrow(read, "doc_id long, version long, word binary, at int, path binary, logs double")
    word = F.struct("at", F.coalesce("class", F.lit(unseen)).alias("class"), F.coalesce("c", F.lit(0)).alias("c"))
    return read_rows.join(words, "word", "left").groupBy("version").agg(
        F.max("doc_id").alias("doc_id"), F.count("path").alias("copies"), F.max("path").alias("path"), F.max("logs").alias("logs"),
        F.collect_set(F.when(F.col("at").isNotNull(), word)).alias("found"))


def _whole_paths(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, int, float]]:
    """For each text the classes of its words, how many of them were met in training, and the sum of log10(count + 1)."""
    found = batch.column("found")
    ends = np.cumsum(pc.list_value_length(found).to_numpy())
    at, classes, counts = (found.flatten().field(n).to_numpy() for n in range(3))
    first = 0
    for path, logs, end in zip(batch.column("path").to_pylist(), batch.column("logs").to_pylist(), ends):
        path = np.frombuffer(path, np.uint8).astype(np.int64)
        path[at[first:end]] = classes[first:end]
        yield path, len(path) - int((counts[first:end] == 0).sum()), logs + float(np.log10(counts[first:end] + 1).sum())
        first = end


def _moves(paths: DataFrame) -> np.ndarray:
    """How often each class follows each other one, ends of texts included."""
    size = CLASSES + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size * size, np.int64)
        for batch in batches:
            for (path, _, _), copies in zip(_whole_paths(batch), batch.column("copies").to_pylist()):
                full = np.concatenate(([_END], path, [_END]))
                total += copies * np.bincount(full[:-1] * size + full[1:], minlength=size * size)
        pairs = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(total[pairs])], ["pair", "n"])

    return _dense(paths.mapInArrow(run, "pair long, n long"), (size, size)).astype(np.float64)


def _words(text: bytes | None) -> list[bytes]:
    return (text or b"").lower().split()


def _numbers(text: bytes | None, number: dict[bytes, int], unlisted: int) -> np.ndarray:
    words = _words(text)
    return np.fromiter(map(number.get, words, repeat(unlisted)), np.int64, len(words))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: Counter[bytes] = Counter()
    def flush() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.binary()), pa.array(counts.values(), pa.int64())], ["word", "c"])
    for batch in batches:
        for text in batch.column("text").cast(pa.binary()):
            counts.update(_words(text.as_py()))
            if len(counts) > 500_000:
                yield flush()
                counts.clear()
    yield flush()


def _dense(pairs: DataFrame, shape: tuple[int, int]) -> np.ndarray:
    """Summed counts ``n`` of the number pairs ``first * width + second``."""
    rows = pairs.groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    out = np.zeros(shape[0] * shape[1], np.int64)
    out[rows["pair"].to_numpy()] = rows["n"].to_numpy()
    return out.reshape(shape)


def _pair_counts(texts: DataFrame, listed: list[bytes]) -> np.ndarray:
    """How often each listed word is followed by each other one."""
    shared, size = texts.sparkSession.sparkContext.broadcast(listed), len(listed)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = {w: i for i, w in enumerate(shared.value)}
        for batch in batches:
            found = [np.zeros(0, np.int64)]
            for text in batch.column("text").cast(pa.binary()):
                ids = _numbers(text.as_py(), number, size)
                found.append((ids[:-1] * size + ids[1:])[(ids[:-1] < size) & (ids[1:] < size)])
            pairs, n = np.unique(np.concatenate(found), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(n)], ["pair", "n"])

    return _dense(texts.mapInArrow(run, "pair long, n long"), (size, size))


def _neighbours(texts: DataFrame, listed: list[bytes], classes: np.ndarray) -> DataFrame:
    """Every word that is not listed, with two bytes for each place it stands at: the classes before and after it.

    ``CLASSES`` stands for no listed word. A word has several rows.
    """
    shared = texts.sparkSession.sparkContext.broadcast((listed, np.append(classes, CLASSES).astype(np.uint8)))

    def flush(words: list[bytes], beside: list[np.ndarray]) -> pa.RecordBatch:
        coded = pa.array(words, pa.binary()).dictionary_encode()
        codes = coded.indices.to_numpy()
        near = np.concatenate(beside)[np.argsort(codes, kind="stable")].tobytes()
        ends = np.concatenate(([0], 2 * np.cumsum(np.bincount(codes)))).astype(np.int32)
        near = pa.Array.from_buffers(pa.binary(), len(ends) - 1, [None, pa.py_buffer(ends), pa.py_buffer(near)])
        return pa.RecordBatch.from_arrays([coded.dictionary, near], ["word", "near"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        listed, classes = shared.value
        number, size = {w: i for i, w in enumerate(listed)}, len(listed)
        words, beside = [], []
        for batch in batches:
            for text in batch.column("text").cast(pa.binary()):
                tokens = _words(text.as_py())
                ids = np.fromiter(map(number.get, tokens, repeat(size)), np.int64, len(tokens))
                near = np.concatenate(([CLASSES], classes[ids], [CLASSES])).astype(np.uint8)
                words += compress(tokens, ids == size)
                beside.append(np.stack((near[:-2], near[2:]), 1)[ids == size])
                if len(words) > SLAB:
                    yield flush(words, beside)
                    words, beside = [], []
        if words:
            yield flush(words, beside)

    return texts.mapInArrow(run, "word binary, near binary")


def _with_best_class(neighbours: DataFrame, table: np.ndarray) -> DataFrame:
    """``word``, its count ``c`` and its ``class`` from the rows of :func:`_neighbours`."""
    width = CLASSES + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near, words = batch.column("near"), batch.num_rows
            parts = near.flatten()
            word = np.repeat(np.repeat(np.arange(words), pc.list_value_length(near).to_numpy()), pc.binary_length(parts).to_numpy() // 2)
            places = np.frombuffer(b"".join(parts.to_pylist()), np.uint8).reshape(-1, 2)
            beside = [np.bincount(word * width + places[:, n], minlength=words * width).reshape(words, width)[:, :CLASSES] for n in range(2)]
            counts = np.bincount(word, minlength=words)
            best = _best_classes(np.concatenate(beside, 1).astype(np.float32), table, counts)
            yield pa.RecordBatch.from_arrays([batch.column("word"), pa.array(counts, pa.int64()), pa.array(best, pa.int32())], ["word", "c", "class"])

    return neighbours.groupBy("word").agg(F.collect_list("near").alias("near")).mapInArrow(run, "word binary, c long, class int")


def _class_pairs(pairs: np.ndarray, classes: np.ndarray, k: int) -> np.ndarray:
    member = np.eye(k)[classes]
    return member.T @ pairs @ member


def exchange_clustering(pairs: np.ndarray, k: int, sweeps: int = SWEEPS) -> np.ndarray:
    """Class of each word, such that classes predict the next class well (Brown's criterion).

    ``pairs[v, w]`` counts word ``w`` right after ``v``. Starting from classes dealt out by rank,
    each word in turn moves to the class that raises the mutual information of neighbouring
    classes most; this is repeated until no word moves, or ``sweeps`` times.
    """
    words = len(pairs)
    classes = np.arange(words) % k
    if not words:
        return classes
    member = np.eye(k)[classes]
    table, after, before = member.T @ pairs @ member, pairs @ member, pairs.T @ member
    xlogx = lambda x: x * np.log(np.maximum(x, 1))
    for _ in range(sweeps):
        moved = 0
        for w in range(words):
            own, itself = classes[w], pairs[w, w]
            out, into = after[w].copy(), before[w].copy()
            out[own] -= itself
            into[own] -= itself
            # Take the word out of its class, then price adding it to each class.
            table[own] -= out
            table[:, own] -= into
            table[own, own] -= itself
            rows, columns = table.sum(axis=1), table.sum(axis=0)
            gain = (xlogx(table + out) - xlogx(table)).sum(axis=1) + (xlogx(table + into[:, None]) - xlogx(table)).sum(axis=0)
            square = np.diag(table)
            gain += xlogx(square + out + into + itself) - xlogx(square + out) - xlogx(square + into) + xlogx(square)
            gain -= xlogx(rows + out.sum() + itself) - xlogx(rows) + xlogx(columns + into.sum() + itself) - xlogx(columns)
            best = int(gain.argmax())
            best = best if gain[best] > gain[own] + 1e-9 else own
            table[best] += out
            table[:, best] += into
            table[best, best] += itself
            if best != own:
                classes[w], moved = best, moved + 1
                after[:, own] -= pairs[:, w]
                after[:, best] += pairs[:, w]
                before[:, own] -= pairs[w]
                before[:, best] += pairs[w]
        if not moved:
            break
    return classes


def _best_classes(near: np.ndarray, table: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Class that makes the neighbours of each word (``near``) and the word itself likeliest."""
    table = table + 0.1
    into = np.log(table / table.sum(axis=1, keepdims=True))  # [before, class]
    return (near @ np.concatenate((into, into.T)).astype(np.float32) - counts[:, None] * np.log(table.sum(axis=0))).argmax(axis=1)
