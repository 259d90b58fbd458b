"""Removal of repeated byte strings, found by suffix orders that are built one column at a time.

The suffix order of a collection of strings is its Burrows-Wheeler transform with the common
prefixes of neighbours. It is built from the strings' ends: each round puts one more symbol in front
of every string's last suffix and inserts it where the transform says it belongs.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bytes of a repeated string.
WIDTH = 100
#: Bytes whose hash makes a place the anchor of the strings around it.
ANCHOR_BYTES = 32
#: Places of an anchor beyond which its strings are dealt one by one instead of together.
CROWDED = 200_000
#: Bytes that are hashed, and strings that are ordered, at once.
SLAB_BYTES = 1 << 17
COLLECTION = 1500

#: Document (as two numbers) and place in it where a string starts.
Place = tuple[int, int, int]

_ODD = np.uint64(0x9E3779B97F4A7C15)
_LOW = np.uint64(0xFFFFFFFF)
#: Bits of a hash that anchors leave out, to keep shuffles small; two equal anchors more cost time, but change no result.
_SPARE = np.uint64(16)


def remove_repeated_strings(docs: DataFrame, width: int = WIDTH, crowded: int = CROWDED) -> DataFrame:
    """Cut every byte that lies in a string of ``width`` bytes which also starts earlier.

    ``docs`` needs ``doc_id`` and ``text``; texts are taken as UTF-8 bytes. Earlier means in a document
    with a smaller ``doc_id``, or further left in the same one; strings may overlap. Returns ``doc_id``,
    ``n_bytes`` of the text, ``kept`` (the bytes left, joined) and ``spans`` (the maximal removed ranges,
    ``start`` included, ``stop`` not).

    A null text is empty. Texts without ``doc_id`` come before all others. Rows equal in ``doc_id`` and
    ``text`` count as one document and get the same result; different texts of one ``doc_id`` are
    documents in a fixed order. Other columns are ignored.

    Equal strings have their anchor, the 32 bytes with the least hash in them, at the same place. So only strings
    around anchors that occur again are compared, all strings of an anchor in one task. Of equal
    surroundings each task passes on the first, so a passage that very many documents hold stays small.
    """
    if not 0 < width < 255:
        raise ValueError("width must be from 1 to 254 bytes")
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.cast("binary").alias("text")).select(
        "doc_id", F.coalesce("doc_id", F.lit(-1 << 63)).alias("owner"), F.hash("text").alias("version"), "text")

    anchors = rows.select("owner", "version", "text").mapInArrow(
        lambda batches: _anchor_rows(batches, width), "anchor long, owner long, version int, places int")
    again = anchors.groupBy("anchor").agg(F.sum("places").alias("n")).where("n > 1").select("anchor", (F.col("n") > crowded).alias("crowded"))
    known = anchors.join(again, "anchor").groupBy("owner", "version").agg(
        F.collect_set(F.when(F.col("crowded"), -F.col("anchor")).otherwise(F.col("anchor"))).alias("known"))
    # Both steps below take the same columns, so that they read one shuffle of the texts.
    marked = rows.join(known, ["owner", "version"], "left")

    strings = marked.where("known is not null").mapInArrow(
        lambda batches: _surroundings(batches, width), "anchor long, place int, string binary, owner long, version int, start long")
    first = strings.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(
        lambda batches: _first_strings(batches, width), "owner long, version int, start long, stop long")
    first = first.groupBy("owner", "version").agg(F.collect_list(F.struct("start", "stop")).alias("first"))
    return marked.join(first, ["owner", "version"], "left").mapInArrow(
        lambda batches: _cut(batches, width), "doc_id long, n_bytes long, kept binary, spans array<struct<start:long,stop:long>>")


def anchored_ranges(texts: list[bytes], width: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Anchor of all strings of ``width`` bytes in each text.

    Yields for each text the hashes of the anchors, their places, and where the strings that each is the anchor
    of start, from ``starts`` to before ``stops``. Of equal hashes in a string the leftmost is its anchor.
    """
    held: list[bytes] = []
    size = 0
    for text in texts:
        held.append(text)
        size += len(text)
        if size > SLAB_BYTES:
            yield from _slab_ranges(held, width)
            held, size = [], 0
    yield from _slab_ranges(held, width)


def _slab_ranges(texts: list[bytes], width: int) -> Iterator[tuple[np.ndarray, ...]]:
    ends = np.cumsum([0, *map(len, texts)])
    symbols = np.frombuffer(b"".join(texts), np.uint8)
    gram = min(ANCHOR_BYTES, width)
    if len(symbols) < width:
        yield from ((np.zeros(0, np.int64),) * 4 for _ in texts)
        return
    hashes, span = symbols.astype(np.uint64) + np.uint64(1), 1
    while span < gram:
        step = min(span, gram - span)
        hashes = hashes[:-step] * _ODD + (hashes[step:] ^ np.uint64(span))
        hashes ^= hashes >> np.uint64(32)
        span += step
    hashes *= _ODD
    # The place in the low half makes the leftmost of equal hashes the least.
    least, reach = (hashes & ~_LOW) | np.arange(len(hashes), dtype=np.uint64), 1
    window = width - gram + 1
    while reach < window:
        step = min(reach, window - reach)
        least, reach = np.minimum(least[:-step], least[step:]), reach + step
    places = (least & _LOW).astype(np.int64)
    new = np.flatnonzero(places[1:] != places[:-1]) + 1
    for begin, end in zip(ends[:-1].tolist(), ends[1:].tolist()):
        if end - begin < width:
            yield (np.zeros(0, np.int64),) * 4
            continue
        inner = new[np.searchsorted(new, begin, "right"):np.searchsorted(new, end - width + 1)]
        starts = np.concatenate(([begin], inner))
        at = places[starts]
        yield (hashes[at] >> _SPARE).astype(np.int64), at - begin, starts - begin, np.append(inner, end - width + 1) - begin


def _anchor_rows(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    """The anchors of each text, and at how many places each stands."""
    for batch in batches:
        found = [np.unique(anchors, return_counts=True) for anchors, *_ in anchored_ranges(batch.column("text").to_pylist(), width)]
        if found:
            owner, version = (np.repeat(batch.column(c).to_numpy(), [len(a) for a, _ in found]) for c in ("owner", "version"))
            anchors, places = (np.concatenate(c) for c in zip(*found))
            columns = [anchors, owner, version, places.astype(np.int32)]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["anchor", "owner", "version", "places"])


def _repeated_ranges(batch: pa.RecordBatch, width: int) -> Iterator[tuple[int, bytes, list[tuple[int, int, int, int]]]]:
    """Row and text of each document that has repeated anchors, and those with their places, starts and stops.

    Crowded anchors are negative.
    """
    rows = np.flatnonzero(batch.column("known").is_valid().to_numpy(zero_copy_only=False))
    texts = batch.column("text").take(pa.array(rows)).to_pylist()
    for row, text, ranges in zip(rows.tolist(), texts, anchored_ranges(texts, width)):
        known = batch.column("known")[row].as_py()
        sign = dict(zip(map(abs, known), known))
        yield row, text, [(sign[anchor], *where) for anchor, *where in zip(*(c.tolist() for c in ranges)) if anchor in sign]


def _surroundings(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    """The bytes around each anchor that occurs again, once for each batch, with their first place."""
    for batch in batches:
        first: dict[tuple[int, int, bytes], Place] = {}
        owners, versions = batch.column("owner").to_pylist(), batch.column("version").to_pylist()
        for row, text, ranges in _repeated_ranges(batch, width):
            for anchor, at, start, stop in ranges:
                if anchor >= 0:
                    pieces = [(anchor, at - start, start, text[start:stop + width - 1])]
                else:
                    pieces = [(_hash(text[s:s + width]), at - s, s, text[s:s + width]) for s in range(start, stop)]
                for key, offset, begin, piece in pieces:
                    place = owners[row], versions[row], begin
                    if first.setdefault((key, offset, piece), place) > place:
                        first[key, offset, piece] = place
        if first:
            columns = (*zip(*first), *zip(*first.values()))
            types = [pa.int64(), pa.int32(), pa.binary(), pa.int64(), pa.int32(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["anchor", "place", "string", "owner", "version", "start"])


def _hash(string: bytes) -> int:
    return int.from_bytes(blake2b(string, digest_size=8).digest(), "little", signed=True)


def _first_strings(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    """Ranges of the strings that start nowhere earlier, from rows in order of their anchor."""
    lone: list[tuple[int, int, int, int]] = []
    rivals: list[tuple[bytes, Place]] = []
    first: dict[tuple[int, bytes], Place] = {}
    last = None

    def close() -> None:
        # Only strings with the same bytes around their anchor can be equal; one alone has nothing to be compared with.
        for group in _by_context(first, width).values():
            if len(group) == 1:
                (string, (owner, version, start)), = group.items()
                lone.append((owner, version, start, start + len(string) - width + 1))
            else:
                rivals.extend(group.items())

    for batch in batches:
        rows = zip(*(batch.column(c).to_pylist() for c in ("anchor", "place", "string", "owner", "version", "start")))
        for anchor, at, string, *start in rows:
            if anchor != last:
                close()
                first, last = {}, anchor
                if len(rivals) >= COLLECTION:
                    yield _first_ranges(rivals, width)
                    rivals.clear()
            place = tuple(start)
            if first.setdefault((at, string), place) > place:
                first[at, string] = place
        if lone:
            yield _ranges(*zip(*lone))
            lone.clear()
    close()
    if lone:
        yield _ranges(*zip(*lone))
    if rivals:
        yield _first_ranges(rivals, width)


def _by_context(held: dict[tuple[int, bytes], Place], width: int) -> dict[tuple[bool, bytes], dict[bytes, Place]]:
    """The strings around an anchor, cut in two and grouped by the bytes at one side of it.

    A string of ``width`` bytes reaches at least half of what the anchor leaves to the one side of it or to the other.
    """
    gram = min(ANCHOR_BYTES, width)
    half = (width - gram) // 2
    groups: dict[tuple[bool, bytes], dict[bytes, Place]] = {}
    for (at, string), place in held.items():
        turn = min(max(at - half, 0), len(string) - width + 1)
        parts = []
        if turn:
            parts.append(((True, string[at - half:at]), string[:turn + width - 1], place))
        if turn <= len(string) - width:
            parts.append(((False, string[at + gram:at + width - half]), string[turn:], (*place[:2], place[2] + turn)))
        for key, part, start in parts:
            group = groups.setdefault(key, {})
            if group.setdefault(part, start) > start:
                group[part] = start
    return groups


def _ranges(owner: ArrayLike, version: ArrayLike, start: ArrayLike, stop: ArrayLike) -> pa.RecordBatch:
    columns = [pa.array(np.asarray(c, t)) for c, t in ((owner, np.int64), (version, np.int32), (start, np.int64), (stop, np.int64))]
    return pa.RecordBatch.from_arrays(columns, ["owner", "version", "start", "stop"])


def _first_ranges(held: list[tuple[bytes, Place]], width: int) -> pa.RecordBatch:
    """Ranges of the strings of ``width`` bytes that start nowhere earlier in the collection."""
    text, start, group = equal_strings([string for string, _ in held], width)
    places = np.array([place for _, place in held], np.int64)
    order = np.lexsort((places[text, 2] + start, places[text, 1], places[text, 0], group))
    first = order[np.concatenate(([True], group[order][1:] != group[order][:-1]))]
    first = first[np.lexsort((start[first], text[first]))]
    text, start = text[first], start[first]
    # Neighbouring strings make one range.
    begins = np.flatnonzero(np.concatenate(([True], (text[1:] != text[:-1]) | (start[1:] != start[:-1] + 1))))
    ends = np.append(begins[1:], len(text)) - 1
    at = places[text[begins]]
    return _ranges(at[:, 0], at[:, 1], at[:, 2] + start[begins], at[:, 2] + start[ends] + 1)


def equal_strings(texts: list[bytes], width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, start and group of every string of ``width`` bytes; equal strings are in one group."""
    transform, common = suffix_order(texts, width)
    groups = np.cumsum(common < width)
    # Read backwards, the finished transform leads from each suffix to the one that is a symbol longer.
    sizes = np.array([len(t) for t in texts])
    order = np.argsort(transform, kind="stable")
    longer = np.empty(len(order), np.int64)
    longer[order] = np.arange(len(order)) + len(texts) - np.count_nonzero(transform == 0)
    text, place = np.arange(len(texts)), np.arange(len(texts))
    found = []
    for length in range(1, int(sizes.max()) + 1):
        more = sizes[text] >= length
        text, place = text[more], longer[place[more]]
        if length >= width:
            found.append((text, sizes[text] - length, groups[place]))
    return tuple(np.concatenate(c) for c in zip(*found))


def suffix_order(texts: list[bytes], longest: int) -> tuple[np.ndarray, np.ndarray]:
    """Burrows-Wheeler transform of some texts, and the symbols each suffix shares with the one before.

    Symbols are bytes plus one; 0 stands before the whole of a text. Common prefixes are counted up to
    ``longest`` (254 at most). Equal suffixes are in the order of ``texts``, none of which may be empty.
    """
    sizes = np.array([len(t) for t in texts])
    ends = np.cumsum(sizes)
    symbols = np.frombuffer(b"".join(texts), np.uint8)
    symbols = symbols + np.uint8(1) if symbols.max() < 255 else symbols.astype(np.uint16) + np.uint16(1)
    # At first there is only the empty suffix of every text.
    transform, common = symbols[ends - 1], np.zeros(len(texts), np.uint8)
    text, place, whole = np.arange(len(texts)), np.arange(len(texts)), 0
    for length in range(1, int(sizes.max()) + 1):
        # The k-th of all symbols, sorted, starts the k-th suffix that isn't empty.
        order = np.argsort(transform, kind="stable")
        newest = np.full(len(order), -1, np.int32)
        newest[place] = text
        rank = np.flatnonzero((newest >= 0)[order])
        at = order[rank]
        text, place = newest[at], rank + len(texts) - whole
        # A new suffix shares one symbol more with its neighbours than what follows that symbol in them.
        before, after = order[rank - 1], order[np.minimum(rank + 1, len(order) - 1)]
        alike_before = (rank > 0) & (transform[before] == transform[at])
        alike_after = (rank + 1 < len(order)) & (transform[after] == transform[at])
        bounded = np.append(common, np.uint8(0))
        left = _least_between(bounded, np.where(alike_before, before, at - 1) + 1, at + 1)
        right = _least_between(bounded, at + 1, np.where(alike_after, after, at) + 1)

        finished = sizes[text] == length
        old = np.ones(len(transform) + len(place), bool)
        old[place] = False
        grown, prefixes = np.empty(len(old), symbols.dtype), np.empty(len(old) + 1, np.uint8)
        grown[old], prefixes[:-1][old] = transform, common
        grown[place] = np.where(finished, 0, symbols[ends[text] - length - 1])
        prefixes[place] = np.where(alike_before, np.minimum(left + 1, longest), 0)
        prefixes[place + 1] = np.where(alike_after, np.minimum(right + 1, longest), 0)
        transform, common = grown, prefixes[:-1]
        whole += np.count_nonzero(finished)
        text, place = text[~finished], place[~finished]
    return transform, common


def _least_between(values: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Least of ``values[begin:end]`` for each pair, where the pairs come in ascending runs."""
    # Taken from the last pair on, no range between two pairs has to be read.
    pairs = np.stack((begin[::-1], end[::-1]), 1).reshape(-1)
    return np.minimum.reduceat(values, pairs)[::2][::-1]


def _cut(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    """The bytes that lie in no string which starts earlier too."""
    span = pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))
    for batch in batches:
        kept = batch.column("text").to_pylist()
        sizes = pa.array([len(text) for text in kept], pa.int64())
        spans: list[list[dict[str, int]]] = [[] for _ in kept]
        for row, text, ranges in _repeated_ranges(batch, width):
            removed = _removed(ranges, batch.column("first")[row], width)
            edges = [0, *(edge for pair in removed for edge in pair), len(text)]
            kept[row] = b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2]))
            spans[row] = [{"start": a, "stop": b} for a, b in removed]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), sizes, pa.array(kept, pa.binary()), pa.array(spans, span)],
                                         ["doc_id", "n_bytes", "kept", "spans"])


def _removed(ranges: list[tuple[int, int, int, int]], first: pa.ListScalar, width: int) -> list[tuple[int, int]]:
    """Ranges of bytes under the strings around repeated anchors, but for those that were found to be the first."""
    stays = [(s["start"], s["stop"]) for s in first.as_py() or ()]
    # Each edge changes the number of strings' ranges that a start lies in; first ones take theirs away.
    steps = [(start, 1) for _, _, start, _ in ranges] + [(stop, -1) for *_, stop in ranges]
    steps += [(start, -1) for start, _ in stays] + [(stop, 1) for _, stop in stays]
    removed: list[tuple[int, int]] = []
    level = last = 0
    for place, step in sorted(steps):
        if level > 0 and place > last:
            if removed and last <= removed[-1][1]:
                last = removed.pop()[0]
            removed.append((last, place + width - 1))
        level, last = level + step, place
    return removed
