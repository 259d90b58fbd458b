"""Near-duplicate documents by SimHash fingerprints and pivot distance tables."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boxoffice.llm.tables import stored
from boxoffice.operators.components import connected_components

#: Reference fingerprints whose distances make up the pivot table (any fixed spread-out set works).
PIVOTS = np.array([xxhash.xxh64_intdigest(b"pivot %d" % i) for i in range(16)], dtype=np.uint64)
#: Most fingerprints of one block key that are compared in one task; larger groups are split.
GROUP_ROWS = 4096
_LOW_BITS = np.uint64(0x0101010101010101)


def simhash_groups(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """Fingerprint of every document and the group of near duplicates it belongs to.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Returns ``doc_id``,
    ``fingerprint`` (16 hex digits) and ``component_id``, the smallest ``doc_id`` reachable over
    links of at most ``max_bits`` differing bits.

    A null or empty text has fingerprint zero and is linked like any other. Repeated rows give
    repeated result rows. Rows without ``doc_id`` keep their fingerprint and join no group
    (null ``component_id``).
    """
    prints = stored(fingerprints(docs, shingle_words), "fingerprints")
    # Documents with equal fingerprints act as one node, named by its smallest doc_id.
    nodes = prints.where("doc_id is not null").groupBy("fp").agg(F.min("doc_id").alias("node"))
    groups = connected_components(near_links(nodes, max_bits), "node", "near")
    labels = nodes.join(groups, "node", "left").select(
        "fp", F.coalesce("component", "node").alias("component_id"))
    return prints.join(labels, "fp", "left").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"),
        F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id"))


def fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """``doc_id`` and the 64-bit SimHash ``fp`` of the whole text.

    Words are separated by ASCII white space, A-Z are lower-cased. A bit is set if it is set in
    more than half of the XXH64 hashes (seed 42) of all runs of ``shingle_words`` words, repeats
    included; a shorter text counts as one run.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").cast(pa.binary())
            fps = np.fromiter((_fingerprint(t.as_py(), shingle_words) for t in texts), np.uint64, len(texts))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(fps.view(np.int64))], ["doc_id", "fp"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(run, "doc_id long, fp long")


def _fingerprint(text: bytes | None, size: int) -> int:
    words = (text or b"").lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = np.concatenate(([0], ends[:-1]))
    size = min(size, len(words))
    spans = zip(starts[:len(words) - size + 1].tolist(), (ends[size - 1:] - 1).tolist())
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(line[s:e], 42) for s, e in spans], dtype=np.uint64)
    # Eight counters share a 64-bit word, so runs are short enough that none reaches 256.
    runs = np.arange(0, len(hashes), 255)
    ones = np.stack([np.add.reduceat((hashes >> np.uint64(bit)) & _LOW_BITS, runs).view(np.uint8).reshape(-1, 8)
                     .sum(axis=0) for bit in range(8)], axis=1)
    bits = (2 * ones > len(hashes)).astype(np.uint8)
    return int(np.packbits(bits, axis=1, bitorder="little").reshape(8).view(np.uint64)[0])


def near_links(nodes: DataFrame, max_bits: int = 4) -> DataFrame:
    """Links that connect all ``nodes`` (``node``, ``fp``; distinct fp) within ``max_bits`` bits.

    Pivot distances of 64-bit values all lie near 32, so they can reject pairs but not bring near
    ones together. Candidates therefore share two of ``max_bits + 2`` bit blocks, which every
    pair within ``max_bits`` must; the pivot table then rejects most of them and the rest are
    verified. Each task returns links that span its groups, not all pairs.
    """
    keyed = nodes.select("node", "fp", F.explode(F.array(*_block_keys(F.col("fp"), max_bits))).alias("key"))
    large = keyed.groupBy("key").agg(F.count("*").alias("n")).where(F.col("n") > GROUP_ROWS)
    parts = F.coalesce(F.ceil(F.col("n") / GROUP_ROWS), F.lit(1)).cast("int")
    # A large group is dealt into parts, and every two parts meet in a task of their own.
    split = keyed.join(large, "key", "left").withColumn("parts", parts).withColumn(
        "part", F.pmod(F.xxhash64("fp"), F.col("parts")).cast("int"))
    split = split.select("node", "fp", "key", "part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other"))
    split = split.select("node", "fp", F.xxhash64("key", F.least("part", "other"), F.greatest("part", "other")).alias("meet"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for meet, fp, node in _whole_groups(batches):
            i, j = _span_links(meet, fp, max_bits)
            yield pa.RecordBatch.from_arrays([pa.array(node[i]), pa.array(node[j])], ["node", "near"])

    return split.repartition("meet").sortWithinPartitions("meet").mapInArrow(run, "node long, near long").distinct()


def _block_keys(fp: Column, max_bits: int) -> list[Column]:
    edges = [round(64 * i / (max_bits + 2)) for i in range(max_bits + 3)]
    masks = [((1 << b) - 1) ^ ((1 << a) - 1) for a, b in zip(edges, edges[1:])]
    signed = lambda m: m - (1 << 64) if m >> 63 else m
    return [F.xxhash64(F.lit(i), fp.bitwiseAND(F.lit(signed(a | b)).cast("long")))
            for i, (a, b) in enumerate(combinations(masks, 2))]


def _whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Key-sorted rows in runs that hold whole groups only."""
    held: list[tuple[np.ndarray, ...]] = []
    for batch in batches:
        new = tuple(batch.column(c).to_numpy(zero_copy_only=False) for c in ("meet", "fp", "node"))
        if not len(new[0]):
            continue
        cut = int(np.searchsorted(new[0], new[0][-1]))  # the last group may go on in the next batch
        if cut or (held and held[-1][0][-1] != new[0][-1]):
            held.append(tuple(x[:cut] for x in new))
            yield tuple(np.concatenate(x) for x in zip(*held))
            held = []
        held.append(tuple(x[cut:] for x in new))
    if held:
        yield tuple(np.concatenate(x) for x in zip(*held))


def _span_links(key: np.ndarray, fp: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers (member, first member) of near rows that share a key, one link a member."""
    prints = fp.view(np.uint64)
    table = np.bitwise_count(prints[:, None] ^ PIVOTS).astype(np.int8)
    label = np.arange(len(key))
    left = np.arange(len(key))
    for shift in range(1, len(key)):
        left = left[left < len(key) - shift]
        left = left[key[left] == key[left + shift]]
        if not len(left):
            break
        i = left[label[left] != label[left + shift]]
        i = i[np.abs(table[i] - table[i + shift]).max(axis=1, initial=0) <= max_bits]
        i = i[np.bitwise_count(prints[i] ^ prints[i + shift]) <= max_bits]
        _join(label, i, i + shift)
    member = np.flatnonzero(label != np.arange(len(key)))
    return member, label[member]


def _join(label: np.ndarray, i: np.ndarray, j: np.ndarray) -> None:
    """Give the linked rows ``i`` and ``j``, and all rows labelled like them, one label."""
    while len(i):
        a, b = label[i], label[j]
        np.minimum.at(label, np.maximum(a, b), np.minimum(a, b))
        while (up := label[label]).tobytes() != label.tobytes():
            label[:] = up
        apart = label[i] != label[j]
        i, j = i[apart], j[apart]
