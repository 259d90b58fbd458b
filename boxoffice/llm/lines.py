"""Removal of lines that later documents repeat from earlier ones, by pairwise patience alignment."""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxoffice.llm.tables import stored

#: Words that an aligned block of lines needs to be deleted; shorter ones repeat by chance.
MIN_BLOCK_WORDS = 5
#: What counts as a further word in scripts without spaces: two Chinese or Japanese characters, or
#: four Thai, Lao, Burmese or Khmer ones.
_UNSPACED = r"[\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\x{20000}-\x{3ffff}]{2}|[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff]{4}"

_BLANK = 0


def dedup_lines(docs: DataFrame) -> DataFrame:
    """Delete from every document the blocks of lines that an earlier document has already.

    Documents overlap if they share a run: a line and as many after or before it as it takes to
    reach ``MIN_BLOCK_WORDS`` words, so that blocks of short lines count too. Each is aligned with the
    first holder of every run it shares, however many documents hold it, and the aligned common blocks of
    at least so many words are deleted from the one with the larger ``doc_id``.

    ``docs`` needs ``doc_id`` and ``text``. Returns all its columns with the shortened ``text``,
    and ``cut_lines``, the number of lines deleted. If every line with text in it is deleted, the
    text is empty. A null text stays null. A row without ``doc_id`` is neither cut nor a reason to
    cut. Rows that repeat a ``doc_id`` are one document, so they are not cut because of each other.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    version = F.xxhash64(text)  # tells apart rows that share a doc_id but not a text
    hashed = F.transform(F.split(text, "\n"), lambda line: F.struct(
        F.when(line.rlike(r"\S"), F.xxhash64(line)).otherwise(_BLANK).alias("h"),
        F.when(line.rlike(r"\S"), F.size(F.split(F.trim(line), r"\s+")) + F.regexp_count(line, F.lit(_UNSPACED))).otherwise(0).alias("words")))
    sketches = stored(docs.where("doc_id is not null").select(
        F.struct(F.col("doc_id").cast("long").alias("id"), version.alias("version")).alias("doc"),
        hashed.alias("lines")), "lines")

    held = sketches.mapInArrow(_runs, "doc struct<id:long,version:long>, at int, end int, h long")
    holders = held.groupBy("h").agg(F.min("doc").alias("first"), F.max("doc.id").alias("last"))
    # Read from a table, the first holders are dealt anew, so the join can split a run that very many documents hold.
    first = stored(holders.where("last != first.id").select("h", "first"), "first-holders")
    pairs = held.select("doc", "h").join(first, "h").where("doc.id != first.id").select("doc", "first").distinct()
    cuts = _aligned(pairs, sketches).groupBy("doc").agg(F.collect_set("at").alias("cut"))

    rows = docs.select(F.struct("*").alias("row"), F.struct(F.col("doc_id").cast("long").alias("id"), version.alias("version")).alias("doc"))
    # Only the short list of cuts is held in memory; the texts stream past it.
    rows = rows.join(cuts.hint("shuffle_hash"), "doc", "left")
    rows = rows.withColumn("lines", F.split("row.text", "\n"))
    places = F.sequence(F.lit(0), F.size("lines") - 1)
    kept = F.transform(F.array_except(places, "cut"), lambda at: F.get("lines", at))
    left = F.when(F.col("cut").isNull(), F.col("row.text")).when(
        F.exists(kept, lambda line: line.rlike(r"\S")), F.array_join(kept, "\n")).otherwise("")
    columns = [left.alias("text") if c == "text" else F.col("row")[c].alias(c) for c in docs.columns if c != "cut_lines"]
    return rows.select(*columns, F.coalesce(F.size("cut"), F.lit(0)).alias("cut_lines"))


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hash ``h`` of each shortest run of lines, ``at`` to ``end``, that has ``MIN_BLOCK_WORDS`` words."""
    for batch in batches:
        lines = batch.column("lines")
        sizes = lines.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
        hashes, words = (lines.flatten().field(n).to_numpy(zero_copy_only=False) for n in ("h", "words"))
        text, first = np.repeat(np.arange(len(sizes)), sizes), np.cumsum(sizes) - sizes
        start, end = run_bounds(words, text)
        # Sum of the hashes, each times a power that tells its place in the run.
        key, power = np.zeros(len(start), np.uint64), np.uint64(1)
        for n in range(int((end - start).max(initial=-1)) + 1):
            inside = np.flatnonzero(start + n <= end) if n else slice(None)
            key[inside] += hashes.view(np.uint64)[start[inside] + n] * power
            power = np.uint64(int(power) * 0x9E3779B97F4A7C15 % 2**64)
        own = text[start]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc").take(pa.array(own)), pa.array((start - first[own]).astype(np.int32)),
             pa.array((end - first[own]).astype(np.int32)), pa.array(key.view(np.int64))], ["doc", "at", "end", "h"])


def run_bounds(words: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last lines of the shortest runs of ``MIN_BLOCK_WORDS`` words from and up to each line.

    Together they cover every line of any block that has so many words. No run leaves its text.
    """
    total = np.cumsum(words, dtype=np.int64)
    before, filled = total - words, np.flatnonzero(words > 0)
    end = np.searchsorted(total, before[filled] + MIN_BLOCK_WORDS)
    start = np.searchsorted(before, total[filled] - MIN_BLOCK_WORDS, "right") - 1
    bounds = np.concatenate((np.stack((filled, end), 1)[end < len(words)], np.stack((start, filled), 1)[start >= 0]))
    bounds = bounds[text[bounds[:, 0]] == text[bounds[:, 1]]]
    keys = np.unique(bounds[:, 0] * (len(words) + 1) + bounds[:, 1])
    return keys // (len(words) + 1), keys % (len(words) + 1)


def _aligned(pairs: DataFrame, sketches: DataFrame) -> DataFrame:
    """Lines (``doc``, ``at``) of each pair's later document that lie in a block common to both."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            later = [[(x["h"], x["words"]) for x in lines] for lines in batch.column("lines").to_pylist()]
            earlier = [[x["h"] for x in lines] for lines in batch.column("first_lines").to_pylist()]
            cut = [repeated_lines(a, [h for h, _ in b], [n for _, n in b]) for a, b in zip(earlier, later)]
            yield pa.RecordBatch.from_arrays([batch.column("doc"), pa.array(cut, pa.list_(pa.int32()))], ["doc", "cut"])

    first = sketches.select(F.col("doc").alias("first"), F.col("lines").alias("first_lines")).distinct()
    both = pairs.join(first, "first").join(sketches.distinct(), "doc").select("doc", "lines", "first_lines")
    cuts = both.mapInArrow(run, "doc struct<id:long,version:long>, cut array<int>")
    return cuts.select("doc", F.explode("cut").alias("at"))


def repeated_lines(earlier: list[int], later: list[int], words: list[int], least: int = MIN_BLOCK_WORDS) -> list[int]:
    """Places in ``later`` of lines that align with ``earlier`` in blocks of ``least`` words or more."""
    matched = sorted(patience_matches(earlier, later))
    cut: list[int] = []
    block: list[int] = []
    for n, (i, j) in enumerate(matched):
        if n and (i - 1, j - 1) != matched[n - 1]:
            cut += block if sum(words[k] for k in block) >= least else []
            block = []
        block.append(j)
    return cut + (block if sum(words[k] for k in block) >= least else [])


def patience_matches(a: list[int], b: list[int]) -> list[tuple[int, int]]:
    """Pairs of places at which ``a`` and ``b`` hold the same line, rising in both (patience diff).

    Lines found once in each are matched along their longest common order. What lies between two
    matches, and equal lines next to them, are then treated alike.
    """
    found: list[tuple[int, int]] = []
    spans = [(0, len(a), 0, len(b))]
    while spans:
        i, i_end, j, j_end = spans.pop()
        while i < i_end and j < j_end and a[i] == b[j]:
            found.append((i, j))
            i, j = i + 1, j + 1
        while i < i_end and j < j_end and a[i_end - 1] == b[j_end - 1]:
            i_end, j_end = i_end - 1, j_end - 1
            found.append((i_end, j_end))
        if i == i_end or j == j_end:
            continue
        times_a, times_b = Counter(a[i:i_end]), Counter(b[j:j_end])
        place = {line: k for k, line in enumerate(b[j:j_end], j) if times_b[line] == 1}
        anchors = _longest_rise([(k, place[line]) for k, line in enumerate(a[i:i_end], i) if times_a[line] == 1 and line in place])
        for k, m in anchors:
            spans.append((i, k, j, m))
            i, j = k, m  # the match itself opens the next span
        if anchors:
            spans.append((i, i_end, j, j_end))
    return found


def _longest_rise(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Longest selection of ``pairs``, which rise in the first place, that rises in the second too."""
    tops: list[int] = []
    at: list[int] = []
    back: list[int] = []
    for n, (_, m) in enumerate(pairs):
        pile = bisect_left(tops, m)
        back.append(at[pile - 1] if pile else -1)
        tops[pile:pile + 1], at[pile:pile + 1] = [m], [n]
    out, n = [], at[-1] if at else -1
    while n >= 0:
        out.append(pairs[n])
        n = back[n]
    return out[::-1]
