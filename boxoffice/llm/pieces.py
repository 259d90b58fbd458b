"""Encoding texts to the ids of a SentencePiece vocabulary, and decoding them."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxoffice.llm.tables import with_fields

#: Encoded words that a worker remembers before it starts afresh.
REMEMBERED = 400_000

# The vocabulary writes a blank as U+2581, so that character in a text acts as one.
_UNIT = re.compile(r"[ \n\u2581]+[^ \n\u2581]*|[^ \n\u2581]+")


def encode_texts(docs: DataFrame, model: bytes) -> DataFrame:
    """Add ``ids`` (array<int>) and ``n_tokens`` to every document; the other columns stay.

    ``model`` is the content of a SentencePiece model file. The ids equal those of the library
    for the whole text. No start or end mark is added. A null text has null ``ids`` and no tokens; an
    empty one has an empty list. Existing columns named ``ids`` or ``n_tokens`` are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder(shared.value)
        for batch in batches:
            texts = batch.column(batch.schema.get_field_index("text"))
            found = [None if t is None else encoder.encode(t) for t in texts.to_pylist()]
            sizes = np.array([0 if x is None else len(x) // 4 for x in found], np.int64)
            ends = np.concatenate(([0], np.cumsum(sizes))).astype(np.int32)
            values = pa.array(np.frombuffer(b"".join(x for x in found if x), np.int32))
            missing = pa.array([x is None for x in found])
            ids = pa.ListArray.from_arrays(pa.array(ends), values, mask=missing)
            yield pa.RecordBatch.from_arrays([*batch.columns, ids, pa.array(sizes)], [*batch.schema.names, "ids", "n_tokens"])

    rows = docs.drop("ids", "n_tokens").withColumn("text", F.col("text").cast("string"))
    return rows.mapInArrow(run, with_fields(rows, ids="array<int>", n_tokens="long"))


def decode_ids(encoded: DataFrame, model: bytes) -> DataFrame:
    """Add ``decoded``, the text that the array ``ids`` stands for; null ``ids`` give null."""
    shared = encoded.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = sentencepiece.SentencePieceProcessor(model_proto=shared.value)
        for batch in batches:
            ids = batch.column(batch.schema.get_field_index("ids"))
            values, ends = ids.values.to_numpy(zero_copy_only=False), ids.offsets.to_pylist()
            spans = zip(ids.is_valid().to_pylist(), ends, ends[1:])
            texts = [(vocabulary.decode(values[a:b].tolist()) if a < b else "") if valid else None for valid, a, b in spans]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], [*batch.schema.names, "decoded"])

    rows = encoded.drop("decoded")
    return rows.mapInArrow(run, with_fields(rows, decoded="string"))


class WordEncoder:
    """Encodes a text word by word and remembers the words.

    No piece of the vocabulary has a blank after another character, and none has a line feed, so
    no merge crosses the start of a run of blanks or line feeds: the ids of a text are those of
    the units between such starts, one after the other, however long the text is.
    """

    def __init__(self, model: bytes):
        self.vocabulary = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = map(self.vocabulary.id_to_piece, range(self.vocabulary.get_piece_size()))
        self.splits = not any("▁" in p.lstrip("▁") or "\n" in p for p in pieces)
        self.blank = self.vocabulary.piece_to_id("▁")
        self.known = _Known(self._unit)

    def encode(self, text: str) -> bytes:
        """The ids as 32-bit integers in a row."""
        units = _UNIT.findall(text) if self.splits else [text]
        if not units:
            return b""
        return self._ids(units[0]) + b"".join(map(self.known.__getitem__, units[1:]))

    def _unit(self, unit: str) -> bytes:
        """Ids of a unit that follows another."""
        if unit[0] == "\n":
            return self._ids(unit)[4:]  # without the blank that the library sets before every text
        return self._ids(unit[1:]) if len(unit) > 1 else np.int32(self.blank).tobytes()

    def _ids(self, text: str) -> bytes:
        return np.array(self.vocabulary.encode(text), np.int32).tobytes()


class _Known(dict):
    """Ids of the units met so far; a new one is encoded when it is first asked for."""

    def __init__(self, encode: Callable[[str], bytes]):
        super().__init__()
        self.encode = encode

    def __missing__(self, unit: str) -> bytes:
        if len(self) >= REMEMBERED:
            self.clear()
        ids = self[unit] = self.encode(unit)
        return ids
