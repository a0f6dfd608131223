"""SentencePiece encoding and decoding by shortest paths through a weighted transducer.

The model file is compiled into one transducer: the normaliser maps spaces to
the visible space mark and puts one in front, each piece is an arc that reads
its characters and writes its id, and a character without a piece is read by
arcs that write its bytes. An arc costs one; an arc that merging would not
leave after the piece before it costs infinity. Composing the transducer with a
text gives a lattice whose cheapest path, found by dynamic programming over
(min, +), is the model's encoding. Space marks only start pieces, so the
lattice of a text is the chain of its words' lattices, and each distinct word
is solved once per task.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from sentencepiece import sentencepiece_model_pb2

from adloom.llm.common import small_batches
from adloom.llm.piece_lattice import PieceLattice, WordCache

SPACE = "▁"
WORD = re.compile(" +[^ ]*|[^ ]+")
NORMAL, BYTE = 1, 6  # piece types of the model format
BPE = 2  # model type


class PieceTransducer:
    """One compiled model: text to ids and back."""

    def __init__(self, model: bytes):
        proto = sentencepiece_model_pb2.ModelProto()
        proto.ParseFromString(model)
        rules = proto.normalizer_spec
        if proto.trainer_spec.model_type != BPE or not proto.trainer_spec.byte_fallback:
            raise ValueError("only BPE models with byte fallback are supported")
        if rules.precompiled_charsmap or rules.remove_extra_whitespaces or not rules.escape_whitespaces:
            raise ValueError("only models that keep the text's characters are supported")
        self.prefix = " " if rules.add_dummy_prefix else ""
        # The space mark and a space mean the same, so pieces and texts are both held with plain spaces, which are shorter.
        self.ids = {p.piece.replace(SPACE, " "): i for i, p in enumerate(proto.pieces) if p.type == NORMAL}
        if any(" " in piece.lstrip(" ") for piece in self.ids):
            raise ValueError("a piece holds a space after other characters")
        ranks = {piece: -proto.pieces[i].score for piece, i in self.ids.items()}
        self._ranks = ranks
        first = {int(p.piece[1:-1], 16): i for i, p in enumerate(proto.pieces) if p.type == BYTE}
        self.byte_ids = [first[b] for b in range(256)]
        self.byte_of = {i: b for b, i in first.items()}
        self.texts = [p.piece.replace(SPACE, " ") if p.type == NORMAL else "" for p in proto.pieces]
        self._words = WordCache()

    @functools.cached_property
    def lattice(self) -> PieceLattice:
        """Arcs of the pieces; only encoding needs them."""
        return PieceLattice(list(self.ids), lambda a, b: self._ranks.get(a + b))

    def _word_ids(self, word: str) -> bytes:
        out: list[int] = []
        for piece in self.lattice.split(word):
            known = self.ids.get(piece)
            out.extend([known] if known is not None else [self.byte_ids[b] for b in piece.encode("utf-8", "replace")])
        return np.array(out, dtype=np.int32).tobytes()

    def encode(self, text: str) -> bytes:
        """Ids of ``text`` as packed 32-bit integers."""
        if not text:
            return b""
        known, words = self._words, WORD.findall(self.prefix + text.replace(SPACE, " "))
        try:
            return b"".join([known[word] for word in words])
        except KeyError:
            out = []
        for word in words:
            ids = known.get(word)
            if ids is None:
                ids = self._word_ids(word)
                known.put(word, ids)
            out.append(ids)
        return b"".join(out)

    def decode(self, ids: np.ndarray) -> str:
        """The text that ``ids`` stand for."""
        texts, byte_of = self.texts, self.byte_of
        listed = ids.tolist()
        text = "".join([texts[i] for i in listed])
        if not byte_of.keys().isdisjoint(listed):
            text = b"".join([bytes([byte_of[i]]) if i in byte_of else texts[i].encode() for i in listed]).decode("utf-8", "replace")
        return text[1:] if self.prefix and text.startswith(" ") else text


@functools.lru_cache(maxsize=2)
def _transducer(model: bytes) -> PieceTransducer:
    return PieceTransducer(model)


def _shared_model(df: DataFrame, model_path: str):
    with open(model_path, "rb") as file:
        return df.sparkSession.sparkContext.broadcast(file.read())


def encode_pieces(docs: DataFrame, model_path: str, id_column: str = "doc_id", text_column: str = "text",
                  decoded: bool = False) -> DataFrame:
    """Per document: its id, ``piece_ids`` (array of int) and ``n_pieces``; with ``decoded``, also the text they decode to.

    A null or empty text has no pieces. Repeated rows each get their row. The
    model file is read once here and sent to the tasks; it has a fixed size.
    """
    shared = _shared_model(docs, model_path)
    rows = docs.select(docs[id_column].alias("id"), docs[text_column].cast("string").alias("text"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        transducer = _transducer(shared.value)
        for batch in small_batches(batches):
            packed = [transducer.encode(t) if t else b"" for t in batch.column(1).to_pylist()]
            sizes = np.array([len(p) // 4 for p in packed], dtype=np.int32)
            ends = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
            ids = pa.array(np.frombuffer(b"".join(packed), dtype=np.int32))
            columns = {"id": batch.column(0), "piece_ids": pa.ListArray.from_arrays(pa.array(ends), ids), "n_pieces": pa.array(sizes)}
            if decoded:
                columns["text"] = pa.array([transducer.decode(np.frombuffer(p, dtype=np.int32)) for p in packed], pa.string())
            yield pa.RecordBatch.from_pydict(columns)

    schema = f"id {rows.schema['id'].dataType.simpleString()}, piece_ids array<int>, n_pieces int" + ", text string" * decoded
    return rows.mapInArrow(encode, schema).withColumnRenamed("id", id_column)


def decode_pieces(encoded: DataFrame, model_path: str, ids_column: str = "piece_ids", text_column: str = "text") -> DataFrame:
    """Add ``text_column`` with the text of each row's ids; null or empty ids give an empty text."""
    shared = _shared_model(encoded, model_path)
    columns = [c for c in encoded.columns if c != text_column]
    rows = encoded.select(*[encoded[c] for c in columns])
    at = columns.index(ids_column)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        transducer = _transducer(shared.value)
        for batch in small_batches(batches):
            lists = batch.column(at)
            flat, ends = lists.values.to_numpy(zero_copy_only=False), lists.offsets.to_numpy()
            texts = [transducer.decode(flat[a:b]) for a, b in zip(ends[:-1], ends[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], names=[*columns, text_column])

    return rows.mapInArrow(decode, T.StructType([*rows.schema.fields, T.StructField(text_column, T.StringType())]))
