"""SentencePiece (merge type) encoding and decoding with a prefix table.

The encoding of a text under merge rules has one last token per prefix.  So
instead of replaying merges, the encoder walks the text once: an automaton
reports every vocabulary piece that ends at a position, the piece whose
predecessor (the last token of the prefix before it) is compatible with it is
stored as that prefix's last token, and the ids are read off backwards.  Two
pieces are compatible when encoding their concatenation gives exactly these
two.  The time is linear in the text, however long it is.

No piece holds a space mark after another character, so texts fall apart at
word starts and each distinct word is encoded once per worker.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = "▁"
# Words and pairs of pieces kept per Python worker (about 50 MB each), and the
# longest word worth keeping.
CACHED_WORDS = 200_000
CACHED_PAIRS = 300_000
CACHED_LENGTH = 48

NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6
# How Python marks bytes that form no character.
INVALID = re.compile("[\udc80-\udcff]")


class Vocabulary(NamedTuple):
    """Pieces in id order with their merge scores and kinds."""
    pieces: list[str]
    scores: list[float]
    kinds: list[int]
    dummy_prefix: bool
    unknown_surface: str


def load_vocabulary(model_path: str) -> Vocabulary:
    """Read a model file.  Only merge-type models with byte fallback and no
    text normalisation are accepted."""
    from sentencepiece import sentencepiece_model_pb2

    model = sentencepiece_model_pb2.ModelProto()
    with open(model_path, "rb") as f:
        model.ParseFromString(f.read())
    norm, trainer = model.normalizer_spec, model.trainer_spec
    if (trainer.model_type != trainer.BPE or not trainer.byte_fallback
            or norm.precompiled_charsmap or norm.remove_extra_whitespaces):
        raise ValueError(f"{model_path}: needs a merge-type model with byte "
                         "fallback and identity normalisation")
    kinds = [p.type for p in model.pieces]
    if set(kinds) - {NORMAL, UNKNOWN, CONTROL, BYTE}:
        raise ValueError(f"{model_path}: user-defined pieces are not supported")
    return Vocabulary([p.piece for p in model.pieces], [p.score for p in model.pieces],
                      kinds, norm.add_dummy_prefix, trainer.unk_surface)


def merge_pieces(text: str, scores: dict[str, float]) -> list[str]:
    """Merge adjacent symbols, best score first and leftmost among equals,
    until no neighbours form a piece.  Used on strings of at most two pieces."""
    parts = list(text)
    while len(parts) > 1:
        best, at = None, -1
        for i in range(len(parts) - 1):
            score = scores.get(parts[i] + parts[i + 1])
            if score is not None and (best is None or score > best):
                best, at = score, i
        if best is None:
            break
        parts[at:at + 2] = [parts[at] + parts[at + 1]]
    return parts


class Encoder:
    """Encodes texts to ids; built once per Python worker."""

    def __init__(self, vocabulary: Vocabulary):
        import ahocorasick

        self.dummy_prefix = vocabulary.dummy_prefix
        self.scores = {p: s for p, s, k in zip(*vocabulary[:3]) if k == NORMAL}
        self.ids = {p: i for i, (p, k) in enumerate(zip(vocabulary.pieces, vocabulary.kinds))
                    if k == NORMAL}
        self.byte_ids = {int(p[3:5], 16): i for i, (p, k) in
                         enumerate(zip(vocabulary.pieces, vocabulary.kinds)) if k == BYTE}
        self.automaton = ahocorasick.Automaton()
        crosses = False
        for piece in self.scores:
            if merge_pieces(piece, self.scores) == [piece]:
                self.automaton.add_word(piece, piece)
            crosses |= SPACE in piece.lstrip(SPACE) or "\n" in piece
        self.automaton.make_automaton()
        # One chunk is a word with the space marks before it.
        self.chunks = re.compile("(?s).+" if crosses else
                                 f"{SPACE}*[^{SPACE}\n]+|{SPACE}+|\n")
        self.compatible: dict[tuple[str, str], bool] = {}
        self.known: dict[str, bytes] = {}

    def _encode_chunk(self, chunk: str) -> bytes:
        # last[i]: last token of the encoding of chunk[:i]; None after a
        # character outside the vocabulary, which nothing merges with.
        last: list[str | None] = [None] * (len(chunk) + 1)
        compatible = self.compatible
        for end, piece in self.automaton.iter(chunk):
            if last[end + 1]:
                continue
            before = last[end + 1 - len(piece)]
            if before:
                pair = (before, piece)
                fits = compatible.get(pair)
                if fits is None:
                    fits = merge_pieces(before + piece, self.scores) == [before, piece]
                    if len(compatible) >= CACHED_PAIRS:
                        compatible.clear()
                    compatible[pair] = fits
                if not fits:
                    continue
            last[end + 1] = piece
        ids, at = [], len(chunk)
        while at:
            piece = last[at]
            if piece is None:
                ids += [self.byte_ids[b] for b in reversed(chunk[at - 1].encode())]
                at -= 1
            else:
                ids.append(self.ids[piece])
                at -= len(piece)
        return np.array(ids[::-1], np.int32).tobytes()

    def encode(self, text: str) -> bytes:
        """The ids of a text as packed 32-bit integers."""
        if not text:
            return b""
        text = text.replace(" ", SPACE)
        chunks = self.chunks.findall(SPACE + text if self.dummy_prefix else text)
        known = self.known
        out = []
        for chunk in chunks:
            ids = known.get(chunk)
            if ids is None:
                ids = self._encode_chunk(chunk)
                if len(chunk) <= CACHED_LENGTH:
                    if len(known) >= CACHED_WORDS:
                        known.clear()
                    known[chunk] = ids
            out.append(ids)
        return b"".join(out)


class Decoder:
    """Turns id lists back into text."""

    def __init__(self, vocabulary: Vocabulary):
        surfaces = []
        for piece, kind in zip(vocabulary.pieces, vocabulary.kinds):
            if kind == BYTE:
                surfaces.append(bytes([int(piece[3:5], 16)]))
            elif kind == CONTROL:
                surfaces.append(b"")
            elif kind == UNKNOWN:
                surfaces.append(vocabulary.unknown_surface.encode())
            else:
                surfaces.append(piece.replace(SPACE, " ").encode())
        self.surfaces = pa.array(surfaces, pa.large_binary())
        self.spaced = np.array([k == NORMAL and p.startswith(SPACE)
                                for p, k in zip(vocabulary.pieces, vocabulary.kinds)])
        self.silent = np.array([k == CONTROL for k in vocabulary.kinds])
        self.dummy_prefix = vocabulary.dummy_prefix

    def decode(self, ids: np.ndarray) -> str:
        """The text of an id list; bytes that form no character become the
        replacement character."""
        if not len(ids):
            return ""
        taken = self.surfaces.take(pa.array(ids))
        ends = np.frombuffer(taken.buffers()[1], np.int64)
        data = taken.buffers()[2].to_pybytes()
        silent = self.silent[ids]
        first = np.argmin(silent)
        prefix = int(self.dummy_prefix and self.spaced[ids[first]])
        # Bytes on both sides of a control piece never join to a character.
        cuts = [prefix, *np.maximum(ends[1:len(ids)][silent[1:]], prefix), ends[len(ids)]]
        return "".join(INVALID.sub("\N{REPLACEMENT CHARACTER}",
                                   data[a:b].decode(errors="surrogateescape"))
                       for a, b in zip(cuts, cuts[1:]))


_workers: dict[int, tuple[Encoder, Decoder]] = {}


def _coders(vocabulary) -> tuple[Encoder, Decoder]:
    """The coders of this Python worker, built on first use."""
    key = hash((len(vocabulary.value.pieces), tuple(vocabulary.value.pieces[-50:])))
    if key not in _workers:
        _workers.clear()
        _workers[key] = Encoder(vocabulary.value), Decoder(vocabulary.value)
    return _workers[key]


def encode_decode(docs: DataFrame, model_path: str | None = None) -> DataFrame:
    """Encode every whole text and decode the ids again.

    Returns ``doc_id``, ``ids`` (array of int) and ``decoded`` (string), one
    row per input row, in one pass without a shuffle.  A null text counts as
    empty: no ids, an empty decoded text.  ``model_path`` defaults to the
    32k merge model in the folder that TOKENIZER_DIR names; it is read once on
    the driver and its vocabulary (of fixed size) is broadcast."""
    path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    vocabulary = docs.sparkSession.sparkContext.broadcast(load_vocabulary(path))
    doc_type = docs.schema["doc_id"].dataType.simpleString()

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, decoder = _coders(vocabulary)
        for batch in batches:
            # Small steps keep the memory of a worker flat on long texts.
            for start in range(0, batch.num_rows, 256):
                rows = batch.slice(start, 256)
                packed = [encoder.encode(t) for t in rows.column(1).to_pylist()]
                ends = np.cumsum([0] + [len(p) // 4 for p in packed]).astype(np.int32)
                ids = np.frombuffer(b"".join(packed), np.int32)
                texts = [decoder.decode(ids[a:b]) for a, b in zip(ends[:-1], ends[1:])]
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0), pa.ListArray.from_arrays(pa.array(ends), pa.array(ids)),
                     pa.array(texts, pa.string())], ["doc_id", "ids", "decoded"])

    return (docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
                .mapInArrow(code, f"doc_id {doc_type}, ids array<int>, decoded string"))
