"""SentencePiece encoding and decoding on the tokenizers library.

A SentencePiece model file is parsed once on the driver and rebuilt as a
tokenizer of the ``tokenizers`` library: its normaliser, the metaspace marker,
unigram scores or byte-pair merges, and byte fallback. Tasks encode Arrow
batches with several threads. ``encoding_differences`` checks the rebuilt
tokenizer against the SentencePiece library itself.
"""

from __future__ import annotations

import os
import struct
from collections.abc import Iterable, Iterator
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex, Tokenizer, decoders, models, normalizers

MARK = "▁"  # stands for a space
UNIGRAM, BPE = 1, 2
UNKNOWN, CONTROL, USER_DEFINED, BYTE = 2, 3, 4, 6
BATCH_BYTES = 1 << 18  # text encoded at a time; its tokens take far more memory than the text


def _fields(data: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Field numbers and raw values of one protobuf message."""
    at = 0

    def varint() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = data[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(data):
        key = varint()
        if key & 7 == 0:
            yield key >> 3, varint()
            continue
        size = {1: 8, 5: 4}.get(key & 7) or varint()
        yield key >> 3, data[at:at + size]
        at += size


class PieceModel(NamedTuple):
    """What a SentencePiece model file holds, as far as encoding needs it."""

    pieces: list[tuple[str, float, int]]  # text, score, type
    kind: int
    byte_fallback: bool
    chars_map: bytes
    add_prefix: bool
    squeeze_spaces: bool


def read_model(data: bytes) -> PieceModel:
    """Parse a serialized model; settings that it leaves out have their defaults."""
    pieces, trainer, normalizer = [], {}, {}
    for field, value in _fields(data):
        if field == 1:
            piece = dict(_fields(value))
            pieces.append((piece[1].decode(), struct.unpack("<f", piece.get(2, bytes(4)))[0], piece.get(3, 1)))
        elif field == 2:
            trainer = dict(_fields(value))
        elif field == 3:
            normalizer = dict(_fields(value))
    return PieceModel(pieces, trainer.get(3, UNIGRAM), bool(trainer.get(35, 0)), normalizer.get(2, b""),
                      bool(normalizer.get(3, 1)), bool(normalizer.get(4, 1)))


def _merges(model: PieceModel) -> list[tuple[str, str]]:
    """Pairs of pieces in the order in which they merge: best resulting piece first."""
    ids = {piece: i for i, (piece, _, kind) in enumerate(model.pieces) if kind not in (UNKNOWN, CONTROL, BYTE)}
    merges = []
    for piece in sorted(ids, key=lambda p: (-model.pieces[ids[p]][1], ids[p])):
        pairs = [(piece[:i], piece[i:]) for i in range(1, len(piece)) if piece[:i] in ids and piece[i:] in ids]
        merges += sorted(pairs, key=lambda pair: (ids[pair[0]], ids[pair[1]]))
    return merges


def build_tokenizer(model: PieceModel) -> Tokenizer:
    """The same tokenizer, for the ``tokenizers`` library."""
    unknown = next((i for i, piece in enumerate(model.pieces) if piece[2] == UNKNOWN), 0)
    if model.kind == UNIGRAM:
        # marked text has no spaces, so names with a space keep these pieces from matching it
        names = {UNKNOWN: " \u2047 ", CONTROL: " {}"}
        pieces = [(names.get(kind, "{}").replace("{}", piece), score) for piece, score, kind in model.pieces]
        backend = models.Unigram(pieces, unknown, model.byte_fallback)
    elif model.kind == BPE:
        vocabulary = {piece: i for i, (piece, _, _) in enumerate(model.pieces)}
        backend = models.BPE(vocabulary, _merges(model), unk_token=model.pieces[unknown][0], fuse_unk=True,
                             byte_fallback=model.byte_fallback)
    else:
        raise ValueError("only unigram and byte-pair models can be rebuilt")
    tokenizer = Tokenizer(backend)
    steps = [normalizers.Precompiled(model.chars_map)] if model.chars_map else []
    if model.squeeze_spaces:
        steps += [normalizers.Replace(Regex(" {2,}"), " "), normalizers.Strip()]
    steps += [normalizers.Prepend(MARK)] * model.add_prefix + [normalizers.Replace(" ", MARK)]
    tokenizer.normalizer = normalizers.Sequence(steps)
    tokenizer.decoder = decoders.Sequence(
        [decoders.ByteFallback(), decoders.Fuse(), decoders.Replace(MARK, " ")]
        + [decoders.Strip(" ", 1, 0)] * model.add_prefix)
    return tokenizer


def _prepared(data: bytes) -> tuple[str, str | None]:
    """The tokenizer of a serialized model as text, and what each text starts with once its marks are set.

    A model that changes nothing but spaces gets its marks from plain string
    replacement, which is cheaper than a normaliser that keeps track of every
    character. For other models the normaliser sets them: the start is None.
    """
    model = read_model(data)
    tokenizer = build_tokenizer(model)
    if model.chars_map or model.squeeze_spaces:
        return tokenizer.to_str(), None
    tokenizer.normalizer = normalizers.Sequence([])
    return tokenizer.to_str(), MARK * model.add_prefix


def _encode(tokenizer: Tokenizer, start: str | None, texts: list[str]) -> list[list[int]]:
    """Ids of each text; an empty text has none."""
    marked = texts if start is None else [start + text.replace(" ", MARK) for text in texts]
    found = tokenizer.encode_batch_fast(marked, add_special_tokens=False)
    return [encoding.ids if text else [] for encoding, text in zip(found, texts)]


@lru_cache(maxsize=4)
def _loaded(tokenizer: str, threads: int) -> Tokenizer:
    os.environ["TOKENIZERS_PARALLELISM"] = "true"
    os.environ.setdefault("RAYON_NUM_THREADS", str(threads))
    return Tokenizer.from_str(tokenizer)


def _portions(texts: Iterable[str], most: int = BATCH_BYTES) -> Iterator[list[str]]:
    """Whole texts in runs of about ``most`` characters."""
    run, size = [], 0
    for text in texts:
        run.append(text)
        size += len(text)
        if size >= most:
            yield run
            run, size = [], 0
    if run:
        yield run


def model_path(folder: str | None = None) -> str:
    """The byte-pair model in ``folder``, or in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encode_documents(docs: DataFrame, path: str | None = None, id_col: str = "doc_id", text_col: str = "text",
                     threads: int = 2) -> DataFrame:
    """One row per document: id, ids, n_tokens and text, the text decoded from the ids.

    A null text counts as empty and gives no ids. Repeated rows are encoded
    each; an empty table gives an empty result. Strings that look like
    control symbols are ordinary text.
    """
    with open(path or model_path(), "rb") as file:
        ready, start = _prepared(file.read())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _loaded(ready, threads)
        for batch in batches:
            at = 0
            for run in _portions(text.as_py() or "" for text in batch["text"]):
                ids = _encode(tokenizer, start, run)
                decoded = tokenizer.decode_batch(ids, skip_special_tokens=False)
                yield pa.RecordBatch.from_arrays(
                    [batch["id"].slice(at, len(run)), pa.array(ids, pa.list_(pa.int32())), pa.array(decoded)],
                    names=["id", "ids", "text"])
                at += len(run)

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    encoded = rows.mapInArrow(encode, f"id {kind}, ids array<int>, text string")
    return encoded.select(F.col("id").alias(id_col), "ids", F.size("ids").alias("n_tokens"), "text")


def encoding_differences(docs: DataFrame, path: str | None = None, id_col: str = "doc_id",
                         text_col: str = "text") -> DataFrame:
    """Documents that the SentencePiece library encodes otherwise: id and both lists of ids."""
    with open(path or model_path(), "rb") as file:
        data = file.read()
    ready, start = _prepared(data)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from sentencepiece import SentencePieceProcessor

        tokenizer, other = _loaded(ready, 2), SentencePieceProcessor(model_proto=data)
        for batch in batches:
            rows = []
            for key, text in zip(batch["id"].to_pylist(), batch["text"].to_pylist()):
                ids, = _encode(tokenizer, start, [text or ""])
                if ids != (expected := other.encode(text or "")):
                    rows.append((key, ids, expected))
            columns = list(zip(*rows)) or [(), (), ()]
            lists = pa.list_(pa.int32())
            yield pa.RecordBatch.from_arrays(
                [pa.array(columns[0], batch["id"].type), pa.array(columns[1], lists), pa.array(columns[2], lists)],
                names=["id", "ids", "expected"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(compare, f"id {rows.schema['id'].dataType.simpleString()}, ids array<int>, expected array<int>")
