"""Encoding and decoding with a SentencePiece model on the ``tokenizers`` library.

The model file gives the pieces with their scores and types, the normaliser settings and
the model type. From these the same tokenizer is rebuilt: spaces become the metaspace sign,
a unigram model keeps its scores, a BPE model gets its merges in the order of the scores,
and unknown characters fall back to byte pieces. Every distinct piece of text that a task
meets for the first time is also encoded by the SentencePiece library, and documents in
which both disagree are marked.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.storage import read_table
from strata.llm.word_tokens import CACHED_WORDS, PieceCache, text_groups

METASPACE = "▁"
UNIGRAM, BPE = 1, 2
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = 1, 2, 3, 4, 5, 6
# A run of spaces and what follows up to the next space.
_PIECE = re.compile(r" *[^ ]+| +")


def _merges(scores: dict[str, float]) -> list[tuple[str, str]]:
    """All ways to build a piece from two others, best piece first."""
    found = []
    for piece, score in scores.items():
        for cut in range(1, len(piece)):
            left, right = piece[:cut], piece[cut:]
            if left in scores and right in scores:
                found.append((-score, len(found), left, right))
    return [(left, right) for _, _, left, right in sorted(found)]


def build_tokenizer(model: bytes):
    """The ``tokenizers`` twin of a SentencePiece model given as the bytes of its file.

    Models with a character map of their own or with white space inside pieces are refused,
    because their texts cannot be cut at spaces.
    """
    from sentencepiece import sentencepiece_model_pb2
    from tokenizers import Regex, Tokenizer, decoders, models, normalizers, pre_tokenizers

    proto = sentencepiece_model_pb2.ModelProto()
    proto.ParseFromString(model)
    rules, trainer = proto.normalizer_spec, proto.trainer_spec
    if any(METASPACE in p.piece.lstrip(METASPACE) for p in proto.pieces if p.type == NORMAL):
        raise ValueError("pieces with a space after other characters are not supported")
    unknown = next(i for i, p in enumerate(proto.pieces) if p.type == UNKNOWN)
    if trainer.model_type == UNIGRAM:
        core = models.Unigram([(p.piece, p.score) for p in proto.pieces], unknown, trainer.byte_fallback)
    elif trainer.model_type == BPE:
        usable = {p.piece: p.score for p in proto.pieces if p.type in (NORMAL, USER_DEFINED)}
        vocabulary = {p.piece: i for i, p in enumerate(proto.pieces)}
        core = models.BPE(vocabulary, _merges(usable), unk_token=proto.pieces[unknown].piece, fuse_unk=True, byte_fallback=trainer.byte_fallback)
    else:
        raise ValueError(f"unsupported model type {trainer.model_type}")
    tokenizer = Tokenizer(core)
    steps = []
    if rules.precompiled_charsmap:
        steps.append(normalizers.Precompiled(rules.precompiled_charsmap))
    if rules.remove_extra_whitespaces:
        steps += [normalizers.Strip(), normalizers.Replace(Regex(" {2,}"), " ")]
    if rules.add_dummy_prefix:
        steps.append(normalizers.Prepend(METASPACE))
    steps.append(normalizers.Replace(" ", METASPACE))
    tokenizer.normalizer = normalizers.Sequence(steps)
    tokenizer.pre_tokenizer = pre_tokenizers.Split(Regex(f"{METASPACE}*[^{METASPACE}]+|{METASPACE}+"), "isolated")
    strip = [decoders.Strip(" ", 1, 0)] if rules.add_dummy_prefix else []
    tokenizer.decoder = decoders.Sequence([decoders.Replace(METASPACE, " "), decoders.ByteFallback(), decoders.Fuse(), *strip])
    return tokenizer


class PieceEncoder:
    """Encodes texts with both libraries' results compared on every new piece of text."""

    def __init__(self, model: bytes, cached_words: int = CACHED_WORDS) -> None:
        from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2
        from tokenizers import normalizers

        proto = sentencepiece_model_pb2.ModelProto()
        proto.ParseFromString(model)
        rules = proto.normalizer_spec
        self.by_piece = not rules.precompiled_charsmap and not rules.remove_extra_whitespaces and rules.add_dummy_prefix
        self.tokenizer = build_tokenizer(model)
        if self.by_piece:
            self.tokenizer.normalizer = normalizers.Replace(" ", METASPACE)
        self.reference = SentencePieceProcessor(model_proto=model)
        self.unlike: set[str] = set()
        self.cache = PieceCache(self._encode_new, cached_words)

    def _encode_new(self, pieces: list[str]) -> list[list[int]]:
        """Ids of pieces that start with their space; the other library adds that space itself."""
        found = [x.ids for x in self.tokenizer.encode_batch_fast(pieces, add_special_tokens=False)]
        spaced = [i for i, p in enumerate(pieces) if p[0] == " " and p != " "]
        expected = self.reference.encode([pieces[i][1:] for i in spaced], num_threads=1)
        self.unlike.update(pieces[i] for i, ids in zip(spaced, expected) if ids != found[i])
        return found

    def encode(self, texts: list[str]) -> tuple[list[np.ndarray], list[bool]]:
        """The ids of every text, and whether both libraries agree on them."""
        if not self.by_piece:
            found = [x.ids for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
            expected = self.reference.encode(texts, num_threads=1)
            return [np.array(x, dtype=np.uint32) for x in found], [a == b for a, b in zip(found, expected)]
        if len(self.unlike) > self.cache.limit:
            self.unlike, self.cache = set(), PieceCache(self._encode_new, self.cache.limit)
        pieces = [_PIECE.findall(" " + text) if text else [] for text in texts]
        return self.cache.ids(pieces), [not self.unlike or self.unlike.isdisjoint(p) for p in pieces]


@lru_cache(maxsize=1)
def piece_encoder(model: bytes, cached_words: int) -> PieceEncoder:
    """The encoder of a model, which the tasks of one Python worker share."""
    return PieceEncoder(model, cached_words)


def _piece_bytes(model: bytes) -> list[bytes]:
    """What every id stands for in a decoded text."""
    from sentencepiece import sentencepiece_model_pb2

    proto = sentencepiece_model_pb2.ModelProto()
    proto.ParseFromString(model)
    silent = (CONTROL, UNUSED)
    return [
        bytes([int(p.piece[3:5], 16)]) if p.type == BYTE
        else b"" if p.type in silent
        else " ⁇ ".encode() if p.type == UNKNOWN
        else p.piece.replace(METASPACE, " ").encode()
        for p in proto.pieces
    ]


def decode(ids: np.ndarray, pieces: list[bytes]) -> str:
    """The text of ids, without the space that encoding puts in front."""
    text = b"".join(map(pieces.__getitem__, ids.tolist())).decode("utf-8", "replace")
    return text[1:] if text[:1] == " " else text


def encode_texts(docs: DataFrame, model: bytes, threads: int = 2, cached_words: int = CACHED_WORDS) -> DataFrame:
    """``docs`` with ``ids``, ``n_pieces``, ``agrees`` and ``restored`` for each whole ``text``.

    ``agrees`` tells that both libraries give these ids, ``restored`` that decoding them
    gives the text back. A null text is empty. Each task encodes with ``threads`` threads and
    keeps the ids of ``cached_words`` pieces of text.
    """

    @F.arrow_udf("struct<ids: array<int>, n_pieces: long, agrees: boolean, restored: boolean>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        os.environ.setdefault("RAYON_NUM_THREADS", str(threads))
        encoder, pieces = piece_encoder(model, cached_words), _piece_bytes(model)
        for batch in batches:
            lists, lengths, agrees, restored = [], [], [], []
            for texts in text_groups(batch):
                ids, same = encoder.encode(texts)
                lengths += [len(x) for x in ids]
                ends = np.cumsum([0, *lengths[len(lengths) - len(ids) :]]).astype(np.int32)
                lists.append(pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids).astype(np.int32))))
                agrees += same
                restored += [decode(x, pieces) == text for x, text in zip(ids, texts)]
            found = pa.concat_arrays(lists) if lists else pa.array([], pa.list_(pa.int32()))
            yield pa.StructArray.from_arrays(
                [found, pa.array(lengths, pa.int64()), pa.array(agrees, pa.bool_()), pa.array(restored, pa.bool_())],
                names=["ids", "n_pieces", "agrees", "restored"],
            )

    return docs.withColumn("_found", encode(F.col("text").cast("string"))).select(*docs.columns, "_found.*")


def read_model(folder: str | None = None) -> bytes:
    """The model file of ``folder``, by default the one that ``TOKENIZER_DIR`` names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def encode_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The ids of the documents that came in, with the checks of both directions.

    Executors that ran earlier stages have less memory left, so fewer pieces are kept.
    """
    return encode_texts(docs.select("doc_id", "text"), read_model(), cached_words=400_000).drop("text")


def document_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The piece ids of all documents, with the checks of both directions."""
    return encode_texts(read_table(spark, tables_dir, "documents").select("doc_id", "text"), read_model()).drop("text")
