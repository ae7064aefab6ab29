"""SentencePiece encoding and decoding of whole text columns.

No piece of a model joins the end of one word to the mark (U+2581, a space) that
starts the next, so a text's pieces are those of its marked words. Within a
batch each distinct marked word is encoded once: the words are sorted, which
lays them out as the branches of a trie, and walked depth-first. The forward
pass keeps, for every prefix, its best score and last piece, and a word takes
over those of the prefix it shares with the word before it.

For merge-based (``bpe``) models only a pair of neighbours that merging itself
would leave apart may follow each other; a piece sequence is what merging gives
exactly when all its neighbours are such pairs, so the path found is the
library's own result.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache
from itertools import chain
from os.path import commonprefix

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from refinery.llm.hashing import chunks, text_buffer, word_hashes
from refinery.sources.tables import read_table

MARK = "▁"
_STORED_WORDS = 500_000
_ROWS = 1000


class PieceModel:
    """The pieces and scores of a SentencePiece model file, given as bytes."""

    def __init__(self, model: bytes, merges: bool):
        import sentencepiece

        processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = range(processor.get_piece_size())
        special = {i for i in ids if processor.is_control(i) or processor.is_unknown(i) or processor.is_byte(i) or processor.is_unused(i)}
        self.ids = {processor.id_to_piece(i): i for i in ids if i not in special}
        self.pieces = {i: piece for piece, i in self.ids.items()}
        self.scores = [processor.get_score(i) for i in ids]
        self.bytes = {int(processor.id_to_piece(i)[1:-1], 16): i for i in ids if processor.is_byte(i)}
        self.unknown = processor.unk_id()
        # The longest piece that ends in the same one or two characters.
        self.reach: dict[str, int] = {}
        for piece in self.ids:
            self.reach[piece[-2:]] = max(self.reach.get(piece[-2:], 1), len(piece))
        self.merges = merges
        self.unknown_score = min(self.scores, default=0.0) - 10
        from_byte = {i: bytes([value]) for value, i in self.bytes.items()}
        plain = [b"" if processor.is_control(i) else from_byte.get(i) or processor.id_to_piece(i).replace(MARK, " ").encode() for i in ids]
        if self.unknown >= 0:
            plain[self.unknown] = " ⁇ ".encode()
        self.plain = np.frombuffer(b"".join(plain), np.uint8)
        self.plain_offsets = np.concatenate([[0], np.cumsum([len(x) for x in plain])])
        self.edges = lru_cache(None)(self._edges)
        self.apart = lru_cache(1 << 16)(self._apart)
        self._forget()

    def _forget(self) -> None:
        """Start an empty store of encoded words: sorted hashes with their numbers, and all their ids in one array."""
        self.hashes, self.numbers = np.empty(0, np.uint64), np.empty(0, np.int32)
        self.flat = np.empty(0, np.int32)
        self.ends = np.zeros(1, np.int64)

    def _store(self, words: dict[int, str]) -> None:
        """Encode the given words, each under its hash."""
        if not words:
            return
        pieces = self.encode_words(words.values())
        own = [pieces[word] for word in words.values()]
        hashes = np.concatenate([self.hashes, np.fromiter(words, np.uint64, len(words))])
        numbers = np.concatenate([self.numbers, np.arange(len(self.numbers), len(hashes), dtype=np.int32)])
        order = np.argsort(hashes)
        self.hashes, self.numbers = hashes[order], numbers[order]
        self.flat = np.concatenate([self.flat, np.fromiter(chain.from_iterable(own), np.int32)])
        self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(np.fromiter(map(len, own), np.int64, len(own)))])

    def _find(self, hashes: np.ndarray) -> np.ndarray:
        """The number of each stored word, -1 for others."""
        if not len(self.hashes):
            return np.full(len(hashes), -1, np.int32)
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return np.where(self.hashes[at] == hashes, self.numbers[at], -1)

    def _edges(self, number: int) -> tuple[list[tuple[str, float]], list[tuple[str, float]]]:
        """What stands at a piece's left and right edge while it is merged from characters.

        Each with the score of the merge that takes it in; the whole piece, last
        in both lists, is never taken in.
        """
        parts = [*self.pieces[number]]
        left, right = [], []
        while len(parts) > 1:
            scored = [(self.scores[i], -at) for at in range(len(parts) - 1) if (i := self.ids.get(parts[at] + parts[at + 1])) is not None]
            if not scored:  # not reachable by merging
                break
            score, at = max(scored)
            at = -at
            if at == 0:
                left.append((parts[0], score))
            if at == len(parts) - 2:
                right.append((parts[-1], score))
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return [*left, (parts[0], -np.inf)], [*right, (parts[-1], -np.inf)]

    def _apart(self, left: int, right: int) -> bool:
        """Whether merging two pieces' characters ends in exactly these two pieces.

        It does unless, at some moment, merging across the border is the best
        step for what then stands there; of equal steps the leftmost comes first.
        """
        before, after = self.edges(left)[1], self.edges(right)[0]
        i = j = 0
        while True:
            (u, taken_u), (v, taken_v) = before[i], after[j]
            joined = self.ids.get(u + v)
            if joined is not None and self.scores[joined] > taken_u and self.scores[joined] >= taken_v:
                return False
            if i == len(before) - 1 and j == len(after) - 1:
                return True
            if taken_u >= taken_v:
                i += 1
            else:
                j += 1

    def encode_words(self, words: Iterable[str]) -> dict[str, list[int]]:
        """The piece ids of each distinct marked word."""
        found: dict[str, list[int]] = {}
        ids, scores, apart, reach, merges = self.ids.get, self.scores, self.apart, self.reach.get, self.merges
        # Per prefix length: best score, where its last piece starts, and that piece (None: a character without one).
        best, start, last = [0.0], [0], [None]
        before = ""
        for word in sorted(words):
            shared = len(commonprefix((before, word)))
            del best[shared + 1 :], start[shared + 1 :], last[shared + 1 :]
            for end in range(shared + 1, len(word) + 1):
                top, origin, piece = None, end - 1, None
                low = max(0, end - reach(word[end - 2 : end] if end > 1 else word[0], 1))
                if merges:  # only one piece can end here; most often it extends the one before
                    for at in chain((start[end - 1],), range(end - 1, low - 1, -1)):
                        number = ids(word[at:end])
                        if number is not None and (at == 0 or last[at] is None or apart(last[at], number)):
                            top, origin, piece = best[at] + scores[number], at, number
                            break
                else:
                    for at in range(low, end):
                        number = ids(word[at:end])
                        if number is not None and (top is None or best[at] + scores[number] > top):
                            top, origin, piece = best[at] + scores[number], at, number
                best.append(best[end - 1] + self.unknown_score if top is None else top)
                start.append(origin)
                last.append(piece)
            path, end = [], len(word)
            while end:
                if last[end] is not None:
                    path.append(last[end])
                elif self.bytes:
                    path += [self.bytes[b] for b in reversed(word[end - 1].encode())]
                elif not (end < len(word) and last[end + 1] is None):  # a run of unknown characters is one piece
                    path.append(self.unknown)
                end = start[end]
            path.reverse()
            found[word] = path
            before = word
        return found

    def encode(self, texts: pa.Array) -> pa.Array:
        """Piece ids of each text; a null stays null, an empty text has none."""
        texts = pc.replace_substring(texts, MARK, " ")
        marked = pc.if_else(pc.equal(texts, ""), texts, pc.binary_join_element_wise(" ", texts, ""))
        data, offsets = text_buffer(marked)
        split, new = [], {}
        for a, b in chunks(offsets):
            part, bounds = data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a]
            if not len(part):
                continue
            blank, line = part == 0x20, part == 0x0A
            first = np.ones(len(part), bool)
            first[1:] = (blank[1:] & ~blank[:-1]) | line[1:] | line[:-1]
            first[bounds[:-1][bounds[:-1] < len(part)]] = True
            starts = np.flatnonzero(first)
            ends = np.append(starts[1:], len(part))
            which, hashes = pd.factorize(word_hashes(part, starts, ends))
            at = np.empty(len(hashes), np.int64)
            at[which[::-1]] = np.arange(len(which))[::-1]
            unknown, raw = np.flatnonzero(self._find(hashes) < 0), part.tobytes()
            for key, first, last in zip(hashes[unknown].tolist(), starts[at[unknown]].tolist(), ends[at[unknown]].tolist(), strict=True):
                if key not in new:
                    new[key] = raw[first:last].decode().replace(" ", MARK)
            split.append((a, b, hashes, which.astype(np.int32), np.searchsorted(starts, bounds)))
        self._store(new)
        parts, sizes = [], np.zeros(len(texts), np.int64)
        for a, b, hashes, which, bounds in split:
            word = self._find(hashes)[which]
            counts = self.ends[word + 1] - self.ends[word]
            totals = np.cumsum(counts)
            parts.append(self.flat[np.repeat(self.ends[word] - (totals - counts), counts) + np.arange(totals[-1])])
            sizes[a:b] = np.diff(np.concatenate([[0], totals])[bounds])
        if len(self.numbers) > _STORED_WORDS:
            self._forget()
        ids = pa.array(np.concatenate(parts) if parts else np.empty(0, np.int32))
        bounds = pa.array(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32), mask=np.append(np.asarray(texts.is_null()), False))
        return pa.ListArray.from_arrays(bounds, ids)

    def decode(self, pieces: pa.Array) -> pa.Array:
        """The text of each list of piece ids; a null stays null."""
        values = np.asarray(pieces.flatten())
        counts = np.asarray(pc.fill_null(pc.list_value_length(pieces), 0)).astype(np.int64)
        texts, at = [], 0
        lengths = self.plain_offsets[values + 1] - self.plain_offsets[values]
        present = np.asarray(pieces.is_valid())
        for i, count in enumerate(counts.tolist()):
            own, size = values[at : at + count], lengths[at : at + count]
            at += count
            ends = np.cumsum(size)
            index = np.repeat(self.plain_offsets[own] - (ends - size), size) + np.arange(ends[-1] if count else 0)
            texts.append(self.plain[index].tobytes().decode("utf-8", "replace").removeprefix(" ") if present[i] else None)
        return pa.array(texts, pa.string())


@lru_cache(1)
def _loaded(model: bytes, merges: bool) -> PieceModel:
    return PieceModel(model, merges)


def _append(docs: DataFrame, column: str, name: str, kind: T.DataType, keep: Sequence[str], convert) -> DataFrame:
    kept = [c for c in dict.fromkeys(keep) if c != name]
    source = docs.select(*(docs[c] for c in kept), docs[column].alias(name))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a in range(0, batch.num_rows, _ROWS):
                part = batch.slice(a, _ROWS)
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], convert(part.column(len(kept)))], names=[*kept, name])
        pa.default_memory_pool().release_unused()  # the worker process outlives the task

    return source.mapInArrow(run, T.StructType([*source.schema.fields[:-1], T.StructField(name, kind)]))


def encode_pieces(docs: DataFrame, model: bytes, merges: bool = True, text: str = "text", keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """The ``keep`` columns with ``pieces``, the ids of each text's pieces.

    ``model`` is the content of a SentencePiece model file without text
    normalisation; ``merges`` says whether it is a ``bpe`` or a ``unigram``
    model. A null text gives null, an empty one an empty array; every row gives
    one row. A kept column named ``pieces`` is replaced.
    """
    return _append(docs, text, "pieces", T.ArrayType(T.IntegerType()), keep, lambda x: _loaded(model, merges).encode(x))


def decode_pieces(encoded: DataFrame, model: bytes, pieces: str = "pieces", keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """The ``keep`` columns with ``decoded``, the text that the piece ids stand for.

    The inverse of :func:`encode_pieces` for texts without U+2581 under a model
    with a piece for every byte. Null gives null; a kept column named
    ``decoded`` is replaced.
    """
    return _append(encoded, pieces, "decoded", T.StringType(), keep, lambda x: _loaded(model, True).decode(x))


def model_bytes(path: str) -> bytes:
    """The content of a model file on the machine that starts the job; tasks get it with their code."""
    with open(path, "rb") as file:
        return file.read()


def encode_and_check(docs: DataFrame, model: bytes) -> DataFrame:
    """Piece ids of every document, and whether decoding them restores its text."""
    encoded = encode_pieces(docs, model, keep=("doc_id", "text"))
    decoded = decode_pieces(encoded, model, keep=("doc_id", "text", "pieces"))
    return decoded.select("doc_id", F.size("pieces").cast("long").alias("n_pieces"), "pieces", F.col("text").eqNullSafe(F.col("decoded")).alias("restored"))


def document_pieces(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """Every document as SentencePiece ids, by default with the model in the folder TOKENIZER_DIR."""
    path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return encode_and_check(read_table(spark, tables_dir, "documents"), model_bytes(path))
