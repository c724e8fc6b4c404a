"""SentencePiece encoding and decoding of whole columns.

Words of one length are encoded together, one character position after the other.  Hashes
of all their substrings are looked up among the sorted keys of the pieces, and for every
position the best way to end a piece there is kept with a pointer back.

For unigram models the best way has the greatest sum of scores.  For BPE models it is the
one way that the merges would leave: a piece may follow another only if encoding the two
together gives just them, and exactly one chain of such neighbours covers a word.  So the
same pass gives exactly the model's own segmentation for either kind.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from faunaflow.llm.common import _powers, mix, session_of

SPACE = "▁"
MOST_WORDS = 150_000  # words whose pieces a worker remembers
MEMO_SLOTS = 1 << 21  # pairs of pieces whose merging a worker remembers
START = -1


class Codec:
    """A piece model: ``encode`` gives ids, ``decode`` gives texts back."""

    def __init__(self, model: bytes):
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        n = len(self.model)
        pieces = [self.model.id_to_piece(i) for i in range(n)]
        special = [self.model.is_control(i) or self.model.is_unknown(i) or self.model.is_byte(i) or self.model.is_unused(i) for i in range(n)]
        self.scores = {p: self.model.get_score(i) for i, p in enumerate(pieces) if not special[i]}
        whole = [s for s in self.scores.values() if s > -1e6]
        self.merges = all(s == int(s) for s in whole)  # BPE scores are ranks
        # characters of pieces that are no pieces themselves still take part in merges
        letters = sorted({c for p in self.scores for c in p} - self.scores.keys())
        self.names = pieces + letters
        self.ids = {p: i for i, p in enumerate(self.names) if i >= n or not special[i]}
        self.other = len(self.names)
        self.longest = max(map(len, self.ids))
        self.size, self.unknown = n, self.model.unk_id()
        self.bytes = [self.model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.has_bytes = self.unknown not in self.bytes
        self.up, self.down = _powers(256)
        known = sorted((int(self._hashes(np.array([[ord(c) for c in p]], np.uint32), len(p))[0, 0]), i) for p, i in self.ids.items())
        self.keys, self.at = np.array([k for k, _ in known], np.uint64), np.array([i for _, i in known])
        self.likely = np.zeros(1 << 20, bool)  # by the first bits of a key: whether any piece has them
        self.likely[self.keys >> np.uint64(44)] = True
        self.value = np.array([self.scores.get(p, 0.0) for p in self.names] + [min(whole, default=0.0) - 10])
        self.memo, self.memo_keys = np.zeros(MEMO_SLOTS, bool), np.full(MEMO_SLOTS, -1)
        self.words: dict[str, bytes] = {}
        self.crossing = any(SPACE in p.lstrip(SPACE) for p in self.ids)
        self.surface = [self._surface(i, p) for i, p in enumerate(pieces)]
        self.leading = self.model.normalize("a").startswith(SPACE)

    def _surface(self, i: int, piece: str) -> bytes:
        if self.model.is_byte(i):
            return bytes([int(piece[3:5], 16)])
        if self.model.is_control(i):
            return b""
        return " ⁇ ".encode() if self.model.is_unknown(i) else piece.replace(SPACE, " ").encode()

    def _hashes(self, codes: np.ndarray, length: int, total: np.ndarray | None = None) -> np.ndarray:
        """Hashes of all substrings of one length in rows of character codes."""
        if total is None:
            total = self._totals(codes)
        n = codes.shape[1] - length + 1
        return (total[:, length:] - total[:, :n]) * self.down[:n] + np.uint64(length)

    def _totals(self, codes: np.ndarray) -> np.ndarray:
        if codes.shape[1] >= len(self.up):
            self.up, self.down = _powers(2 * codes.shape[1])
        total = np.zeros((len(codes), codes.shape[1] + 1), np.uint64)
        np.cumsum(mix(codes.astype(np.uint64) + np.uint64(1)) * self.up[: codes.shape[1]], axis=1, out=total[:, 1:])
        return total

    def _merged(self, text: str) -> list[str]:
        """The pieces left after merging the neighbours with the best score, again and again."""
        parts = list(text)
        while len(parts) > 1:
            best = max(range(len(parts) - 1), key=lambda i: self.scores.get(parts[i] + parts[i + 1], -np.inf))
            joined = parts[best] + parts[best + 1]
            if joined not in self.scores:
                break
            parts[best : best + 2] = [joined]
        return parts

    def _may_follow(self, before: np.ndarray, piece: np.ndarray) -> np.ndarray:
        """True where BPE would leave the two pieces side by side (or the first one alone at the start)."""
        keys = (before + 1) * (self.other + 1) + piece
        slots = (keys * 0x9E3779B1 >> 7) & (MEMO_SLOTS - 1)
        new = np.flatnonzero(self.memo_keys[slots] != keys)
        out = self.memo[slots]
        if len(new):
            unseen, place = np.unique(keys[new], return_inverse=True)
            answers = np.array([self._stay_apart(*divmod(key, self.other + 1)) for key in unseen.tolist()])
            out[new] = answers[place]
            at = (unseen * 0x9E3779B1 >> 7) & (MEMO_SLOTS - 1)
            self.memo[at] = answers  # where two share a slot, the last is remembered
            self.memo_keys[at] = unseen
            kept = self.memo_keys[at] == unseen
            self.memo[at[kept]] = answers[kept]
        return out

    def _stay_apart(self, before: int, piece: int) -> bool:
        """Whether merging the characters of two neighbours gives them back; ``before`` 0 is the start."""
        if self.other in (before - 1, piece):
            return True  # a character outside all pieces never merges
        pair = ([self.names[before - 1]] if before else []) + [self.names[piece]]
        return self._merged("".join(pair)) == pair

    def _segment(self, words: list[str]) -> list[bytes]:
        """The pieces of words of similar length, as 32-bit ids."""
        n = max(map(len, words))
        codes = np.zeros((len(words), n), np.uint32)
        for i, w in enumerate(words):
            codes[i, : len(w)] = np.frombuffer(w.encode("utf-32-le"), np.uint32)
        total = self._totals(codes)
        longest = min(n, self.longest)
        # for every end of a substring and its length: the piece it is in each word
        found = np.full((n + 1, longest, len(words)), START, np.int32)
        for length in range(1, longest + 1):
            keys = self._hashes(codes, length, total)
            pieces = np.full(keys.shape, self.other if length == 1 else START, np.int32)
            likely = self.likely[keys >> np.uint64(44)]
            keys = keys[likely]
            at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
            pieces[likely] = np.where(self.keys[at] == keys, self.at[at], pieces[likely])
            found[length:, length - 1] = pieces.T
        best = np.full((n + 1, len(words)), -np.inf)
        last = np.full((n + 1, len(words)), START)
        back = np.zeros((n + 1, len(words)), np.int32)
        best[0] = 0
        for end in range(1, n + 1):
            length, row = np.nonzero(found[end] >= 0)
            piece, start = found[end, length, row], end - 1 - length
            ok = best[start, row] > -np.inf
            if self.merges:
                ok[ok] = self._may_follow(last[start[ok], row[ok]], piece[ok])
            length, row, piece, start = length[ok], row[ok], piece[ok], start[ok]
            value = best[start, row] + (0 if self.merges else self.value[piece])
            order = np.argsort(value, kind="stable")  # the best is written last
            length, row = length[order], row[order]
            best[end, row], last[end, row], back[end, row] = value[order], piece[order], length + 1
        # follow the pointers of all words back together; pieces come last to first
        end = np.array([len(w) for w in words])
        rows, steps = np.arange(len(words)), []
        while len(rows):
            steps.append((rows, last[end[rows], rows], end[rows]))
            end[rows] -= back[end[rows], rows]
            rows = rows[end[rows] > 0]
        row, piece, end = (np.concatenate(x[::-1]) for x in zip(*steps))
        order = np.argsort(row, kind="stable")
        row, piece, end = row[order], piece[order], end[order]
        plain = np.bincount(row, piece >= self.size, len(words)) == 0
        data, cuts = piece.astype(np.int32).tobytes(), np.searchsorted(row, np.arange(len(words) + 1)).tolist()
        out = [data[4 * i : 4 * j] for i, j in zip(cuts[:-1], cuts[1:])]
        for i in np.flatnonzero(~plain):
            out[i] = self._spelled(words[i], piece[cuts[i] : cuts[i + 1]].tolist(), end[cuts[i] : cuts[i + 1]].tolist())
        return out

    def _spelled(self, word: str, pieces: list[int], ends: list[int]) -> bytes:
        """Ids of a word with characters that are no pieces: their bytes, or one unknown id for a run of them."""
        ids: list[int] = []
        for piece, start, end in zip(pieces, [0, *ends], ends):
            if piece < self.size:
                ids.append(piece)
            elif self.has_bytes:
                ids += [self.bytes[b] for b in word[start:end].encode()]
            elif not ids or ids[-1] != self.unknown:
                ids.append(self.unknown)
        return np.array(ids, np.int32).tobytes()

    def _learn(self, words: set[str]) -> None:
        """Encode words not seen before, together with others of their length."""
        order = sorted(words, key=len)
        first = 0
        while first < len(order):
            # long words are rare: lengths up to a quarter apart share a pass
            most = len(order[first]) if len(order[first]) <= 32 else len(order[first]) * 5 // 4
            last = first
            while last < len(order) and len(order[last]) <= most and (last - first) * most < 100_000:
                last += 1
            last = max(last, first + 1)
            self.words.update(zip(order[first:last], self._segment(order[first:last])))
            first = last

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text."""
        pattern = f"{SPACE}*[^{SPACE}]+|{SPACE}+"
        split = [[t] if self.crossing else re.findall(pattern, t) for t in map(self.model.normalize, texts)]
        out = []
        for first in range(0, len(split), 500):
            part = split[first : first + 500]
            if len(self.words) > MOST_WORDS:
                self.words.clear()
            new = set().union(*part) - self.words.keys()
            self._learn(new)
            out += [np.frombuffer(b"".join(map(self.words.__getitem__, ws)), np.int32) for ws in part]
        return out

    def decode(self, ids: np.ndarray) -> str:
        """The text of a list of ids."""
        text = b"".join(map(self.surface.__getitem__, ids.tolist())).decode(errors="replace")
        return text[1:] if self.leading and text.startswith(" ") else text


_CODECS: dict[int, Codec] = {}


def codec_of(model: bytes) -> Codec:
    """The codec of a model file's content, kept between the tasks of a worker."""
    if hash(model) not in _CODECS:
        _CODECS[hash(model)] = Codec(model)
    return _CODECS[hash(model)]


def read_model(path: str | None = None) -> bytes:
    """The content of a model file; by default ``piece_bpe_32k.model`` in the folder ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        return f.read()


def encode(docs: DataFrame, model: bytes) -> DataFrame:
    """Every row of ``docs`` as a struct ``row``, with its ``ids`` and whether they decode to its text.

    Only ``text`` is read.  Null gives null ids and a null ``exact``; an empty text gives no
    ids.  ``exact`` is false where the model itself loses something, such as characters it
    does not know or spaces it folds.
    """
    shared = session_of(docs).sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = codec_of(shared.value)
        for whole in batches:
            for first in range(0, len(whole), 500):
                b = whole.slice(first, 500)
                texts = b.column("text").to_pylist()
                coded = codec.encode([t or "" for t in texts])
                exact = [None if t is None else codec.decode(i) == t for t, i in zip(texts, coded)]
                sizes = np.cumsum([0, *map(len, coded)]).astype(np.int32)
                mask = pa.array([t is None for t in texts])
                ids = pa.ListArray.from_arrays(pa.array(sizes), pa.array(np.concatenate(coded) if coded else []), mask=mask)
                yield pa.RecordBatch.from_arrays([b.column("row"), ids, pa.array(exact, pa.bool_())], names=["row", "ids", "exact"])

    rows = docs.select(F.struct("*").alias("row"), F.col("text").cast("string").alias("text"))
    schema = T.StructType([rows.schema["row"], T.StructField("ids", T.ArrayType(T.IntegerType())), T.StructField("exact", T.BooleanType())])
    return rows.mapInArrow(run, schema)


def decode(tokens: DataFrame, model: bytes) -> DataFrame:
    """Every row of ``tokens`` as a struct ``row``, with the ``text`` of its ``ids`` (null for null)."""
    shared = session_of(tokens).sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = codec_of(shared.value)
        for b in batches:
            texts = [None if i is None else codec.decode(np.array(i, np.int32)) for i in b.column("ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([b.column("row"), pa.array(texts, pa.string())], names=["row", "text"])

    rows = tokens.select(F.struct("*").alias("row"), "ids")
    return rows.mapInArrow(run, T.StructType([rows.schema["row"], T.StructField("text", T.StringType())]))
