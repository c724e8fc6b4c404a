"""Fill-in-the-middle training texts.

A text is cut at two line ends into prefix, middle and suffix, which are rearranged so that
the middle comes last.  Texts are handled as pieces of whole lines, keyed by document and
output position.  One shuffle brings the pieces of a document together; sorting them within
their partition gives the output, and sorting them again gives the original back.  Pieces
stream through in order, so a text of any length needs the memory of a few pieces.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faunaflow.llm.common import session_of

MARKERS = {"prefix": b"<P>", "suffix": b"<S>", "middle": b"<M>"}
# sections in the order of the output, for each form
ORDER = {"plain": ("whole",), "psm": ("prefix", "suffix", "middle"), "spm": ("suffix", "prefix", "middle")}
ORIGINAL = {"whole": 0, "prefix": 0, "middle": 1, "suffix": 2}
PIECE_BYTES = 1 << 16

PIECES = "key long, doc_id long, n long, form string, prefix_chars long, middle_chars long, section int, part int, piece binary"
DIGESTS = "doc_id long, n long, form string, prefix_chars long, middle_chars long, output_sha256 string, restored_sha256 string"


def _cuts(seed: int, doc_id: int | None, units: int, percent: int, spm_percent: int) -> tuple[str, int, int]:
    """The form of a document, and the units after which its prefix and its middle end."""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[k : k + 8], 16) for k in range(0, 32, 8))
    first, last = sorted((h1 % (units + 1), h2 % (units + 1)))
    return "plain" if h3 % 100 >= percent else "spm" if h4 % 100 < spm_percent else "psm", first, last


def _chunks(data: bytes, ends: np.ndarray, start: int, end: int) -> Iterator[bytes]:
    """``data[start:end]`` in pieces of whole lines; only a line too long for a piece is divided."""
    while start < end:
        k = np.searchsorted(ends, start + PIECE_BYTES, "right")
        stop = int(ends[k - 1]) if k and ends[k - 1] > start else start + PIECE_BYTES
        yield data[start : min(stop, end)]
        start = min(stop, end)


def _cut_texts(seed: int, percent: int, spm_percent: int):
    """Documents to the pieces of their output; a marker is a piece of its own."""

    def pieces(key: int, doc_id: int | None, data: bytes) -> Iterator[tuple]:
        ends = np.flatnonzero(np.frombuffer(data, np.uint8) == 10) + 1
        if data and not data.endswith(b"\n"):
            ends = np.append(ends, len(data))
        form, first, last = _cuts(seed, doc_id, len(ends), percent, spm_percent)
        if not data or any(m in data for m in MARKERS.values()):
            form = "plain"
        at = np.append(0, ends)
        a, b = int(at[first]), int(at[last])
        spans = {"whole": (0, len(data)), "prefix": (0, a), "middle": (a, b), "suffix": (b, len(data))}
        chars = (None, None) if form == "plain" else (len(data[:a].decode()), len(data[a:b].decode()))
        for section, name in enumerate(ORDER[form]):
            for part, piece in enumerate((MARKERS.get(name, b""), *_chunks(data, ends, *spans[name]))):
                yield key, doc_id, len(ends), form, *chars, section, part, piece

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            held, size = [], 0
            for key, doc_id, text in zip(b.column("key").to_pylist(), b.column("doc_id").to_pylist(), b.column("text").cast(pa.binary())):
                for piece in pieces(key, doc_id, text.as_py() or b""):
                    held.append(piece)
                    size += len(piece[-1])
                    if size > 1 << 22:
                        yield _batch(held, PIECE_TYPES)
                        held, size = [], 0
            if held:
                yield _batch(held, PIECE_TYPES)

    return run


_INTS = [(name, pa.int64()) for name in ("doc_id", "n", "prefix_chars", "middle_chars")]
_DOCUMENT = [_INTS[0], _INTS[1], ("form", pa.string()), *_INTS[2:]]
PIECE_TYPES = pa.schema([("key", pa.int64()), *_DOCUMENT, ("section", pa.int32()), ("part", pa.int32()), ("piece", pa.binary())])
DIGEST_TYPES = pa.schema([*_DOCUMENT, ("output_sha256", pa.string()), ("restored_sha256", pa.string())])


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(column, t) for column, t in zip(zip(*rows), schema.types)], schema=schema)


def rearranged(docs: DataFrame, seed: int = 7, percent: int = 100, spm_percent: int = 50) -> DataFrame:
    """The pieces of the rearranged texts of ``docs`` (``doc_id``, ``text``; other columns are ignored).

    Units are lines with their line feed.  A hash of ``seed`` and ``doc_id`` picks the two
    cuts and the form: ``psm`` is ``<P>`` prefix ``<S>`` suffix ``<M>`` middle, ``spm`` is
    ``<S>`` suffix ``<P>`` prefix ``<M>`` middle.  ``percent`` % of the texts are rearranged,
    and ``spm_percent`` % of these as ``spm``; the others stay ``plain``, as do empty and
    null texts and those that hold a marker.

    Returns ``key`` (one for each row of ``docs``, so repeated rows and ids stay apart),
    ``doc_id``, ``n`` (units), ``form``, ``prefix_chars`` and ``middle_chars`` (null if
    plain), and ``section``, ``part``, ``piece``: the bytes of the output in the order of
    ``section, part``.  Part 0 is the marker.  No rows give no pieces.
    """
    session_of(docs)
    rows = docs.select(F.monotonically_increasing_id().alias("key"), F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(_cut_texts(seed, percent, spm_percent), PIECES)


def _in_output_order(pieces: DataFrame) -> DataFrame:
    return pieces.repartition("key").sortWithinPartitions("key", "section", "part")


def _documents(batches: Iterator[pa.RecordBatch], begin: Callable, add: Callable) -> Iterator[tuple[list, list]]:
    """Fold the sorted pieces of each document.

    ``add(state, section, part, piece)`` takes each piece in order.  Yields for each batch
    the documents that ended there, as their first rows and final states.
    """
    key, row, state = None, None, None
    for b in batches:
        rows, states = [], []
        for r in zip(*(c.to_pylist() for c in b.columns)):
            if r[0] != key:
                if row is not None:
                    rows.append(row)
                    states.append(state)
                key, row, state = r[0], r[:6], begin()
            add(state, *r[6:])
        yield rows, states
    if row is not None:
        yield [row], [state]


def texts(pieces: DataFrame) -> DataFrame:
    """The rearranged texts: ``doc_id, form, text``, one row for each document."""
    schema = pa.schema([("doc_id", pa.int64()), ("form", pa.string()), ("text", pa.string())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, held in _documents(batches, list, lambda held, section, part, piece: held.append(piece)):
            if rows:
                yield _batch([(r[1], r[3], b"".join(h).decode()) for r, h in zip(rows, held)], schema)

    return _in_output_order(pieces).mapInArrow(run, "doc_id long, form string, text string")


def digests(pieces: DataFrame) -> DataFrame:
    """SHA-256 of each rearranged text, and of the original restored from it.

    The first pass digests the pieces in output order and hands them on; a last row per
    document carries the digest.  The partitions are then sorted anew, by the place that the
    form gives each section in the original, and digested again without the markers.
    """
    last = len(ORIGINAL)  # the section of the row with the digest

    def of_output(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        passed: list[pa.RecordBatch] = []

        def watched() -> Iterator[pa.RecordBatch]:
            for b in batches:
                passed.append(b)
                yield b

        for rows, found in _documents(watched(), hashlib.sha256, lambda digest, section, part, piece: digest.update(piece)):
            yield from passed
            passed.clear()
            if rows:
                yield _batch([(*r, last, 0, d.hexdigest().encode()) for r, d in zip(rows, found)], PIECE_TYPES)

    def add(state: list, section: int, part: int, piece: bytes) -> None:
        if section == last:
            state[1] = piece.decode()
        elif part:
            state[0].update(piece)

    def of_original(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, states in _documents(batches, lambda: [hashlib.sha256(), None], add):
            if rows:
                yield _batch([(*r[1:], output, restored.hexdigest()) for r, (restored, output) in zip(rows, states)], DIGEST_TYPES)

    original = F.lit(last)
    for form, order in ORDER.items():
        for section, name in enumerate(order):
            original = F.when((F.col("form") == form) & (F.col("section") == section), ORIGINAL[name]).otherwise(original)
    handed_on = _in_output_order(pieces).mapInArrow(of_output, PIECES)
    return handed_on.sortWithinPartitions("key", original, "part").mapInArrow(of_original, DIGESTS)
