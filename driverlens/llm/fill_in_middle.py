"""Fill-in-the-middle training texts by piece tables.

A document is a list of pieces, each a stretch of one of two buffers that never
change: its text and the sentinels.  Cutting splits a piece, an arrangement
permutes the pieces, and the inverse permutation puts them back.  Digests read the
pieces one after the other, so no copy of the text is built for them.
"""

from __future__ import annotations

import struct
from hashlib import sha256
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SENTINELS = (b"<P>", b"<S>", b"<M>")
SEED = 7
#: Of a hundred documents, how many are rearranged, and how many of those start with their suffix.
ARRANGED, SUFFIX_FIRST = 100, 50
#: Which piece stands at each place; 0 to 2 are prefix, middle and suffix, 3 to 5 their sentinels <P>, <S> and <M>.
ARRANGEMENTS = {"psm": (3, 0, 4, 2, 5, 1), "spm": (4, 2, 3, 0, 5, 1)}
_SENTINEL_BUFFER = b"".join(SENTINELS)
_ADDED = ["n_lines", "form", "prefix_chars", "middle_chars", "output", "output_sha256"]


class Piece(NamedTuple):
    buffer: memoryview
    start: int
    stop: int

    def cut(self, *places: int) -> list[Piece]:
        """This piece as neighbouring ones that meet at ``places``."""
        edges = [self.start, *places, self.stop]
        return [Piece(self.buffer, a, b) for a, b in zip(edges[:-1], edges[1:], strict=True)]

    def read(self) -> memoryview:
        return self.buffer[self.start : self.stop]


_SENTINEL_PIECES = Piece(memoryview(_SENTINEL_BUFFER), 0, len(_SENTINEL_BUFFER)).cut(3, 6)


def line_ends(text: bytes) -> np.ndarray:
    """Where each line ends, its line break included; the first entry is 0, the end of no line."""
    ends = np.flatnonzero(np.frombuffer(text, np.uint8) == 0x0A) + 1
    rest = [len(text)] if text and not text.endswith(b"\n") else []
    return np.concatenate([[0], ends, rest]).astype(np.int64)


def arrange(doc_id: str | None, text: bytes, seed: int, arranged: int, suffix_first: int) -> tuple[int, str, list[Piece]]:
    """The number of lines, the form, and the pieces of the rearranged text in their new order."""
    ends = line_ends(text)
    first, second, whether, which = struct.unpack(">4I", sha256(f"{seed}:{doc_id or ''}".encode()).digest()[:16])
    whole = Piece(memoryview(text), 0, len(text))
    if not text or any(s in text for s in SENTINELS) or whether % 100 >= arranged:
        return len(ends) - 1, "plain", [whole]
    form = "spm" if which % 100 < suffix_first else "psm"
    pieces = whole.cut(*sorted((int(ends[first % len(ends)]), int(ends[second % len(ends)])))) + _SENTINEL_PIECES
    return len(ends) - 1, form, [pieces[i] for i in ARRANGEMENTS[form]]


def rebuild(output: bytes, form: str) -> bytes:
    """The text that ``arrange`` made ``output`` of."""
    if form == "plain":
        return output
    order = ARRANGEMENTS[form]
    # The text has no sentinel, so the first place of each is the one that was put in.
    sentinels = [output.index(SENTINELS[i - 3]) for i in order if i > 2]
    pieces = Piece(memoryview(output), 0, len(output)).cut(*(edge for at in sentinels for edge in (at, at + 3)))[1:]
    return b"".join(pieces[order.index(i)].read() for i in range(3))


def fill_in_middle(docs: DataFrame, seed: int = SEED, arranged: int = ARRANGED, suffix_first: int = SUFFIX_FIRST) -> DataFrame:
    """Add the rearranged ``output`` of every ``text`` in ``docs`` (``doc_id``, ``text``), cut at two of its line ends.

    The cuts and the ``form`` (``psm``, ``spm`` or ``plain``) depend on ``seed`` and
    ``doc_id`` alone, so a rerun gives the same rows.  ``n_lines``, the code points
    ``prefix_chars`` and ``middle_chars`` (null if plain) and ``output_sha256`` are
    added too.  A null text counts as empty, and empty texts and those that hold a
    sentinel stay plain.  A null ``doc_id`` counts as an empty one; repeated rows get
    equal results.  Other columns stay, except earlier ones named like the added ones.
    """
    fields = [("n_lines", pa.int64()), ("form", pa.string()), ("prefix_chars", pa.int64()), ("middle_chars", pa.int64()), ("output", pa.string()), ("output_sha256", pa.string())]

    @F.arrow_udf("struct<n_lines: bigint, form: string, prefix_chars: bigint, middle_chars: bigint, output: string, output_sha256: string>")
    def cut(ids: pa.Array, texts: pa.Array) -> pa.Array:
        rows = []
        for doc_id, text in zip(ids.to_pylist(), texts.to_pylist(), strict=True):
            lines, form, pieces = arrange(doc_id, text or b"", seed, arranged, suffix_first)
            digest = sha256()
            for piece in pieces:
                digest.update(piece.read())
            chars = [None, None]
            if form != "plain":
                chars = [len(str(pieces[ARRANGEMENTS[form].index(i)].read(), "utf-8")) for i in (0, 1)]
            rows.append((lines, form, *chars, b"".join(p.read() for p in pieces), digest.hexdigest()))
        columns = zip(*rows, strict=True) if rows else [[]] * len(fields)
        arrays = [pa.array(c, pa.binary()).cast(t) if name == "output" else pa.array(c, t) for c, (name, t) in zip(columns, fields, strict=True)]
        return pa.StructArray.from_arrays(arrays, [name for name, _ in fields])

    docs = docs.drop(*_ADDED)
    made = docs.withColumn("_made", cut(F.col("doc_id").cast("string"), F.col("text").cast("binary")))
    return made.select(*docs.columns, "_made.*")


def restored(output: Column, form: Column) -> Column:
    """The text that ``fill_in_middle`` made an ``output`` of ``form`` from."""

    @F.arrow_udf("string")
    def rebuilt(outputs: pa.Array, forms: pa.Array) -> pa.Array:
        texts = [rebuild(o, f) for o, f in zip(outputs.to_pylist(), forms.to_pylist(), strict=True)]
        return pa.array(texts, pa.binary()).cast(pa.string())

    return rebuilt(output.cast("binary"), form)
