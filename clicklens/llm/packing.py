"""Pack tokenized documents into training sequences of equal length with little padding.

Each task packs its documents online and in bounded space: a fixed number of
windows is open at a time, a piece goes to the fullest window that still has
room for it, and when none has, the fullest window is closed.  What is in the
open windows at the end of the tasks is merged in groups of bounded size.

Only documents longer than a window are cut, except in the last step, where
the few windows that stay partly empty are filled by cutting, and the rest of a
group ends in sequences whose lengths are powers of two, which need no padding.
"""

from __future__ import annotations

import re
import struct
from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import batched, chain, count
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicklens.llm.texts import small_batches
from clicklens.session import new_output_dir

WINDOW = 2048
OPEN_WINDOWS = 128
END_ID = 1
# Leftover tokens that one task merges.
MERGE_TOKENS = 1 << 20
CACHED_WORDS = 1_000_000

ID_BYTES = 4
COLUMNS = ("doc_id", "start", "doc_tokens", "ids", "sequence_id", "offset")
SCHEMA = "doc_id long, start long, doc_tokens long, ids binary, sequence_id long, offset long"
ARROW_SCHEMA = pa.schema([(name, pa.binary() if name == "ids" else pa.int64()) for name in COLUMNS])

# The tokenizer never joins a character that is not white space with white space behind it.
_WORD_ENDS = re.compile(r"(?<!\s) ")
_WIDE_SPACE = re.compile(r"\s ")
_PARTS = re.compile(r"\s*\S+|\s+")
# Python counts these as white space, the tokenizer does not.
_SEPARATORS = re.compile("[\x1c-\x1f]")
_PLAIN_WORD = re.compile(r"[A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u024f]+")

# Byte-level vocabularies write visible bytes as themselves and number the others from 256 on.
_VISIBLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
_others = count(256)
_BYTE_NAMES = [chr(b if b in _VISIBLE else next(_others)) for b in range(256)]


class Encoder(dict):
    """Token ids of texts as little-endian 32-bit numbers, with the ids of recent words kept.

    Made for byte-level tokenizers that split texts into words, numbers and
    marks.  Ids equal those of the tokenizer over the whole text.  Names of
    special tokens within a text are ordinary text.

    Keys are what stands between two blanks; their ids include the blank before.
    """

    def __init__(self, tokenizer: str):
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.tokenizer.encode_special_tokens = True
        self.model = self.tokenizer.model
        self.marks = {mark: self.encode(mark) for mark in ".,;:!?"}
        # Ids of line starts and other parts with no blank before them.
        self.starts: dict[str, bytes] = {}

    def encode(self, text: str) -> bytes:
        return _packed(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def __missing__(self, word: str) -> bytes:
        if _PLAIN_WORD.fullmatch(word):
            # One word needs no splitting and goes straight to the model.
            name = word if word.isascii() else "".join(map(_BYTE_NAMES.__getitem__, word.encode()))
            ids = _packed([token.id for token in self.model.tokenize(_BYTE_NAMES[32] + name)])
        elif word[-1:] in self.marks and _PLAIN_WORD.fullmatch(word, 0, len(word) - 1):
            ids = self[word[:-1]] + self.marks[word[-1]]
        elif len(parts := _PARTS.findall(" " + word)) > 1 and not _SEPARATORS.search(word):
            first = self[parts[0][1:]] if parts[0][0] == " " else self.start(parts[0])
            return first + b"".join(map(self.start, parts[1:]))
        else:
            ids = self.encode(" " + word)
        self[word] = ids
        return ids

    def start(self, part: str) -> bytes:
        ids = self.starts.get(part)
        if ids is None:
            ids = self.starts[part] = self.encode(part)
        return ids

    def ids(self, text: str) -> bytes:
        if len(self) + len(self.starts) > CACHED_WORDS:
            self.clear()
            self.starts.clear()
        first, *words = _WORD_ENDS.split(text) if _WIDE_SPACE.search(text) else text.split(" ")
        return self.encode(first) + b"".join(map(self.__getitem__, words))


def _packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


@lru_cache(maxsize=1)
def _encoder(tokenizer: str) -> Encoder:
    return Encoder(tokenizer)


class Piece(NamedTuple):
    """A run of a document's tokens, from the token ``start`` on."""

    doc_id: int | None
    start: int
    doc_tokens: int
    ids: bytes

    @property
    def size(self) -> int:
        return len(self.ids) // ID_BYTES

    def cut(self, at: int) -> tuple[Piece, Piece]:
        return (self._replace(ids=self.ids[:at * ID_BYTES]),
                self._replace(start=self.start + at, ids=self.ids[at * ID_BYTES:]))


class OpenWindows:
    """At most ``count`` partly filled windows, ordered by free room."""

    def __init__(self, size: int, count: int):
        self.size, self.count = size, count
        self.rooms: list[tuple[int, int]] = []
        self.pieces: dict[int, list[Piece]] = {}
        self.opened = 0

    def place(self, piece: Piece) -> list[Piece] | None:
        """Put a piece, shorter than a window, where it fits best; returns the window that this closes, if any."""
        closed = None
        best = bisect_left(self.rooms, (piece.size, -1))
        if best < len(self.rooms):
            room, window = self.rooms.pop(best)
            if room == piece.size:
                return [*self.pieces.pop(window), piece]
        else:
            if len(self.rooms) == self.count:
                closed = self.pieces.pop(self.rooms.pop(0)[1])
            room, window = self.size, self.opened
            self.pieces[window] = []
            self.opened += 1
        self.pieces[window].append(piece)
        insort(self.rooms, (room - piece.size, window))
        return closed


def _refilled(pieces: list[Piece], size: int) -> Iterator[list[Piece]]:
    """Windows filled in order by cutting pieces; the last tokens go to windows of a power of two."""
    rest, room = sum(p.size for p in pieces), 0
    window: list[Piece] = []
    for piece in pieces:
        while piece.size:
            room = room or (size if rest >= size else 1 << (rest.bit_length() - 1))
            head, piece = piece.cut(room)
            window.append(head)
            room, rest = room - head.size, rest - head.size
            if not room:
                yield window
                window = []


def _rows(windows: Iterable[tuple[int | None, list[Piece]]]) -> pa.RecordBatch:
    columns: list[list] = [[] for _ in COLUMNS]
    for sequence, pieces in windows:
        offset = 0
        for piece in pieces:
            for column, value in zip(columns, (*piece, sequence, offset), strict=True):
                column.append(value)
            offset += piece.size
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, ARROW_SCHEMA, strict=True)],
                                      schema=ARROW_SCHEMA)


def _numbered(windows: Iterable[list[Piece]], first: int) -> Iterator[tuple[int, list[Piece]]]:
    """Windows with ids that no other task gives."""
    start = first + (TaskContext.get().partitionId() << 32)
    return ((start + i, window) for i, window in enumerate(windows))


def pack_documents(docs: DataFrame, tokenizer: str, window: int = WINDOW, open_windows: int = OPEN_WINDOWS,
                   end_id: int = END_ID, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, start, doc_tokens, ids, sequence_id, offset``: pieces of documents and their places in sequences.

    ``tokenizer`` is the JSON text of a tokenizer, which is sent to every task.
    A document's tokens are those of its text and ``end_id``; null and empty
    texts have the latter only.  ``ids`` holds the piece's tokens as
    little-endian 32-bit numbers.  Every row of ``docs`` is packed once, rows
    with the same or no id included; other columns are ignored.  The pieces are
    stored in the shared working folder and read back.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(tokenizer)
    end = _packed([end_id])

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, windows = _encoder(shared.value), OpenWindows(window, open_windows)

        def closed(batch: pa.RecordBatch) -> Iterator[list[Piece]]:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                ids = encoder.ids(text.as_py() or "") + end
                piece = Piece(doc_id, 0, len(ids) // ID_BYTES, ids)
                while piece.size >= window:
                    full, piece = piece.cut(window)
                    yield [full]
                if piece.size and (done := windows.place(piece)) is not None:
                    yield done

        for part in batched(_numbered(chain.from_iterable(map(closed, batches)), 0), 512):
            yield _rows(part)
        yield _rows((None, left) for left in windows.pieces.values())

    def merge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = [Piece(**row) for batch in batches for row in batch.to_pylist()]
        pieces.sort(key=lambda p: (-p.size, p.doc_id or 0, p.start, p.ids))
        windows = OpenWindows(window, len(pieces) + 1)
        full = [done for piece in pieces if (done := windows.place(piece)) is not None]
        rest = _refilled([p for part in windows.pieces.values() for p in part], window)
        yield _rows(_numbered(chain(full, rest), 1 << 62))

    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    packed, merged = new_output_dir(spark, "packed_pieces"), new_output_dir(spark, "merged_pieces")
    with small_batches(spark):
        texts.mapInArrow(pack, SCHEMA).write.parquet(packed)
        stored = spark.read.parquet(packed)
        left = stored.filter(F.col("sequence_id").isNull()).select(*COLUMNS[:4])
        tokens = left.agg(F.sum(F.octet_length("ids"))).first()[0] or 0
        groups = tokens // ID_BYTES // MERGE_TOKENS + 1
        (left.repartition(groups, F.xxhash64("doc_id", "start")).mapInArrow(merge, SCHEMA).write.parquet(merged))
    return stored.filter(F.col("sequence_id").isNotNull()).unionByName(spark.read.parquet(merged))


def token_sequences(pieces: DataFrame) -> DataFrame:
    """``sequence_id, length, ids``: the tokens of every sequence in order, without padding."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    joined = F.aggregate(parts, F.lit(b""), lambda whole, part: F.concat(whole, part.ids))
    return (pieces.groupBy("sequence_id").agg(joined.alias("ids"))
            .select("sequence_id", (F.octet_length("ids") / ID_BYTES).cast("long").alias("length"), "ids"))


def piece_digests(pieces: DataFrame) -> DataFrame:
    """The pieces with the length and checksum of their tokens in place of the tokens."""
    return pieces.select("doc_id", "start", (F.octet_length("ids") / ID_BYTES).cast("long").alias("length"),
                         F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
