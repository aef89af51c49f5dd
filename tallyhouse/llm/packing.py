"""Pack tokenized documents into fixed-length training sequences with bounded memory.

Each partition runs online best-fit bin packing over a fixed number of open windows (bins). When a
document fits in none of them, the fullest window is flushed. Only the windows still open at the
end of a partition are shuffled, to be merged across partitions. Memory per task depends on the
number of windows, never on the number of documents.
"""

from __future__ import annotations

import bisect
import json
import os
from collections import deque
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field
from operator import attrgetter
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    floor,
    inline,
    monotonically_increasing_id,
    spark_partition_id,
    substring,
)
from pyspark.sql.pandas.types import from_arrow_schema
from tokenizers import Tokenizer

from tallyhouse.llm.tasks import WorkerModelCache, small_batches, iter_text_slices
from tallyhouse.llm.word_cache import ID_BYTES, WordCache, pack_ids
from tallyhouse.workspace import materialize

# Number of partitions whose remaining open windows are merged by a single task.
_MERGE_PARTITIONS = 8

# Words or texts per tokenizer call. Encoding objects use far more memory than the ids alone.
_TOKENIZER_BATCH_SIZE = 1000

_PIECE_FIELDS = ("doc_id", "start", "length", "doc_tokens", "offset")
_WINDOW_SCHEMA = pa.schema(
    {
        "pieces": pa.list_(pa.struct(dict.fromkeys(_PIECE_FIELDS, pa.int64()))),
        "token_ids": pa.binary(),
        "is_open": pa.bool_(),
    }
)
_FREE_SPACE_KEY = attrgetter("room")


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str | Path,
    end_id: int,
    sequence_tokens: int = 2048,
    open_windows: int = 64,
    max_padding: float = 0.01,
) -> DataFrame:
    """Tokenize ``(doc_id, text)`` rows, append ``end_id`` to each, and pack them into sequences.

    Each output row has a unique ``sequence_id``, its unpadded ``token_ids`` as unsigned
    little-endian 32-bit integers, and its ``pieces``. A piece holds ``length`` ids, beginning at
    ``start``, of a document with ``doc_tokens`` ids, and is located at ``offset`` in the sequence.

    A document is split if it is longer than a sequence, or to fill a window whose unused fraction
    would otherwise exceed ``max_padding``. One sequence per eight partitions may exceed that limit.
    With ``max_padding=1``, a document that fits in a sequence is never split.

    Null text is treated as empty and produces only ``end_id``. Every row is packed, including rows
    with null or duplicate ids. Other columns are ignored, and empty input produces no sequences.
    Special-token strings in a text are encoded as ordinary text.
    """
    if sequence_tokens < 1 or open_windows < 1 or not 0 <= max_padding <= 1:
        raise ValueError(
            "Lengths and counts must be positive, and max_padding from 0 to 1"
        )
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    encoder = WorkerModelCache(
        docs.sparkSession, lambda: _build_text_encoder(tokenizer_json)
    )
    slack = int(max_padding * sequence_tokens)
    eos_bytes = pack_ids([end_id])

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = BestFitPacker(sequence_tokens, open_windows, slack)
        for batch in batches:
            doc_ids = iter(batch["doc_id"].to_pylist())
            for texts in iter_text_slices(batch["text"]):
                closed = []
                for ids, doc_id in zip(encoder.get()(texts).to_pylist(), doc_ids):
                    closed += packer.add(
                        Piece(doc_id, 0, len(ids) // ID_BYTES + 1, ids + eos_bytes)
                    )
                yield _windows_to_batch(closed, is_open=False)
        yield _windows_to_batch(packer.open_windows, is_open=True)

    def merge_group(table: pa.Table) -> pa.Table:
        table = table.sort_by("sequence_id")
        windows = [_window_from_row(row, sequence_tokens) for row in table.to_pylist()]
        merged = pa.table(
            _windows_to_batch(merge_windows(windows, slack), is_open=False)
        )
        return merged.append_column("sequence_id", table["sequence_id"][: len(merged)])

    window_schema = from_arrow_schema(_WINDOW_SCHEMA)
    with small_batches(docs.sparkSession):
        windows_df = materialize(
            docs.select(col("doc_id").cast("long"), "text")
            .mapInArrow(pack_partition, window_schema)
            .withColumn("sequence_id", monotonically_increasing_id())
            .withColumn("merge_group", floor(spark_partition_id() / _MERGE_PARTITIONS))
        )
    merged_df = (
        windows_df.where("is_open")
        .groupBy("merge_group")
        .applyInArrow(merge_group, windows_df.drop("merge_group").schema)
    )
    closed_df = windows_df.where(~col("is_open")).drop("merge_group")
    return closed_df.unionByName(merged_df).select("sequence_id", "token_ids", "pieces")


def explode_sequence_pieces(sequences: DataFrame) -> DataFrame:
    """Explode packed sequences into one row per piece, each with its slice of ``token_ids``."""
    pieces_df = sequences.select(inline("pieces"), "sequence_id", "token_ids")
    piece_ids = substring(
        "token_ids", col("offset") * ID_BYTES + 1, col("length") * ID_BYTES
    )
    return pieces_df.withColumn("token_ids", piece_ids)


class Piece(NamedTuple):
    """A contiguous span of one document's packed token ids."""

    doc_id: int | None
    start: int
    doc_tokens: int
    ids: bytes

    @property
    def length(self) -> int:
        """The number of token ids."""
        return len(self.ids) // ID_BYTES


@dataclass
class Window:
    """A sequence under construction, with free space for ``room`` more tokens."""

    room: int
    pieces: list[Piece] = field(default_factory=list)

    def fill(self, piece: Piece) -> Piece | None:
        """Append as much of the piece as fits and return the remainder, if any."""
        num_added = min(piece.length, self.room)
        self.pieces.append(piece._replace(ids=piece.ids[: num_added * ID_BYTES]))
        self.room -= num_added
        if num_added == piece.length:
            return None
        return piece._replace(
            start=piece.start + num_added, ids=piece.ids[num_added * ID_BYTES :]
        )


class BestFitPacker:
    """Online best-fit bin packing into at most ``limit`` open windows of ``capacity`` ids."""

    def __init__(self, capacity: int, limit: int, slack: int) -> None:
        self._capacity = capacity
        self._limit = limit
        self._slack = slack
        self.open_windows: list[Window] = []

    def add(self, document: Piece) -> Iterator[Window]:
        """Add a document and yield any windows that are closed as a result."""
        for start in range(0, document.length, self._capacity):
            ids = document.ids[start * ID_BYTES : (start + self._capacity) * ID_BYTES]
            yield from self._place(document._replace(start=start, ids=ids))

    def _place(self, piece: Piece) -> Iterator[Window]:
        windows = self.open_windows  # Sorted by free space, ascending.
        if (
            len(windows) == self._limit
            and windows[-1].room < piece.length < self._capacity
        ):
            fullest = windows.pop(0)
            if fullest.room > self._slack:
                piece = fullest.fill(piece)
            yield fullest
        best_index = bisect.bisect_left(windows, piece.length, key=_FREE_SPACE_KEY)
        window = (
            windows.pop(best_index)
            if best_index < len(windows)
            else Window(self._capacity)
        )
        window.fill(piece)
        if window.room:
            bisect.insort(windows, window, key=_FREE_SPACE_KEY)
        else:
            yield window


def merge_windows(windows: Iterable[Window], slack: int) -> Iterator[Window]:
    """Merge the emptiest windows into the fullest, splitting pieces only for gaps over ``slack``."""
    pending = deque(sorted(windows, key=_FREE_SPACE_KEY))
    while pending:
        fullest = pending.popleft()
        while pending and fullest.room >= min(pending[-1].pieces[-1].length, slack + 1):
            emptiest = pending[-1]
            piece = emptiest.pieces.pop()
            emptiest.room += piece.length
            if remainder := fullest.fill(piece):
                emptiest.fill(remainder)
            if not emptiest.pieces:
                pending.pop()
        yield fullest


def _windows_to_batch(windows: Iterable[Window], is_open: bool) -> pa.RecordBatch:
    rows = []
    for window in windows:
        pieces, offset = [], 0
        for piece in window.pieces:
            pieces.append(
                (piece.doc_id, piece.start, piece.length, piece.doc_tokens, offset)
            )
            offset += piece.length
        ids = b"".join(piece.ids for piece in window.pieces)
        rows.append({"pieces": pieces, "token_ids": ids, "is_open": is_open})
    return pa.RecordBatch.from_pylist(rows, _WINDOW_SCHEMA)


def _window_from_row(row: dict, capacity: int) -> Window:
    window = Window(capacity)
    for piece in row["pieces"]:
        start = piece["offset"]
        end = piece["offset"] + piece["length"]
        ids = row["token_ids"][start * ID_BYTES : end * ID_BYTES]
        window.fill(Piece(piece["doc_id"], piece["start"], piece["doc_tokens"], ids))
    return window


def _build_text_encoder(tokenizer_json: str) -> Callable[[pa.Array], pa.Array]:
    """Build a function that encodes texts as packed ids from a ``tokenizer.json`` string."""
    # Each task has one core, but by default the library starts a thread per core on the machine.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def tokenize(texts: list[str]) -> Iterator[list[int]]:
        for start in range(0, len(texts), _TOKENIZER_BATCH_SIZE):
            batch = texts[start : start + _TOKENIZER_BATCH_SIZE]
            for encoding in tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            ):
                yield encoding.ids

    if _supports_word_cache(json.loads(tokenizer_json)):
        return WordCache(tokenize).encode
    return lambda texts: pa.array(
        map(pack_ids, tokenize(texts.to_pylist())), pa.binary()
    )


def _supports_word_cache(config: dict) -> bool:
    """Return whether the tokenizer's only preprocessing is the split that `WordCache` expects."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space", True)
        and not config.get("normalizer")
        and all(token["special"] for token in config.get("added_tokens", ()))
    )
