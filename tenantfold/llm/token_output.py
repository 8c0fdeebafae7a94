"""Token ids of a corpus as packed binary blocks with Elias-Fano document boundaries.

Documents are put in order by a range shuffle, encoded, and written as blocks: one row per block, with
the ids of its documents end to end (2 bytes each if the vocabulary allows, else 4) and the end of each
document in Elias-Fano form, which random access reads without a table of 64-bit offsets. Blocks are rows
of a Parquet table, so any store that Spark writes to will do, and a lost or repeated task leaves no
half-written block.

Byte-level BPE never merges across the pieces its pattern cuts a text into. For such tokenizers each
distinct stretch between certain cuts is encoded once per worker and then looked up; the ids are the same
as for whole texts. Other tokenizers get whole texts.

Defined results for unusual input: a null or empty text is only its end mark; documents without an id come
first; rows that share an id stay side by side, each with its own ids; an empty table gives an empty folder
of blocks; other columns are ignored.
"""

from __future__ import annotations

import json
import os
import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tenantfold.llm import elias_fano, tables, words
from tenantfold.runtime import run_folder

TOKENIZER = "byte_bpe_50k.json"
END_ID = 0
CACHED_PIECES = 3_000_000  # per worker; then the cache starts anew
ENCODED_AT_ONCE = 4096

_BLOCKS = "part int, block int, n_tokens long, wide boolean, doc_ids array<long>, ids binary, ends binary"


def write_tokens(
    docs: DataFrame, folder: str, tokenizer_path: str, end_id: int = END_ID, order: list[Column] | None = None
) -> None:
    """Encode every text, add ``end_id``, and write blocks to ``folder`` in the order of ``order`` (else of the ids)."""
    with open(tokenizer_path, encoding="utf-8") as file:
        model = docs.sparkSession.sparkContext.broadcast(file.read())
    order = order or [F.col("doc_id")]
    keys = [f"_k{i}" for i in range(len(order))]
    rows = docs.select(*(c.alias(k) for c, k in zip(order, keys)), F.col("doc_id").cast("long").alias("doc_id"), "text")
    ordered = rows.repartitionByRange(tables.partitions(docs.sparkSession), *keys).sortWithinPartitions(*keys)
    blocks = ordered.select("doc_id", "text").mapInArrow(lambda batches: _blocks(batches, model.value, end_id), _BLOCKS)
    blocks.write.option("compression", "zstd").parquet(folder)


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, read back from the blocks: where its ids start in the whole corpus, how many, and their checksum."""
    blocks = spark.read.schema(_BLOCKS).parquet(folder)
    # one row per task that wrote, so this window stays small at any corpus size
    parts = blocks.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    before_part = parts.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("part_start"))
    within = Window.partitionBy("part").orderBy("block")
    starts = blocks.select("part", "block", (F.sum("n_tokens").over(within) - F.col("n_tokens")).alias("block_start"))
    starts = starts.join(before_part, "part").select("part", "block", (F.col("part_start") + F.col("block_start")).alias("start"))
    per_document = blocks.mapInArrow(
        _documents, "part int, block int, doc_id long, ahead long, n_tokens long, ids_crc32 long"
    )
    return per_document.join(starts, ["part", "block"]).select(
        "doc_id", (F.col("start") + F.col("ahead")).alias("start"), "n_tokens", "ids_crc32"
    )


def tokenized_documents(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode all documents in the order of their ids, write the blocks, and report each document as read from them."""
    folder = run_folder(spark, "tokens")
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER)
    write_tokens(tables.documents(spark, root), folder, path)
    return read_tokens(spark, folder)


def _blocks(batches, model: str, end_id: int):
    part, encoder = TaskContext.get().partitionId(), _encoder(model)
    for block, batch in enumerate(words.slices(batches)):
        ids, ends = encoder.encode(batch.column("text"), end_id)
        rows = [[part], [block], [len(ids)], [encoder.wide], [batch.column("doc_id").to_pylist()]]
        packed = [[ids.tobytes()], [elias_fano.encode(ends)]]
        types = [pa.int32(), pa.int32(), pa.int64(), pa.bool_(), pa.list_(pa.int64()), pa.binary(), pa.binary()]
        names = ["part", "block", "n_tokens", "wide", "doc_ids", "ids", "ends"]
        yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(rows + packed, types)], names)


def _documents(batches):
    for batch in batches:
        for row in range(batch.num_rows):
            part, block, _, wide, doc_ids, ids, ends = (batch.column(i)[row] for i in range(7))
            ids = np.frombuffer(ids.as_buffer(), "<u4" if wide.as_py() else "<u2").astype("<u4")
            ends = elias_fano.Offsets(ends.as_py()).all()
            starts = np.concatenate([[0], ends[:-1]]).astype(np.int64)
            sums = [zlib.crc32(ids[a:b]) for a, b in zip(starts.tolist(), ends.tolist())]
            n = len(ends)
            columns = [
                pa.array(np.full(n, part.as_py(), np.int32)), pa.array(np.full(n, block.as_py(), np.int32)),
                doc_ids.values, pa.array(starts), pa.array(ends - starts), pa.array(sums, pa.int64()),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["part", "block", "doc_id", "ahead", "n_tokens", "ids_crc32"])


_ENCODERS: dict[int, Encoder] = {}


def _encoder(model: str) -> Encoder:
    """One encoder per worker process and model, so that its cache outlives a task."""
    key = hash(model)
    if key not in _ENCODERS:
        _ENCODERS.clear()
        _ENCODERS[key] = Encoder(model)
    return _ENCODERS[key]


class Encoder:
    """Encodes columns of texts with a tokenizer given as its JSON text."""

    def __init__(self, model: str):
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark already runs one worker per core
        self._tokenizer = Tokenizer.from_str(model)
        self.wide = self._tokenizer.get_vocab_size(with_added_tokens=True) > 1 << 16
        self._dtype = np.dtype("<u4" if self.wide else "<u2")
        config = json.loads(model)
        before = config.get("pre_tokenizer") or {}
        self._cuts_texts = (
            before.get("type") == "ByteLevel"
            and before.get("use_regex", True)
            and not before.get("add_prefix_space", True)
            and not config.get("normalizer")
            and config["model"]["type"] == "BPE"
        )
        self._added = [token["content"].encode() for token in config.get("added_tokens") or []]
        self._forget()

    def _forget(self) -> None:
        self._keys, self._entries = np.empty(0, np.uint64), np.empty(0, np.int64)  # sorted hashes, and their entries
        self._starts, self._sizes = np.empty(0, np.int64), np.empty(0, np.int64)
        self._pool = np.empty(0, self._dtype)

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts end to end, ``end_id`` after each, and the end of each text in them."""
        data, offsets = words.buffer(texts)
        raw = data.tobytes()
        if not self._cuts_texts or any(token in raw for token in self._added):
            lists = self._ids([raw[a:b].decode("utf-8", "replace") for a, b in zip(offsets, offsets[1:])])
            ends = np.cumsum([len(x) + 1 for x in lists])
            return np.concatenate([np.append(x, end_id) for x in lists]).astype(self._dtype), ends
        starts = np.flatnonzero(_cuts(data, offsets))
        stops = np.append(starts[1:], len(data))
        entries = self._look_up(raw, words.hashes(data, starts, stops), starts, stops)
        marks = np.searchsorted(starts, offsets[1:])  # the end mark follows the last piece of its text
        begin = np.insert(self._starts[entries], marks, len(self._pool))
        sizes = np.insert(self._sizes[entries], marks, 1)
        pool = np.append(self._pool, self._dtype.type(end_id))
        total = np.cumsum(sizes)
        ids = pool[np.repeat(begin - (total - sizes), sizes) + np.arange(total[-1])]
        return ids, total[marks + np.arange(len(marks))]

    def _ids(self, texts: list[str]) -> list[list[int]]:
        # a few at a time: what the tokenizer returns besides the ids takes a hundred times their memory
        parts = (texts[i : i + ENCODED_AT_ONCE] for i in range(0, len(texts), ENCODED_AT_ONCE))
        return [x.ids for part in parts for x in self._tokenizer.encode_batch(part, add_special_tokens=False)]

    def _look_up(self, raw: bytes, hashes: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        """The cache entry of every piece; new pieces are encoded first."""
        distinct, first, back = np.unique(hashes, return_index=True, return_inverse=True)
        if len(self._keys) > CACHED_PIECES:
            self._forget()
        at = np.searchsorted(self._keys, distinct)
        known = np.zeros(len(distinct), bool)
        inside = at < len(self._keys)
        known[inside] = self._keys[at[inside]] == distinct[inside]
        if not known.all():
            new = first[~known]
            lists = self._ids([raw[a:b].decode() for a, b in zip(starts[new].tolist(), stops[new].tolist())])
            sizes = np.fromiter(map(len, lists), np.int64, len(lists))
            entries = np.arange(len(lists)) + len(self._sizes)
            self._starts = np.append(self._starts, len(self._pool) + np.cumsum(sizes) - sizes)
            self._sizes = np.append(self._sizes, sizes)
            self._pool = np.concatenate([self._pool, np.fromiter((i for x in lists for i in x), self._dtype, sizes.sum())])
            self._keys = np.insert(self._keys, at[~known], distinct[~known])
            self._entries = np.insert(self._entries, at[~known], entries)
            at = np.searchsorted(self._keys, distinct)
        return self._entries[at][back]


def _is(characters: str) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(characters.encode())] = True
    return table


_LETTER = _is("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ")
_MARK = _is(".,;:!?|")
_VISIBLE = np.zeros(256, bool)
_VISIBLE[33:127] = True
# lead bytes of characters that are surely not white space
_SOLID = _VISIBLE.copy()
_SOLID[0xC3:0xF5] = True
_SOLID[[0xE1, 0xE2, 0xE3]] = False


def _cuts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Bytes at which the byte-level pattern always begins a new piece, whatever stands around them.

    These are: a space before a visible character, a punctuation mark after a letter, a line feed after a
    visible character, and a letter after a single such line feed.
    """
    cut = np.zeros(len(data), bool)
    if len(data) > 1:
        line = data[1:] == 10
        cut[:-1] = (data[:-1] == 32) & _SOLID[data[1:]]
        cut[1:] |= _LETTER[data[:-1]] & _MARK[data[1:]] | _VISIBLE[data[:-1]] & line
        cut[2:] |= _VISIBLE[data[:-2]] & line[:-1] & _LETTER[data[2:]]
    last = offsets[1:-1]
    last = last[(last > 0) & (last < len(data))]
    cut[last - 1] &= data[last - 1] != 32  # what follows is another text; a space there ends its own
    cut[offsets[:-1][offsets[:-1] < offsets[1:]]] = True
    return cut
