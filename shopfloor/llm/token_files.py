"""Token ids in files that readers can enter at any document.

A file holds the documents of one range of ids, in ascending order. Each document
is a zstandard frame of its own: its token ids as little-endian unsigned 32-bit
integers, with a checksum. After the frames come two skippable frames:

* the documents: ``doc_id`` of each frame as little-endian signed 64-bit integers,
  before them the number of leading documents whose id is null;
* the seek table of the zstandard seekable format: for each frame its compressed
  size, its size and the low 32 bits of the XXH64 of its content, then the number
  of frames, a descriptor byte and the format's magic number.

A reader fetches the end of the file and then only the frames it wants.

Null text counts as empty; such a document has the end id only. Rows that repeat are
written each. An empty table writes no file.
"""

from __future__ import annotations

import json
import os
import re
import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shopfloor.llm.byte_bpe import tokenizer_path
from shopfloor.llm.documents import (LOWER_ASCII, WordTable, kept_by_worker, many_small_objects,
                                     map_batches, read_documents, text_bytes, text_slices)
from shopfloor.sources.sinks import ensure_checkpoint_dir, workspace_dir

TOKENIZER = "word_bpe_49k.json"
DOCUMENTS_MAGIC, SEEK_MAGIC, SEEKABLE_MAGIC = 0x184D2A50, 0x184D2A5E, 0x8F92EAB1
HAS_CHECKSUMS = 0x80
SEEK_ENTRY = np.dtype([("packed", "<u4"), ("size", "<u4"), ("checksum", "<u4")])
#: Words encoded in one text: any, and those of plain letters.
TOGETHER, MERGED_TOGETHER = 200, 1000
#: Lower-case letters that Unicode normalisation and lower-casing leave as they are.
PLAIN_WORD = re.compile("[a-zß-öø-ÿ]+")
#: Words whose ids a worker remembers, and ASCII symbols that may follow them.
KEPT_WORDS, SYMBOLS = 900_000, b"!\"#$%&()*+,-./:;<=>?@[]^_`{|}~"


def _merges_only(definition: str) -> tuple[Tokenizer, dict[int, int], np.ndarray]:
    """The tokenizer without all that it does to a text before merging; how it writes
    the bytes of letters; and which ids end a word."""
    parts = json.loads(definition)
    last = parts["model"]["end_of_word_suffix"]
    ends = np.zeros(max(parts["model"]["vocab"].values()) + 1, bool)
    ends[[i for token, i in parts["model"]["vocab"].items() if token.endswith(last)]] = True
    parts |= {"normalizer": None, "pre_tokenizer": {"type": "WhitespaceSplit"}, "post_processor": None, "added_tokens": []}
    # byte-level vocabularies write bytes that are no printable Latin-1 character as those from U+0100 on
    hidden = [*range(33), *range(127, 161), 173]
    return (Tokenizer.from_str(json.dumps(parts)),
            {byte: 256 + i for i, byte in enumerate(hidden) if byte != ord(" ")}, ends)


class WordEncoder:
    """Token ids of texts by a tokenizer that drops white space, word by word."""

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark has a task for each core
        self.tokenizer = Tokenizer.from_str(definition)
        added = self.tokenizer.get_added_tokens_decoder()
        self.mark, self.between = min((i, x.content) for i, x in added.items())
        self.special = [x.content[:2].encode() for x in added.values()]
        self.merges, self.letters, self.ends = _merges_only(definition)
        self.words = WordTable(self._new, most=KEPT_WORDS)

    def _has_special(self, text: bytes) -> bool:
        return any(x in text for x in self.special)

    def _encode(self, words: list[bytes]) -> dict[bytes, bytes]:
        """The ids of each word. Words of plain letters need merges only."""
        letters, others = [], []
        for x in words:
            (letters if PLAIN_WORD.fullmatch(x.decode()) else others).append(x)
        out = self._encode_others(others) if others else {}
        letters.sort(key=bytes.isascii)  # texts of ASCII only are translated much faster
        groups = [letters[i:i + MERGED_TOGETHER] for i in range(0, len(letters), MERGED_TOGETHER)]
        for group, found in zip(groups, self.merges.encode_batch_fast(
                [b" ".join(g).decode("latin-1").translate(self.letters) for g in groups], add_special_tokens=False)):
            ids = np.array(found.ids, "<u4")
            cuts, held = (4 * np.flatnonzero(self.ends[ids]) + 4).tolist(), ids.tobytes()
            out.update(zip(group, [held[start:end] for start, end in zip([0, *cuts], cuts)]))
        return out

    def _encode_others(self, words: list[bytes]) -> dict[bytes, bytes]:
        """Encodes many words in one text, with a special token between them."""
        plain, out, between = list(set(words)), {}, self.between.encode()
        if self._has_special(b" ".join(plain)):
            apart = [x for x in plain if self._has_special(x)]
            plain = list(set(plain).difference(apart))
            out = {x: np.array(self.tokenizer.encode(x.decode(), add_special_tokens=False).ids, "<u4").tobytes() for x in apart}
        groups = [plain[i:i + TOGETHER] for i in range(0, len(plain), TOGETHER)]
        for group, found in zip(groups, self.tokenizer.encode_batch_fast(
                [between.join(g).decode() for g in groups], add_special_tokens=False)):
            ids = np.array(found.ids, "<u4")
            cuts, held = (4 * np.flatnonzero(ids == self.mark)).tolist(), ids.tobytes()
            out.update(zip(group, [held[start:end] for start, end in zip([0, *[x + 4 for x in cuts]], [*cuts, len(held)])]))
        return out

    def _new(self, words: list[bytes]) -> list[bytes]:
        # symbols after a letter are tokens of their own, so "word." needs no other entry than "word"
        special = self._has_special(b" ".join(words))
        cut = {}
        for x in words:
            if not x[-1:].isalnum():
                stem = x.rstrip(SYMBOLS)
                if stem != x and stem[-1:].isalpha() and not (special and self._has_special(x)):
                    cut[x] = stem, x[len(stem):]
        whole = [x for x in words if x not in cut] if cut else words
        wanted = set(whole).union(*cut.values())
        known = {x: self.words[x] for pair in cut.values() for x in pair if x in self.words}
        new = self._encode(list(wanted.difference(known)))
        self.words.update([(x, new[x]) for pair in cut.values() for x in pair if x in new])
        known |= new
        known.update([(x, known[stem] + known[end]) for x, (stem, end) in cut.items()])
        return list(map(known.__getitem__, words))

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        with many_small_objects():
            words = [(x if any(s in x for s in self.special) else x.translate(LOWER_ASCII)).split() for x in texts]
            return list(map(b"".join, self.words.look_up(words)))


class TokenFileWriter:
    """Writes frames to a stream, then what readers need to find them."""

    def __init__(self, stream):
        self.stream, self.entries, self.ids = stream, [], []
        self.compressor = zstandard.ZstdCompressor(level=3, write_checksum=True)

    def add(self, doc_id: int | None, ids: bytes) -> None:
        packed = self.compressor.compress(ids)
        self.stream.write(packed)
        self.entries.append((len(packed), len(ids), xxhash.xxh64_intdigest(ids) & 0xFFFFFFFF))
        self.ids.append(doc_id)

    def finish(self) -> None:
        nulls = self.ids.count(None)
        listed = struct.pack("<Q", nulls) + np.array(self.ids[nulls:], "<i8").tobytes()
        documents = struct.pack("<II", DOCUMENTS_MAGIC, len(listed)) + listed
        table = np.array([*self.entries, (len(documents), 0, xxhash.xxh64_intdigest(b"") & 0xFFFFFFFF)], SEEK_ENTRY).tobytes()
        self.stream.write(documents + struct.pack("<II", SEEK_MAGIC, len(table) + 9) + table
                          + struct.pack("<IBI", len(self.entries) + 1, HAS_CHECKSUMS, SEEKABLE_MAGIC))


class TokenFile:
    """Reads single documents from a file."""

    def __init__(self, path: str):
        system, name = fs.FileSystem.from_uri(path)
        self.stream = system.open_input_file(name)
        size = self.stream.size()
        frames, _, magic = struct.unpack("<IBI", self.stream.read_at(9, size - 9))
        if magic != SEEKABLE_MAGIC:
            raise ValueError(f"{path} has no seek table")
        start = size - 9 - frames * SEEK_ENTRY.itemsize
        table = np.frombuffer(self.stream.read_at(size - 9 - start, start), SEEK_ENTRY)
        self.entries, self.starts = table[:-1], np.cumsum(table["packed"], dtype=np.int64) - table["packed"]
        listed = self.stream.read_at(int(table["packed"][-1]) - 8, int(self.starts[-1]) + 8)
        self.doc_ids = [None] * struct.unpack_from("<Q", listed)[0] + np.frombuffer(listed, "<i8", offset=8).tolist()
        self.decompressor = zstandard.ZstdDecompressor()

    def read(self, at: int) -> bytes:
        """The ids of the document at a place in ``doc_ids``; its checksum is compared."""
        entry = self.entries[at]
        found = self.decompressor.decompress(self.stream.read_at(int(entry["packed"]), int(self.starts[at])))
        if xxhash.xxh64_intdigest(found) & 0xFFFFFFFF != entry["checksum"]:
            raise ValueError(f"document {self.doc_ids[at]} is damaged")
        return found


def write_token_files(docs: DataFrame, folder: str, end_id: int, path: str | None = None) -> DataFrame:
    """Encodes ``docs``, ends each with ``end_id`` and writes them to a new ``folder``
    that all executors share. Returns the files: ``part`` (their order), ``path`` and
    ``n_tokens``. A task that runs again replaces its own file by an equal one."""
    with open(path or tokenizer_path(TOKENIZER), encoding="utf-8") as file:
        definition = file.read()
    ensure_checkpoint_dir(docs.sparkSession)
    shared, end = docs.sparkSession.sparkContext.broadcast(definition), struct.pack("<I", end_id)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        first = next((b for b in batches if len(b)), None)
        if first is None:
            return
        part, tokens = TaskContext.get().partitionId(), 0
        encoder = kept_by_worker(("word encoder", shared.value), lambda: WordEncoder(shared.value))
        target = f"{folder}/part-{part:06d}.tokens.zst"
        system, name = fs.FileSystem.from_uri(target)
        system.create_dir(name.rpartition("/")[0])
        draft = f"{name}.{uuid.uuid4().hex}"
        with system.open_output_stream(draft) as stream:
            writer = TokenFileWriter(stream)
            for batch in (b for source in ([first], batches) for b in source):
                for b in text_slices(batch):
                    for doc_id, ids in zip(b.column("doc_id").to_pylist(), encoder.encode(text_bytes(b))):
                        writer.add(doc_id, ids + end)
                        tokens += len(ids) // 4 + 1
            writer.finish()
        system.move(draft, name)
        yield {"part": [part], "path": [target], "n_tokens": [tokens]}

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    return map_batches(ordered, "part long, path string, n_tokens long", rows).checkpoint()


def read_token_files(files: DataFrame) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids`` of
    each document in ``files``, as ``write_token_files`` returns them."""
    return _each_file(files, "ids binary", lambda ids: {"ids": ids})


def _each_file(files: DataFrame, schema: str, values) -> DataFrame:
    before = F.coalesce(F.sum("n_tokens").over(W.orderBy("part").rowsBetween(W.unboundedPreceding, -1)), F.lit(0))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for b in batches:
            for path, start in zip(b.column("path").to_pylist(), b.column("start").to_pylist()):
                file = TokenFile(path)
                starts = start + np.cumsum(file.entries["size"] // 4, dtype=np.int64) - file.entries["size"] // 4
                for i in range(0, len(file.doc_ids), 500):
                    held = [file.read(at) for at in range(i, min(i + 500, len(file.doc_ids)))]
                    yield {"doc_id": file.doc_ids[i:i + 500], "start": starts[i:i + 500],
                           "n_tokens": [len(x) // 4 for x in held]} | values(held)

    one_each = files.select("path", before.alias("start")).repartition(max(1, files.count()))
    return map_batches(one_each, f"doc_id long, start long, n_tokens long, {schema}", rows)


def document_token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the documents table as token files, each document ended by id 2, and
    describes it as read back: ``start``, ``n_tokens`` and the CRC-32 of its ids."""
    files = write_token_files(read_documents(spark, tables_dir),
                              workspace_dir(spark, "token_files", uuid.uuid4().hex), end_id=2)
    return _each_file(files, "ids_crc32 long", lambda ids: {"ids_crc32": [zlib.crc32(x) for x in ids]})
