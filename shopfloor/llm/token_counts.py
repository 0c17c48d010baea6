"""Token counts by a SentencePiece model, looked up word by word.

No piece of the model reaches from a word over the space after it, so a text has as
many tokens as its pre-tokens together: each a word with the spaces before it. The
lengths of the corpus's most frequent pre-tokens reach every task as one table of
fixed size. The others are encoded where they occur and remembered, up to a bounded
number; pre-tokens are never shuffled.

The model must keep spaces and characters as they are (identity normalisation, no
removal of extra spaces). Null text counts as empty and has no tokens. Rows that
repeat are answered alike. An empty table gives an empty result.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession

from shopfloor.llm.byte_bpe import tokenizer_path
from shopfloor.llm.documents import WordTable, frequent_words, map_batches, read_documents, text_slices

MODEL = "piece_bpe_32k.model"
FREQUENT_WORDS = 8_000
SPACE = "▁"  # how pieces write a space

_PRE_TOKEN = re.compile(" +[^ ]*")


class TokenCounter:
    """Counts the tokens of texts; ``known`` has the lengths of some pre-tokens."""

    def __init__(self, model: bytes, known: dict[str, int] | None = None):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        if any(re.search(f"[^{SPACE}]{SPACE}", self.model.id_to_piece(i)) for i in range(self.model.vocab_size())):
            raise ValueError("the model has pieces that reach over the end of a word")
        self.last_space = len(self.model.encode("a ")) - len(self.model.encode("a"))
        self.words = WordTable(self.lengths, known)

    def lengths(self, words: list[str]) -> list[int]:
        """Tokens of each pre-token, given without its first space; the model adds it,
        except to an empty text."""
        found = [len(x) for x in self.model.encode(words, num_threads=1)] if words else []
        return [n if x else self.last_space for x, n in zip(words, found)]

    def count(self, texts: list[str]) -> list[int]:
        parts = []
        for text in texts:
            own = text.replace(SPACE, " ").split(" ") if text else []
            if "" in own:  # several spaces in a row belong to the word after them
                own = [x[1:] for x in _PRE_TOKEN.findall(f" {text.replace(SPACE, ' ')}")]
            parts.append(own)
        self.words.admit(parts)
        return [sum(map(self.words.__getitem__, own)) for own in parts]


def count_tokens(docs: DataFrame, limit: int, path: str | None = None) -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` of each row."""
    with open(path or tokenizer_path(MODEL), "rb") as file:
        model = file.read()
    words = [x.word for x in frequent_words(docs, FREQUENT_WORDS).collect()]
    shared = docs.sparkSession.sparkContext.broadcast((model, dict(zip(words, TokenCounter(model).lengths(words)))))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        counter = TokenCounter(*shared.value)
        for batch in batches:
            for b in text_slices(batch):
                texts = [x or "" for x in b.column("text").to_pylist()]
                counts = counter.count(texts)
                yield {"doc_id": b.column("doc_id"), "n_bytes": [len(x.encode()) for x in texts],
                       "n_tokens": counts, "over_limit": [n > limit for n in counts]}

    return map_batches(docs.select("doc_id", "text"), "doc_id long, n_bytes long, n_tokens long, over_limit boolean", rows)


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``count_tokens`` of the documents table; more than 4096 tokens are over the limit."""
    return count_tokens(read_documents(spark, tables_dir), limit=4096)
