import io
import struct

import numpy as np
import pytest
import sentencepiece
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shopfloor.llm import byte_bpe, token_counts, token_files

ODD = ["", " ", "  ", "a  b   c ", "x▁y ▁ z", "\n\t a", "a \n\n  b", "<s> </s> ﬁ é", "Don't, can't. A.B., c.,d",
       "<|endoftext|>x <|STARTOFTEXT|>", "é. É, ́a Σας", "a\x1cb 12.5", "\U0001F642  \U0001F642", "zzz" * 500]


@pytest.fixture(scope="module")
def ranks():
    return byte_bpe.read_ranks(byte_bpe.tokenizer_path(byte_bpe.RANKS))


def test_byte_bpe_agrees_with_whole_texts(ranks):
    whole = tiktoken.Encoding("whole", pat_str=byte_bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    coder = byte_bpe.ByteBpe(ranks)
    for text, ids in zip(ODD, coder.encode(ODD)):
        assert ids.tolist() == whole.encode_ordinary(text)
        assert coder.decode(ids) == text.encode()


def test_folded_merges_agree(spark, ranks):
    whole = tiktoken.Encoding("whole", pat_str=byte_bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    words = spark.createDataFrame([(x,) for x in [" the", " einverständnis", "a", " Ünß", "…"]], "word string")
    assert all(x.ids == whole.encode_ordinary(x.word) for x in byte_bpe.merge_words(words, ranks).collect())


def test_encoded_documents_have_all_rows(odd_docs, no_docs):
    assert byte_bpe.encode_documents(no_docs).count() == 0
    found = byte_bpe.encode_documents(odd_docs)
    assert found.count() == odd_docs.count()
    assert found.where(F.size("ids") != F.col("n_tokens")).count() == 0


def test_counts_agree_with_whole_texts(odd_docs, no_docs):
    path = token_counts.tokenizer_path(token_counts.MODEL)
    whole = sentencepiece.SentencePieceProcessor(model_file=path)
    with open(path, "rb") as model:
        assert token_counts.TokenCounter(model.read()).count(ODD) == [len(whole.encode(x)) for x in ODD]
    texts = {(x.doc_id, len(whole.encode(x.text or ""))) for x in odd_docs.collect()}
    assert {(x.doc_id, x.n_tokens) for x in token_counts.count_tokens(odd_docs, 100).collect()} == texts
    assert token_counts.count_tokens(no_docs, 100).count() == 0


def test_words_encode_like_whole_texts():
    path = token_files.tokenizer_path(token_files.TOKENIZER)
    whole = Tokenizer.from_file(path)
    with open(path, encoding="utf-8") as file:
        encoder = token_files.WordEncoder(file.read())
    for text, ids in zip(ODD, encoder.encode([x.encode() for x in ODD])):
        assert np.frombuffer(ids, "<u4").tolist() == whole.encode(text, add_special_tokens=False).ids


def test_single_documents_are_read_from_a_file(tmp_path):
    stream = io.BytesIO()
    writer = token_files.TokenFileWriter(stream)
    held = [(None, struct.pack("<I", 2)), (3, struct.pack("<3I", 7, 8, 2)), (9, struct.pack("<I", 2))]
    for doc_id, ids in held:
        writer.add(doc_id, ids)
    writer.finish()
    (tmp_path / "x").write_bytes(stream.getvalue())
    file = token_files.TokenFile(str(tmp_path / "x"))
    assert file.doc_ids == [None, 3, 9]
    assert file.read(1) == held[1][1]
    damaged = bytearray(stream.getvalue())
    damaged[int(file.starts[1]) + 8] ^= 1  # corrupted on purpose
    (tmp_path / "y").write_bytes(damaged)
    with pytest.raises(Exception):
        token_files.TokenFile(str(tmp_path / "y")).read(1)


def test_files_hold_every_document_in_order(odd_docs, no_docs, tmp_path):
    files = token_files.write_token_files(odd_docs, str(tmp_path / "files"), end_id=2)
    rows = token_files.read_token_files(files).orderBy("start").collect()
    ids = [x.doc_id for x in rows]
    assert ids == sorted(ids, key=lambda x: (x is not None, x or 0)) and len(ids) == odd_docs.count()
    assert all(a.start + a.n_tokens == b.start for a, b in zip(rows, rows[1:]))
    assert all(bytes(x.ids)[-4:] == struct.pack("<I", 2) for x in rows)
    empty = token_files.write_token_files(no_docs, str(tmp_path / "none"), end_id=2)
    assert token_files.read_token_files(empty).count() == 0
