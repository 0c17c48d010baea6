import random
import zlib
from itertools import groupby

import numpy as np
import pytest
from tokenizers import Tokenizer

from shopfloor.llm import packing


def cheapest(places, penalties, size):
    """The least cost of leading to the last place, by trying every start of every sequence."""
    cost = [0]
    for i in range(1, len(places)):
        lengths = [(j, places[i] - places[j]) for j in range(i)]
        cost.append(penalties[i] + min(
            cost[j] + (0 if n >= packing.SHORTEST_UNPADDED and n & (n - 1) == 0 else size - n)
            for j, n in lengths if n <= size))
    return cost


@pytest.mark.parametrize("seed", range(5))
def test_cuts_cost_least(seed):
    draw = random.Random(seed)
    places = [0]
    while len(places) < 400:
        places.append(places[-1] + draw.randrange(1, 60))
    penalties = [draw.choice([0, 8, 64]) for _ in places]
    wanted, price = cheapest(places, penalties, 256), dict(zip(places, penalties))

    def paid(cuts):
        lengths = [b - a for a, b in zip(cuts, cuts[1:])]
        assert max(lengths) <= 256
        return sum(0 if n >= 64 and n & (n - 1) == 0 else 256 - n for n in lengths) + sum(price[c] for c in cuts[1:])

    whole = packing.choose_cuts(places, penalties, 256, last=True)
    assert (whole[0], whole[-1]) == (0, places[-1])
    assert paid(whole) == wanted[-1]
    part = packing.choose_cuts(places, penalties, 256, last=False)
    assert paid(part) == min(c for c, x in zip(wanted, places) if x > places[-1] - 256)


def check(docs, size, **options):
    """Every id is in one piece, pieces fill their sequences without gaps."""
    coder = Tokenizer.from_file(packing.tokenizer_path(packing.TOKENIZER))
    pieces = packing.pack(docs, end_id=2, size=size, **options).collect()
    wanted = sorted(((x.doc_id or -1, np.array([*coder.encode(x.text or "", add_special_tokens=False).ids, 2], "<u4")) for x in docs.collect()),
                    key=lambda x: (x[0], x[1].tobytes()))
    found, lengths = [], []
    for _, group in groupby(sorted(pieces, key=lambda x: (x.sequence_id, x.offset)), lambda x: x.sequence_id):
        at = 0
        for piece in group:
            assert piece.offset == at and piece.length > 0
            at += piece.length
            found.append(piece)
        assert at <= size
        lengths.append(at)
    assert sum(lengths) == sum(len(ids) for _, ids in wanted)
    held = sorted((p.doc_id or -1, p.doc_tokens, p.start, p.length, p.ids_crc32) for p in found)
    for doc_id, ids in wanted:  # takes each document's pieces out, copies of a document one by one
        at = 0
        while at < len(ids):
            piece = next(p for p in held if p[:3] == (doc_id, len(ids), at) and zlib.crc32(ids[at:at + p[3]].tobytes()) == p[4])
            held.remove(piece)
            at += piece[3]
    assert not held
    return lengths


def test_odd_rows(odd_docs, no_docs):
    check(odd_docs.coalesce(1), 4096)
    check(odd_docs, 128)
    assert packing.pack(no_docs, end_id=2).count() == 0


def test_little_padding_and_whole_sentences(make_docs, monkeypatch):
    draw = random.Random(3)
    texts = [" ".join("word " * draw.randrange(3, 30) + "stop." for _ in range(draw.randrange(1, 80))) for _ in range(200)]
    lengths = check(make_docs(list(enumerate(texts))).coalesce(1), 1024)
    padding = sum(0 if n & (n - 1) == 0 else 1024 - n for n in lengths)
    assert padding < 0.01 * sum(lengths)


def test_stretches_join(monkeypatch):
    """Documents are planned in stretches; sequences reach over their ends."""
    monkeypatch.setattr(packing, "STRETCH", 3000)
    draw, flags = random.Random(4), np.zeros(10, bool)
    packer, pieces, tokens = packing.Packer(512, flags, flags, 7), [], 0
    for doc_id in range(100):
        ids = np.array(draw.choices(range(10), k=draw.choice([1, 90, 400, 9000])), "<u4")
        tokens += len(ids)
        pieces += packer.add(doc_id, ids.tobytes())
        assert packer.tokens < 3000
    pieces += packer.finish()
    lengths = [sum(p[2] for p in own) for _, own in groupby(pieces, lambda p: p[5])]
    assert sum(lengths) == tokens and max(lengths) <= 512
    assert sorted({p[5] for p in pieces}) == list(range(7, 7 + len(lengths)))
    assert sum(0 if n & (n - 1) == 0 else 512 - n for n in lengths) < 0.03 * tokens


def test_numbers_are_no_ends_of_sentences():
    with open(packing.tokenizer_path(packing.TOKENIZER), encoding="utf-8") as file:
        definition = file.read()
    encoder = packing.WordEncoder(definition)
    stops, digits = packing._marks(definition, encoder, 2)
    ids = np.frombuffer(encoder.encode([b"It is 12.5 now. So?"])[0], "<u4")
    assert (np.flatnonzero(stops[ids[:-1]] & ~digits[ids[1:]])).size == 1
