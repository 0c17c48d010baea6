import random
import re
import string
from collections import Counter

import pytest
from pyspark.sql import functions as F

from shopfloor.llm import spelling


def near(a, b):
    """Whether one inserted, deleted or replaced letter tells two words apart."""
    if len(a) > len(b):
        a, b = b, a
    if a == b or len(b) - len(a) > 1:
        return False
    at = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[at:] == b[at + 1:] or a[at + 1:] == b[at + 1:]


def plain_variants(texts, shortest=7, least=2, ratio=10):
    """The same answer by comparing all pairs of words."""
    runs = (x for text in texts for x in re.findall("[A-Za-zÀ-ÿ]+", text or ""))
    lower = {ord(x): x.lower() for x in string.ascii_uppercase}
    counts = {w: n for w, n in Counter(x.translate(lower) for x in runs).items() if len(w) >= shortest and n >= least}
    out, form = {}, {}
    for w, n in counts.items():
        close = sorted((-counts[x], x) for x in counts if near(w, x))
        form[w] = close[0][1] if close and -close[0][0] >= ratio * n else None
        out[w] = [form[w], n, len(close), -close[0][0] if form[w] else None]
    for w in counts:
        root = w
        while form[root]:
            root = form[root]
        out[w].append(root)
    return {w: tuple(x) for w, x in out.items()}


def variants(docs):
    rows = spelling.spelling_variants(docs).collect()
    assert len({x.word for x in rows}) == len(rows)
    return {x.word: (x.form, x.n, x.n_near, x.form_n, x.root) for x in rows}


@pytest.mark.parametrize("alphabet", ["ab", "abcdé"])
def test_agrees_with_comparing_all_words(make_docs, alphabet):
    draw = random.Random(alphabet)
    words = ["".join(draw.choices(alphabet, k=draw.randrange(5, 13))) for _ in range(60)]
    for word in list(words):
        for _ in range(4):
            at, letter = draw.randrange(len(word)), draw.choice(alphabet)
            words.append(draw.choice([word[:at] + word[at + 1:], word[:at] + letter + word[at:], word[:at] + letter + word[at + 1:]]))
    many = [w for w in words for _ in range(draw.choice([1, 2, 3, 40, 900]))]
    draw.shuffle(many)
    texts = [" ".join(many[i:i + 500]) for i in range(0, len(many), 500)]
    found = variants(make_docs(list(enumerate(texts))))
    assert found == plain_variants(texts)
    assert any(x[0] for x in found.values())


def test_forms_lead_to_the_last(make_docs):
    text = " ".join(["variant"] * 400 + ["variant"[:-1] + "ts"] * 40 + ["variamts"] * 4 + ["xariamts"] * 2)
    found = variants(make_docs([(1, text)]))
    assert found["variamts"] == ("variants", 4, 2, 40, "variant")
    assert found["xariamts"] == (None, 2, 1, None, "xariamts")


def test_letters_and_case(make_docs):
    text = "ÀPROPOS àpropos Àpropos3Àpropos_ÀPROPOS short short naïvetés-naïvetés straße"
    found = variants(make_docs([(1, text), (2, None), (3, "")]))
    assert found == plain_variants([text])
    assert set(found) == {"Àpropos", "naïvetés"}


def test_odd_rows_and_very_long_words(odd_docs, make_docs, no_docs):
    assert variants(no_docs) == {}
    assert variants(odd_docs) == plain_variants([x.text for x in odd_docs.collect()])
    long = "abcdefghij" * 20_000
    edits = [long, long[:70_000] + "x" + long[70_000:], long[:70_000] + "x" + long[70_001:], long[:70_000] + "yx" + long[70_002:]]
    found = variants(make_docs([(1, " ".join(2 * edits))]))
    assert [found[x][2] for x in edits] == [sum(near(x, y) for y in edits) for x in edits] == [2, 2, 2, 0]


def test_groups_of_common_beginnings_stay_small(spark):
    """Words are compared when they share three quarters, not when they share a half."""
    words = spark.createDataFrame([(f"common{a}{b}{c}{d}", 2) for a in "abcdef" for b in "abcdef" for c in "abcdef" for d in "abcdef"], "word string, n long")
    assert spelling._keys(words, 0).groupBy("key").count().agg(F.max("count")).first()[0] <= 6 ** 3
