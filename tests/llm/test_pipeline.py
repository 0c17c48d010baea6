"""The stages of the corpus pipeline, one after the other."""

import random

import corpus_pipeline


def test_each_document_is_encoded_once_or_twice_and_copies_go(spark, tmp_path):
    # made-up languages: words from two sets of syllables
    draw, sounds = random.Random(5), {"xx": ["ka", "to", "mi", "ru"], "yy": ["sch", "ein", "ung", "ber"]}
    text = lambda lang: " ".join("".join(draw.choices(sounds[lang], k=3)) for _ in range(60))
    docs = [(i, text(lang), lang, "web") for i in range(120) for lang in ["xx", "yy"][i % 2:][:1]]
    docs.append((500, docs[0][1].upper(), "xx", "web"))
    docs.append((501, "这是另一种语言的文字" * 40, None, "web"))
    docs.append((502, None, None, None))
    (spark.createDataFrame([(*x, len(x[1] or "")) for x in docs], "doc_id long, text string, lang string, source string, n_chars long")
     .write.parquet(f"{tmp_path}/documents.parquet"))
    rows = corpus_pipeline.run(spark, str(tmp_path)).select("doc_id", "n_tokens").collect()
    assert {x.doc_id for x in rows} == {*range(1, 120), 500}
    assert all(sum(y.doc_id == x.doc_id for y in rows) <= 2 and x.n_tokens >= 60 for x in rows)
