import pytest
from pyspark.sql import functions as F

from shopfloor.llm import documents, exact_dedup, language_id, mixing


@pytest.fixture(scope="module")
def alike(spark):
    """Rows that differ in further columns only, one of them twice."""
    text = "some words in a text that is the same everywhere"
    rows = [(1, text, "en", "a", 9, url, tag, {"k": url}) for url, tag in
            [("u1", None), ("u2", None), (None, "u2"), ("u3", "t"), ("u3", "t")]]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, "
                                       "url string, tag string, more map<string, string>")


def listed(df):
    return sorted((x.url or "", x.tag or "") for x in df.collect())


def test_rows_are_told_apart_by_all_columns(alike):
    assert alike.select(documents.row_key(alike)).distinct().count() == 4


def test_stages_return_each_row_itself(alike):
    assert listed(language_id.keep_identified(alike)) == listed(alike)
    # each row twice: the only source may take twice its words, and asks for one and a half times
    mixed = listed(mixing.mixed_documents(alike))
    copies = {(x.doc_id, x.row_key): x.c for x in mixing.mix_sources(alike).groupBy("doc_id", "row_key").agg(F.sum("copies").alias("c")).collect()}
    assert len(mixed) == sum(copies.values()) and len(copies) == 4
    keyed = {(x.url or "", x.tag or ""): copies[1, x.row_key] for x in alike.select("url", "tag", documents.row_key(alike)).collect()}
    assert {x: mixed.count(x) for x in keyed} == keyed
    assert exact_dedup.drop_exact_copies(alike).count() == 1
