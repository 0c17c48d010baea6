import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row string, copies int, digest string"


@pytest.fixture(scope="session")
def make_docs(spark):
    """Documents with further columns whose names operators use themselves."""
    def make(rows):
        return spark.createDataFrame([(*r, *[None] * (4 - len(r)), None, "x", 7, "y") for r in rows], SCHEMA)
    return make


@pytest.fixture(scope="session")
def odd_docs(make_docs):
    """Nulls, empty and very long texts, repeated rows and repeated ids."""
    words = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu nu xi omicron"
    return make_docs([(1, words, "en", "a"), (1, words, "en", "a"), (2, words.upper(), "en", "b"), (3, None, None, None),
                      (None, "", "en", None), (None, None, None, "a"), (4, " \n\t ", "de", "b"), (5, words * 2000, "en", "a"),
                      (6, "one two", "de", "b"), (6, "one  three ", "de", None), (7, "12 !! ▁ \U0001F642", None, "a")])


@pytest.fixture(scope="session")
def no_docs(make_docs):
    return make_docs([])
