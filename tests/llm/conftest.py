"""Tables that the tests of this folder build themselves."""

import pytest

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture
def documents(spark):
    """Make a documents table, with extra columns whose names clash with those
    that operators use inside."""

    def make(texts, langs=None, ids=None):
        ids = ids or range(len(texts))
        rows = [(i, t, lang, "made up", len(t or "")) for i, t, lang in zip(ids, texts, langs or [None] * len(texts))]
        table = spark.createDataFrame(rows, DOCUMENTS)
        return table.selectExpr("*", "'x' as bits", "1 as node", "2 as rest", "3 as length", "4 as window", "5 as gram", "6 as found", "7 as keep_id")

    return make
