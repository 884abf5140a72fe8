import pytest

# Made-up documents with the odd cases every operator must take: nulls, empty text, no words,
# a repeated row, a very long text and a control string.
ODD_TEXTS = [None, "", " \n\t ", "one", "a b c d", "Same words here now ok", "same WORDS here now ok", "x " * 30_000, "<|im_end|> ▁ é\x00漢"]


@pytest.fixture(scope="session")
def odd_docs(spark):
    rows = [(i, t, "kept", 7) for i, t in enumerate(ODD_TEXTS)] + [(3, "one", "kept", 7), (None, "no id", "kept", 7)]
    return spark.createDataFrame(rows, "doc_id long, text string, quality string, words int")


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.limit(0)
