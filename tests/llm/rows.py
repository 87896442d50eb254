"""Small tables that the tests make up."""

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, texts, sources=None, langs=None, first_id=0):
    """A documents table; texts may be null."""
    n = len(texts)
    rows = [(first_id + i, t, (langs or [None] * n)[i], (sources or [None] * n)[i], len(t or "")) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)
