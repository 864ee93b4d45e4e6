import pytest

TEXTS = "doc_id long, text string, lang string, source string, shard int, size int"


@pytest.fixture(scope="session")
def make_docs(spark):
    """Documents from texts, with a null, an empty and a blank one, and columns that operators use themselves."""
    def make(texts, sources=("a",)):
        rows = [*texts, None, "", " \n\t "]
        return spark.createDataFrame([(i, t, "en", sources[i % len(sources)], 99, -1) for i, t in enumerate(rows)], TEXTS)

    return make
