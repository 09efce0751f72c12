import pytest

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


@pytest.fixture(scope="session")
def make_docs(spark):
    """Build a documents table from (doc_id, text[, source[, lang]]) tuples."""

    def make(rows, parts=3):
        full = [(r[0], r[1], r[3] if len(r) > 3 else None, r[2] if len(r) > 2 else None, None) for r in rows]
        return spark.createDataFrame(full, SCHEMA).repartition(parts)

    return make
