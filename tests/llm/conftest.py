import os

import pytest

# Spark's Python workers import the package too.
ROOT = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
os.environ["PYTHONPATH"] = os.pathsep.join([ROOT, os.environ.get("PYTHONPATH", "")])

# Extra columns carry names that the operators use themselves.
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size long, row string, n_lines long, shard int"


@pytest.fixture(scope="session")
def make_docs(spark):
    """Documents from (doc_id, text, source) rows."""

    def make(rows):
        full = [(i, t, None, s, None, -1, "kept", -1, -1) for i, t, s in rows]
        return spark.createDataFrame(full, SCHEMA)

    return make
