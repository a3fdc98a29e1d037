import pytest

from basketcast.llm import documents
from basketcast.operators import lookup
from tests.support import read_rows


@pytest.fixture(scope="package", autouse=True)
def few_partitions(spark):
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", 3)
    yield
    spark.conf.set("spark.sql.shuffle.partitions", original_partitions)


@pytest.fixture(scope="package")
def stored_rows(small_dir) -> list[tuple[int, str]]:
    """The (doc_id, text) pair of every document in the small dataset."""
    return [(row["doc_id"], row["text"]) for row in read_rows(small_dir, "documents")]


@pytest.fixture
def few_rows_make_an_id_hot(monkeypatch):
    monkeypatch.setattr(documents, "HOT_ID_ROWS", 5)


@pytest.fixture(params=["broadcast", "shuffled"])
def either_join(request, monkeypatch):
    """Run a test with the default broadcast threshold, then with lookups forced to shuffle."""
    if request.param == "shuffled":
        monkeypatch.setattr(lookup, "BROADCAST_ROWS", 0)
