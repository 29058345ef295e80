import pytest

from tests.llm.corpus import write_table
from viewmill.llm.tables import read_documents, get_shuffle_partitions
from viewmill.paths import SharedPath

SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"


@pytest.mark.parametrize("chosen, expected", [(None, 16_384), (5, 5)])
def test_shuffle_partitions_scale_with_corpus_size_unless_configured(
    spark, tmp_path, monkeypatch, chosen, expected
):
    monkeypatch.setattr(SharedPath, "size", lambda _path: 2**40)
    session = spark.newSession()
    session.conf.unset(SHUFFLE_PARTITIONS_KEY)
    if chosen:
        session.conf.set(SHUFFLE_PARTITIONS_KEY, chosen)
    assert (
        get_shuffle_partitions(
            read_documents(session, write_table(tmp_path, "documents", []))
        )
        == expected
    )
