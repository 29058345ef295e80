import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import write_table
from tests.support import collect_sorted_rows
from viewmill.llm.stages import run_stages


def test_rerun_resumes_from_failed_stage(spark, tmp_path):
    data_dir = write_table(tmp_path, "documents", enumerate("abcd"))
    work_dir = str(tmp_path / "work")
    started_stages = []

    def make_filter_stage(name: str, condition: str) -> tuple:
        def apply_filter(_spark, docs_df, _data_dir):
            started_stages.append(name)
            return docs_df.filter(F.expr(condition))

        return name, apply_filter

    first_stage = make_filter_stage("first", "doc_id > 0")
    with pytest.raises(Exception, match="out of order"):
        run_stages(
            spark,
            data_dir,
            [
                first_stage,
                make_filter_stage(
                    "second", "doc_id < 3 OR raise_error('out of order')"
                ),
            ],
            work_dir,
        )
    for _ in range(2):
        result_df = run_stages(
            spark,
            data_dir,
            [first_stage, make_filter_stage("second", "doc_id < 3")],
            work_dir,
        )
        assert collect_sorted_rows(result_df.select("text")) == [("b",), ("c",)]
    assert started_stages == ["first", "second", "second"]


def test_reusing_work_dir_requires_same_input_and_stages(spark, tmp_path):
    data_dir = write_table(tmp_path, "documents", [])
    work_dir = str(tmp_path / "work")
    copy_stage = ("copy", lambda _spark, docs_df, _data_dir: docs_df)
    for _ in range(2):
        assert run_stages(spark, data_dir, [copy_stage], work_dir).count() == 0
    with pytest.raises(ValueError, match="must differ"):
        run_stages(spark, data_dir, [copy_stage, copy_stage], work_dir)
    with pytest.raises(ValueError, match="other documents or stages"):
        run_stages(spark, data_dir, [("first", copy_stage[1]), copy_stage], work_dir)
    with pytest.raises(ValueError, match="other documents or stages"):
        run_stages(
            spark,
            write_table(tmp_path, "documents", [(1, "new")]),
            [copy_stage],
            work_dir,
        )
