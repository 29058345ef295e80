"""Check that every job, stream and setting is documented."""

from dataclasses import fields
from pathlib import Path

from viewmill import cli, jobs
from viewmill.settings import Settings

ROOT = Path(__file__).resolve().parents[1]


def find_undocumented_names(names, doc_path: str) -> list[str]:
    text = (ROOT / doc_path).read_text(encoding="utf-8")
    return [name for name in names if f"`{name}`" not in text]


def test_every_job_is_documented():
    assert find_undocumented_names(jobs.__all__, "docs/jobs.md") == []


def test_every_stream_and_setting_is_documented():
    env_vars = [setting.metadata["variable"] for setting in fields(Settings)]
    assert find_undocumented_names([*cli.STREAMS, *env_vars], "README.md") == []
