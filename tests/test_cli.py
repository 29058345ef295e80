import signal

import pytest
from viewmill import cli, jobs


def test_every_job_has_help(capsys):
    parser = cli.build_parser()
    for command in (["run"], ["stream"], *(["run", name] for name in jobs.__all__)):
        with pytest.raises(SystemExit) as exc_info:
            parser.parse_args([*command, "--help"])
        assert exc_info.value.code == 0
        assert command[-1] in capsys.readouterr().out
