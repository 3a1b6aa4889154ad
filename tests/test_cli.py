"""The command line lists every job and refuses unknown ones."""

import pytest

from learnlake.cli import available_jobs, main


def test_every_job_is_listed_with_a_description(capsys):
    assert main(["list"]) == 0
    lines = capsys.readouterr().out.splitlines()
    assert len(lines) == len(available_jobs()) > 60
    assert all(len(line.split(None, 1)) == 2 for line in lines)


def test_unknown_job_is_refused():
    with pytest.raises(SystemExit):
        main(["run", "no_such_job", "--data", "/nowhere"])
