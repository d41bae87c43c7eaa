"""Fault injection for crashing a job at a chosen commit."""

from contextlib import contextmanager
from unittest.mock import patch

import pytest

from orderloom.sources.files import HadoopDirectory

CRASH_MESSAGE = "simulated crash"


@contextmanager
def crash_at_commit(name_part, *, after=False):
    """Inject and expect a crash at the commit whose file name contains ``name_part``.

    The crash occurs once the commit's tables are written: just before the commit takes effect,
    or just after if ``after`` is true.
    """
    original_create_text = HadoopDirectory.create_text

    def create_text_with_crash(directory, name, text):
        if after or name_part not in name:
            original_create_text(directory, name, text)
        if name_part in name:
            raise RuntimeError(CRASH_MESSAGE)

    with patch.object(
        HadoopDirectory, "create_text", create_text_with_crash
    ), pytest.raises(Exception, match=CRASH_MESSAGE):
        yield
