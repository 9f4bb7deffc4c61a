"""The command-line runner lists every job and rejects bad arguments."""

from __future__ import annotations

import pytest

from geoweave.__main__ import main


def test_unknown_job_is_rejected():
    with pytest.raises(SystemExit):
        main(["no_such_job", "/tmp", "/tmp/out"])


def test_missing_arguments_are_rejected():
    with pytest.raises(SystemExit):
        main(["hotel_weather_join"])
