"""The command line, from delivered files to the fact."""

import json

import pytest

from starloom.__main__ import main


def _said(capsys, *argv):
    main(list(argv))
    return json.loads(capsys.readouterr().out.strip().splitlines()[-1])


def test_refresh_starts_from_fed_sales(spark, small, tmp_path, capsys):
    root = str(tmp_path / "warehouse")
    loaded = _said(capsys, "feed", "--feed", small, "--warehouse", root)["loaded_rows"]
    first = _said(capsys, "refresh", "--warehouse", root)
    assert loaded > 0 and 0 < first["fact_rows"] <= loaded
    assert not _said(capsys, "refresh", "--warehouse", root)["wrote"]


def test_seed_needs_a_source_folder(tmp_path):
    with pytest.raises(SystemExit):
        main(["refresh", "--warehouse", str(tmp_path), "--seed"])
