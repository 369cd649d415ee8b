"""Where jobs store tables when no shared folder is set."""

from __future__ import annotations

from types import SimpleNamespace

import pytest

from ferrule import session


def test_folder_without_setting(spark, monkeypatch):
    monkeypatch.setattr(session, "CHECKPOINT_KEY", "ferrule.unset")
    assert session.stored(spark.range(3), "numbers").count() == 3
    cluster = SimpleNamespace(conf=spark.conf, sparkContext=SimpleNamespace(master="spark://host:7077"))
    with pytest.raises(RuntimeError, match="ferrule.unset"):
        session.shared_dir(cluster)
