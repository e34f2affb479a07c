import datetime as dt

import pytest
from sparkclassify.sources import registry

SAVED = dt.datetime(2026, 1, 2, 3, 4, 5, tzinfo=dt.timezone.utc)


def test_stopped_registration_can_be_retried_once(spark, tmp_path, monkeypatch):
    root = str(tmp_path)

    def write(path):
        spark.range(3).write.parquet(path)

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched:
        patched.setattr(registry, "append_manifest_row", stop)
        with pytest.raises(RuntimeError):
            registry.register_version(spark, root, "m", SAVED, {}, write)
    assert registry.read_manifest(spark, root).count() == 0
    attempts = [registry.register_version(spark, root, "m", SAVED, {}, write) for _ in range(2)]
    assert [a["status"] for a in attempts] == ["registered", "refused"]
    assert [r["path"] for r in registry.read_manifest(spark, root).collect()] == [attempts[0]["path"]]
    assert spark.read.parquet(attempts[0]["path"]).count() == 3
