"""Where the table store lies for a session's settings."""

from __future__ import annotations

from types import SimpleNamespace

from loanlens.sources.store import STORE_ROOT_CONF, store_for


def _session(**conf):
    return SimpleNamespace(conf={"spark.master": "spark://cluster:7077", "spark.sql.warehouse.dir": "file:/shared/warehouse"} | conf)


def test_a_cluster_may_keep_its_warehouse_in_a_mounted_folder():
    assert store_for(_session(), "/landing").root.startswith("file:/shared/warehouse/loanlens/landing-")


def test_the_store_setting_comes_before_the_warehouse():
    assert store_for(_session(**{STORE_ROOT_CONF: "s3a://lake/store/"}), "/landing").root.startswith("s3a://lake/store/landing-")
