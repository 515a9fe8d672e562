"""The one-job profile report writes every shop-line profile as its own table."""

import os

from copurchase.plans import shop
from oracle_compare import normalize


def test_profile_report_tables_equal_each_profile(spark, data_root, scratch):
    data_dir = os.path.join(data_root, "odd")
    report = {r["profile"]: (r["path"], r["n_rows"])
              for r in shop.profile_report(spark, data_dir, os.path.join(scratch, "report")).collect()}
    assert set(report) == set(shop.PROFILES)
    for name, (path, n_rows) in report.items():
        direct = getattr(shop, name)(spark, data_dir)
        stored = spark.read.parquet(path)
        assert stored.columns == direct.columns
        assert stored.count() == n_rows
        assert normalize(stored.collect()) == normalize(direct.collect())
