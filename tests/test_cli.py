"""The command line runs each job from its TOML spec."""

from __future__ import annotations

import os

from cellforge.cli import main

FEATURES = """
[Group]
    column = ["userid"]
[Range]
    column = "data_dt"
    end = "2026-07-31"
[[Calculator]]
    dimension = "cate_lv1"
    [[Calculator.task]]
        column = "click"
        name = "lv1_click_rate"
        stat = "rate"
"""

ETL = """
[[ETL]]
    [[ETL.tmpTable]]
        format = "parquet"
        path = "${data}/user_click_order.parquet"
        tmpTable = "log"
    [[ETL.task]]
        output = "cli_daily"
        drop = true
        sql = "SELECT data_dt, count(*) AS actions FROM log GROUP BY data_dt"
"""


def test_generate_and_etl_from_toml(spark, sf001, tmp_path, capsys):
    spec = tmp_path / "features.toml"
    spec.write_text(FEATURES)
    out = tmp_path / "features"
    assert main(["generate", str(spec), "--output", str(out), "--source",
                 os.path.join(sf001, "user_click_order.parquet")], spark=spark) == 0
    assert os.path.isdir(out / "userid" / "cate_lv1")
    etl = tmp_path / "etl.toml"
    etl.write_text(ETL)
    assert main(["etl", str(etl), "--var", f"data={sf001}"], spark=spark) == 0
    assert spark.table("cli_daily").count() > 0
    assert "cli_daily" in capsys.readouterr().out
