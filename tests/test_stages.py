"""Tests for pipeline stages and the CLI, using a synthetic plant with custom file layouts and column names."""

from dataclasses import replace
from pathlib import Path

import pytest

from plantseries import cli
from tests.support import at, make_feature, newest

FILES = {
    "splits/1/N.LOAD_20190601000000-20190601000100.csv": "2019-06-01 00:00:00,100,ok\n2019-06-01 00:00:20,200,ok\n",
    "splits/2/N.LOAD_20190601000100-20190601000200.csv": "2019-06-01 00:00:40,300,ok\n2019-06-01 00:01:00,999,ok\n",
    "splits/N.FEED-A_2019.csv": "time,value,state\n"
    "2019-06-01 00:00:00,40,\n2019-06-01 00:00:20,80,\n2019-06-01 00:00:40,100,\n2019-06-01 00:01:00,180,\n",
    "splits/N.AMPS_2019.csv": "2019-06-01 00:00:00,20,\n2019-06-01 00:00:20,3,\n2019-06-01 00:01:00,20,\n",
    "lab.csv": "date,灰分\n2019-06-01 00:00:25,30\n2019-06-01 00:01:00,31\n",
    "catalog.csv": "id,name,tags\n0,负荷(MW),N.LOAD\n1,比值.A,\n2,进料.A,N.FEED_A\n3,电流.A,N.AMPS\n"
    "4,灰分,Coal.1\n5,余量,\n6,date,\n",
    "bounds.csv": "tag,from,to\nN.LOAD,0,400\n",
    "rules.csv": "tags from to flag\nN.AMPS 10  fill\n",
    "groups.csv": "tags caption flag\nN.LOAD,N.AMPS 混合\n",
    "points.csv": "id,tag\n1,N.AMPS\n2,N.LOAD\n",
}

CONFIG = """
work_dir = "{root}/work"

[sources]
split_files = "{root}/splits"
lab_results = "{root}/lab.csv"
feature_catalog = "{root}/catalog.csv"
point_bounds = "{root}/bounds.csv"
range_rules = "{root}/rules.csv"
sensor_groups = "{root}/groups.csv"
export_lists = "{root}/points.csv"

[targets]
export = "{root}/table"
point_export = "{root}/lists"

[schemas]
split_files = "date TIMESTAMP_NTZ, value DOUBLE, status STRING"
lab_results = "date TIMESTAMP_NTZ, `灰分` DOUBLE"
feature_catalog = "feature_id BIGINT, feature STRING, members STRING"
range_rules = "points STRING, lo DOUBLE, hi DOUBLE, flag STRING"
sensor_groups = "points STRING, caption STRING, flag INT"
export_lists = "entry_id BIGINT, point STRING"

[settings]
start = 2019-06-01
end = 2019-06-02 12:00:00
window_rows = 4
load = "负荷(MW)"
extra_coal = "余量"
mills = [{{ name = "A", feed = "进料.A", current = "电流.A", ratio = "比值.A" }}]
lab_prefix = "Coal."
lab_columns = ["灰分"]
"""


@pytest.fixture
def config_file(tmp_path):
    for name, text in {**FILES, "plant.toml": CONFIG.format(root=tmp_path)}.items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_text(text, "utf-8")
    return str(tmp_path / "plant.toml")


def test_cli_runs_single_job_by_name(spark, sample_dir, out, capsys):
    assert cli.main(["jobs"]) == 0
    assert "gate_funnel: Count per unit" in capsys.readouterr().out
    assert cli.main(["run", "gate_funnel", sample_dir, out]) == 0
    assert spark.read.parquet(capsys.readouterr().out.strip()).first().n_kept > 0
    with pytest.raises(SystemExit):
        cli.main(["run", "gate_funnel", sample_dir, out, "--strict"])
