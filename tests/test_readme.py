"""Check that the README's Python examples run unmodified, in order, in a shared namespace."""

import re
from pathlib import Path

from fitwright.sources.tables import load_table


def test_readme_examples_run(spark, data_root, tmp_path):
    data_dir = str(data_root / "sf0.001")
    input_dir = str(tmp_path / "inbox")
    load_table(spark, data_dir, "policy_requests").write.parquet(input_dir)
    namespace = {
        "spark": spark,
        "data_dir": data_dir,
        "output_dir": str(tmp_path),
        "inbox": input_dir,
    }
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    for example in re.findall(r"```python\n(.*?)```", readme, re.DOTALL):
        exec(example, namespace)
    assert namespace["prepared"].count() > 0
    assert namespace["repriced"].where("price < 500").isEmpty()
    assert namespace["doubtful"].agg({"renewal": "min"}).first()[0] == 2
    assert namespace["voted"].where("n_neighbours >= 19").count() > 0
