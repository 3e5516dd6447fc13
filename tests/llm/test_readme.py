"""Run the examples in the fitwright.llm README verbatim, in order, in a shared namespace."""

import re
from importlib import resources


def test_readme_examples_run(spark, data_root, tmp_path):
    namespace = {
        "spark": spark,
        "data_dir": str(data_root / "sf0.001"),
        "output_dir": str(tmp_path),
    }
    readme = (resources.files("fitwright.llm") / "README.md").read_text(
        encoding="utf-8"
    )
    for example in re.findall(r"```python\n(.*?)```", readme, re.DOTALL):
        exec(example, namespace)
    assert (
        namespace["pieces"].where("restored").count() == namespace["pieces"].count() > 0
    )
    assert (
        namespace["borrowed"].where("source_id < doc_id AND length >= 50").count() > 0
    )
    assert [
        row.doc_id for row in namespace["edited"].where("n_edits > 0").collect()
    ] == [7]
    assert namespace["damage"].isEmpty()
