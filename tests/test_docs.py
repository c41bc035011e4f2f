"""Tests that the documentation stays in sync with the code."""

import pkgutil
import re
from pathlib import Path

from hitmill.plans.catalog import discover_queries
from tests.support import log_line, write_log_file

ROOT = Path(__file__).parent.parent


def test_every_query_is_documented_with_valid_function_reference():
    query_docs = (ROOT / "docs" / "queries.md").read_text(encoding="utf-8")
    functions = dict(re.findall(r"^\| `(\w+)` \| `([\w.]+)`", query_docs, re.MULTILINE))
    assert set(functions) == set(discover_queries())
    assert all(
        callable(pkgutil.resolve_name(f"hitmill.{name}")) for name in functions.values()
    )


def test_readme_examples_run(spark, tmp_path):
    write_log_file(tmp_path / "logs" / "a.log", map(log_line, range(30)))
    readme = (ROOT / "README.md").read_text(encoding="utf-8")
    examples = re.findall(r"```python\n(.*?)```", readme, re.DOTALL)
    assert examples
    for example in examples:
        exec(
            re.sub(r'"(?=logs/|warehouse/)', f'"{tmp_path}/', example), {"spark": spark}
        )
