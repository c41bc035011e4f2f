"""Tests that the package's README example and CLI work as documented."""

import re
from pathlib import Path

from hitmill import llm
from hitmill.llm.__main__ import main


def test_readme_example_runs(spark, sample_dir, tmp_path):
    readme = Path(llm.__file__).with_name("README.md").read_text(encoding="utf-8")
    (example,) = re.findall(r"```python\n(.*?)```", readme, re.DOTALL)
    example = example.replace('"corpus/', f'"{sample_dir}/').replace(
        '"output/', f'"{tmp_path}/'
    )
    exec(example, {"spark": spark})
    assert len(list(tmp_path.glob("shards/shard=*"))) == 4


def test_cli_writes_output(spark, sample_dir, tmp_path):
    main(["token_trees", sample_dir, f"{tmp_path}/trees"])
    docs_df = spark.read.parquet(f"{sample_dir}/documents.parquet")
    assert (
        spark.read.parquet(f"{tmp_path}/trees").filter("n_tokens > 0").count()
        == docs_df.count()
    )
