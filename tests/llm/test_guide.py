"""Test that the example in docs/corpus.md produces its documented output."""

import re
from pathlib import Path

from tests.support import assert_rows_equal


def test_guide_example_produces_documented_output(spark):
    guide = (Path(__file__).parents[2] / "docs/corpus.md").read_text()
    namespace = {}
    exec(re.search(r"```python\n(.*?)```", guide, re.DOTALL)[1], namespace)
    assert_rows_equal(
        namespace["cleaned"], [(0, namespace["article"]), (2, "A reader quotes: ")]
    )
    assert_rows_equal(namespace["shards"].select("shard", "slot"), [(0, 0), (1, 0)])
