"""Test the CLI that runs a corpus query and writes its result."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from kiosklens.llm.__main__ import main
from tests.llm import corpora


@pytest.mark.usefixtures("spark")
def test_writes_query_result(sample_tables, tmp_path):
    main(
        [
            "document_licenses",
            "--tables",
            sample_tables,
            "--output",
            f"{tmp_path}/licenses",
        ]
    )
    assert len(pq.read_table(tmp_path / "licenses")) == len(
        corpora.read_sample_documents(sample_tables)
    )


def test_rejects_unknown_query():
    with pytest.raises(SystemExit):
        main(["everything", "--tables", "x", "--output", "y"])
