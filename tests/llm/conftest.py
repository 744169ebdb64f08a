import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tillflow.llm.queries import TOKENIZER_FILE


@pytest.fixture(scope="session")
def sample_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def sample(sample_dir):
    """Load each sample corpus table as a list of dicts, keyed by table name."""
    table_names = ("documents", "labels", "pages")
    return {
        name: pq.read_table(f"{sample_dir}/{name}.parquet").to_pylist()
        for name in table_names
    }


@pytest.fixture(scope="session")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
