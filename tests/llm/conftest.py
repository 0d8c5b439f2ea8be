import os

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from tabulon.llm.vocabulary import load_default_vocabulary
from tabulon.sources.tables import get_table_path


@pytest.fixture(scope="session")
def sample_documents(sample_tables):
    table = pq.read_table(get_table_path(sample_tables, "documents"))
    return list(
        zip(table["doc_id"].to_pylist(), table["text"].to_pylist(), strict=True)
    )


@pytest.fixture(scope="session")
def vocabulary():
    return load_default_vocabulary()


@pytest.fixture(scope="session")
def tokenizer(vocabulary):
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )
