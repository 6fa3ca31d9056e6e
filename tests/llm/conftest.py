import os

import pytest

from cartload.llm.bpe import default_ranks


@pytest.fixture(scope="session")
def ranks_path() -> str:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR names no folder of tokenizers")
    return default_ranks()


@pytest.fixture(scope="session")
def documents(spark, small_tables):
    return spark.read.parquet(f"{small_tables}/documents.parquet")


@pytest.fixture(scope="session")
def no_documents(documents):
    return documents.limit(0)
