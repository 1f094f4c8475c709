import os

import pytest
import tokenizers
from pyspark.sql import DataFrame, SparkSession

from starcast.llm.bpe import DEFAULT_TOKENIZER, Tokenizer, load_tokenizer
from starcast.llm.corpus import SCHEMAS
from starcast.operators.frames import local_table
from starcast.sources.scratch import spill


@pytest.fixture(scope="session")
def no_documents(spark: SparkSession) -> DataFrame:
    return spill(local_table(spark, [], SCHEMAS["documents"]))


@pytest.fixture(scope="session")
def tokenizer() -> Tokenizer:
    return load_tokenizer()


@pytest.fixture(scope="session")
def library_tokenizer() -> tokenizers.Tokenizer:
    """The reference Hugging Face tokenizer, loaded with the same vocabulary."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    return tokenizers.Tokenizer.from_file(path)
