import pytest
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from txnsieve.llm.tables import read_corpus
from txnsieve.llm.tokenizer import BroadcastTokenizer, tokenizer_path


@pytest.fixture(scope="session")
def tokenizer(spark: SparkSession) -> BroadcastTokenizer:
    return BroadcastTokenizer(spark, tokenizer_path())


@pytest.fixture(scope="session")
def plain_ids():
    """Return a function that encodes a whole text to token IDs directly with the tokenizers library."""
    reference_tokenizer = Tokenizer.from_file(tokenizer_path())
    return lambda text: reference_tokenizer.encode(
        text or "", add_special_tokens=False
    ).ids


@pytest.fixture(scope="session")
def sample_texts(spark: SparkSession, sample_dir: str) -> dict[int, str]:
    return dict(read_corpus(spark, sample_dir).select("doc_id", "text").collect())
