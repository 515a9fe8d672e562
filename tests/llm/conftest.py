import os

import pytest

from copurchase.llm import packing, pieces


@pytest.fixture(scope="session")
def documents(spark):
    """A maker of document tables; extra columns carry names that the operators use themselves."""
    def make(texts, ids=None):
        ids = range(len(texts)) if ids is None else ids
        rows = [(i, text, "en", "row", 0) for i, text in zip(ids, texts)]
        return spark.createDataFrame(rows, "doc_id bigint, text string, lang string, print string, size int")
    return make


@pytest.fixture(scope="session")
def word_tokenizer_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="session")
def piece_model_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="session")
def odd_texts():
    """Made up for the tests: empty, blank, mixed scripts, special tokens, long words and odd white space."""
    return [None, "", " ", "  ", "a ", " a", "a  b\n\n c\t d ", "▁ a▁ b", "é b\n😀 ñ", "don't it's 5's \"'s a,'s", "ªº x² ½",
            "<|endoftext|> x<|startoftext|>y", "a\x1cb\x85c\xa0d", "ΣΑΣ ΑΣ", "İI é ́x", "日本語 テスト", "x" * 5000, "word " * 3000]
