from __future__ import annotations

import pytest

from pricevault.llm.__main__ import main
from pricevault.llm.queries import BYTE_TOKENIZER
from pricevault.llm.token_files import TokenFiles
from pricevault.llm.tokens import Vocabulary
from tests.llm.corpora import encode_texts, create_docs_df
from tests.support import collect_rows

# Fake password for testing.
TEXT = "the password=made-up-123 is here"


@pytest.fixture
def folders(spark, tmp_path) -> list[str]:
    create_docs_df(spark, [(1, TEXT)]).write.parquet(str(tmp_path / "in"))
    return [str(tmp_path / "in"), str(tmp_path / "out")]


def test_redact_command_writes_redacted_rows(spark, folders):
    main(["redact", *folders])
    assert collect_rows(spark.read.parquet(folders[1]), "text") == [
        ("the [REDACTED] is here",)
    ]


def test_tokens_command_writes_token_files_to_output_dir(spark, folders):
    vocabulary = Vocabulary.named(BYTE_TOKENIZER, end_id=7)
    main(["tokens", *folders, "--tokenizer", vocabulary.path, "--end-id", "7"])
    assert collect_rows(TokenFiles(spark, folders[1]).documents(), "ids") == [
        tuple(encode_texts(vocabulary, [TEXT]))
    ]
