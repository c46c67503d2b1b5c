"""Tests for counting tokens by scanning flat binary files for the end-of-document (EOS) token."""

import numpy as np
import pytest

from caregap.errors import InputError
from caregap.llm.token_counts import count_tokens

EOS_TOKEN_ID = 0x0101

FILES = {
    "plain.bin": [1, 2, EOS_TOKEN_ID, 3, EOS_TOKEN_ID],
    "empty documents.bin": [EOS_TOKEN_ID, EOS_TOKEN_ID, 5, EOS_TOKEN_ID],
    "long 100%.bin": [*[7] * 50, EOS_TOKEN_ID, *[8] * 23],
    "unterminated.bin": [1, 2, 3],
    "end id across two ids.bin": [0x0100, 0x0001, EOS_TOKEN_ID],
    "nothing.bin": [],
}


def reference_document_spans(file_name: str, token_ids: list[int]):
    start = ordinal = 0
    for stop, token_id in enumerate(token_ids, 1):
        if token_id == EOS_TOKEN_ID or stop == len(token_ids):
            yield file_name, ordinal, start, stop - start, token_id == EOS_TOKEN_ID
            start, ordinal = stop, ordinal + 1


@pytest.mark.parametrize(
    ("id_type", "block_tokens"), [("<u2", 1), ("<u2", 3), (">u4", 1000)]
)
def test_counts_documents_across_block_boundaries(
    spark, tmp_path, id_type, block_tokens
):
    for file_name, token_ids in FILES.items():
        np.array(token_ids, id_type).tofile(tmp_path / file_name)
    rows = count_tokens(
        spark, str(tmp_path), EOS_TOKEN_ID, id_type, block_tokens
    ).collect()
    assert sorted((row.file.rpartition("/")[2], *row[1:]) for row in rows) == sorted(
        span for file in FILES.items() for span in reference_document_spans(*file)
    )


def test_empty_directory_produces_no_documents(spark, tmp_path):
    assert count_tokens(spark, str(tmp_path), EOS_TOKEN_ID).count() == 0


def test_rejects_truncated_file_and_out_of_range_eos_id(spark, tmp_path):
    (tmp_path / "torn.bin").write_bytes(b"abc")
    with pytest.raises(InputError, match="torn.bin"):
        count_tokens(spark, str(tmp_path), EOS_TOKEN_ID)
    with pytest.raises(ValueError, match="end_id"):
        count_tokens(spark, str(tmp_path), 70_000)
