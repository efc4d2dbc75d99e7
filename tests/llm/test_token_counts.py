import numpy as np
import pytest

from spendloom.llm.token_counts import count_tokens

SEPARATOR_TOKEN_ID = 7


def write_token_files(directory, files, dtype="<u2"):
    directory.mkdir(exist_ok=True)
    for file_idx, tokens in enumerate(files):
        np.array(tokens, dtype).tofile(directory / f"{file_idx:03}.bin")
    return str(directory)


def reference_token_counts(files):
    rows, start, position = [], 0, 0
    for file_idx, tokens in enumerate(files):
        ordinal_in_file = 0
        for token in tokens:
            position += 1
            last_location = (f"{file_idx:03}.bin", ordinal_in_file)
            if token == SEPARATOR_TOKEN_ID:
                rows.append((len(rows), start, position - start, *last_location, True))
                start = position
                ordinal_in_file = ordinal_in_file + 1
    return rows + (
        [(len(rows), start, position - start, *last_location, False)]
        if start < position
        else []
    )


@pytest.mark.parametrize(
    "dtype, block_tokens, ending",
    [("<u2", 1, []), ("<u4", 16, [3] * 40), ("<u2", 10**6, [3])],
)
def test_counts_documents_spanning_blocks_and_files(
    spark, tmp_path, dtype, block_tokens, ending
):
    rng = np.random.default_rng(0)
    # 7 << 8 contains the separator byte at an offset that is not aligned to a token boundary.
    files = [
        [7, 7, 7 << 8, 0],
        [],
        [1] * 90,
        rng.integers(12, size=160).tolist(),
        [7, *ending],
        [],
    ]
    input_dir = write_token_files(tmp_path / "with space", files, dtype)
    actual = (
        count_tokens(spark, input_dir, SEPARATOR_TOKEN_ID, dtype, block_tokens)
        .orderBy("ordinal")
        .collect()
    )
    assert [
        (*row[:3], row.file[-7:], *row[4:]) for row in actual
    ] == reference_token_counts(files)


def test_handles_files_without_tokens_or_separators(spark, tmp_path):
    assert (
        count_tokens(
            spark, write_token_files(tmp_path / "none", []), SEPARATOR_TOKEN_ID
        ).count()
        == 0
    )
    assert (
        count_tokens(
            spark, write_token_files(tmp_path / "empty", [[]]), SEPARATOR_TOKEN_ID
        ).count()
        == 0
    )
    [row] = count_tokens(
        spark, write_token_files(tmp_path / "open", [[1, 2], [3]]), SEPARATOR_TOKEN_ID
    ).collect()
    assert (row.start, row.n_tokens, row.terminated) == (0, 3, False)


def test_raises_on_truncated_file(spark, tmp_path):
    with pytest.raises(ValueError, match="whole number"):
        count_tokens(
            spark, write_token_files(tmp_path, [[1, 2, 3]], "u1"), SEPARATOR_TOKEN_ID
        )


def test_counts_files_in_subdirectories(spark, tmp_path):
    write_token_files(tmp_path, [[1, 7, 7]])
    write_token_files(tmp_path / "nested", [[1, 2, 7, 7, 1, 2, 3, 7]])
    actual = (
        count_tokens(spark, str(tmp_path), SEPARATOR_TOKEN_ID)
        .orderBy("ordinal")
        .collect()
    )
    assert [row.n_tokens for row in actual] == [2, 1, 3, 1, 4]
