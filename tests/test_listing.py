"""Test file listing across many small folders."""

from __future__ import annotations

import pyarrow as pa

from tillhouse.sources.file_tasks import list_folders


def test_many_folders_are_listed_in_one_batch(tmp_path):
    for number in range(50):
        (tmp_path / str(number)).mkdir()
        (tmp_path / str(number) / "a.txt").write_bytes(b"x" * number)
    paths = pa.record_batch(
        {"origin": list(range(51)), "path": [str(number) for number in range(51)]}
    )
    (batch,) = list_folders(iter([paths]), f"file:{tmp_path}", recursive=True)
    actual = [
        (file["origin"], file["path"], file["size_bytes"]) for file in batch.to_pylist()
    ]
    assert actual == [(number, f"{number}/a.txt", number) for number in range(50)]
