"""Driver-side file helpers: files are written once and never replaced."""

import pytest

from dendrite.session import (checkpoint_root, fresh_path, list_names, path_exists, read_bytes,
                              require_absent, write_bytes)


def test_files_are_written_once(spark, scratch):
    path = f"{scratch}/state/a.bin"
    assert write_bytes(spark, path, b"first")
    assert not write_bytes(spark, path, b"second")
    assert read_bytes(spark, path) == b"first"
    assert list_names(spark, f"{scratch}/state") == ["a.bin"]
    assert read_bytes(spark, f"{scratch}/state/missing") is None


def test_fresh_paths_are_new_and_under_the_checkpoint_root(spark):
    root = checkpoint_root(spark)
    a, b = fresh_path(spark, "x"), fresh_path(spark, "x")
    assert a != b and a.startswith(root) and not path_exists(spark, a)


def test_existing_output_is_refused(spark, scratch):
    write_bytes(spark, f"{scratch}/out/marker", b"1")
    with pytest.raises(FileExistsError):
        require_absent(spark, f"{scratch}/out")
    require_absent(spark, f"{scratch}/elsewhere")
