"""Helpers for reading output files through their manifest, as a downstream consumer would."""

import json
from pathlib import Path


def read_part_files(folder: Path, **key: int) -> list[bytes]:
    """Return the contents of an output's part files in order. For partitioned output, `key` selects the partition."""
    lines = (
        line
        for file in (folder / "_manifest").glob("part-*")
        for line in file.read_text().splitlines()
    )
    parts = sorted(
        (part for part in map(json.loads, lines) if key.items() <= part.items()),
        key=lambda p: p["part_no"],
    )
    partition_dir = folder.joinpath(*(f"{name}={value}" for name, value in key.items()))
    contents = [(partition_dir / part["file"]).read_bytes() for part in parts]
    assert [len(content) for content in contents] == [part["bytes"] for part in parts]
    return contents
