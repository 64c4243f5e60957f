"""Path resolution for vocabulary files. Only the driver reads the files; executors receive the loaded contents."""

from __future__ import annotations

import os
from pathlib import Path

from visitodds.errors import MissingModelError

BYTE_BPE_FILE = "byte_bpe_50k.json"
SENTENCEPIECE_FILE = "piece_bpe_32k.model"


def vocabulary_path(name: str, tokenizer_dir: str | None = None) -> Path:
    """Return a vocabulary file's path. ``tokenizer_dir`` defaults to the ``TOKENIZER_DIR`` environment variable."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise MissingModelError(f"Set TOKENIZER_DIR to the folder that holds {name}.")
    return Path(tokenizer_dir) / name
