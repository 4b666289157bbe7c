"""Loading of tokenizer files, which are read where the job is submitted and shipped to executors with it."""

from __future__ import annotations

import os
from pathlib import Path

# Public vocabularies are a few MB; a larger file is a mistake and should not be sent to every executor.
MAX_VOCABULARY_BYTES = 64 << 20


def read_vocabulary(file: str | Path) -> bytes:
    """Read ``file`` as bytes. Relative paths are resolved against ``TOKENIZER_DIR``, if set."""
    path = Path(os.environ.get("TOKENIZER_DIR", ""), file)
    if path.stat().st_size > MAX_VOCABULARY_BYTES:
        raise ValueError(f"{path} is too large to be a vocabulary")
    return path.read_bytes()
