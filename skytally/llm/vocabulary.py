"""Load byte-level BPE vocabularies from rank files with one base64 token and its rank per line."""

import base64
import os
from pathlib import Path

import tiktoken

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

# Pre-tokenization regex. BPE merges never cross pre-token boundaries.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

Ranks = dict[bytes, int]


def get_tokenizer_path(filename: str, directory: str | None = None) -> Path:
    """Return the path of a vocabulary file in ``directory`` (default: ``$TOKENIZER_DIR``)."""
    return Path(directory or os.environ[TOKENIZER_DIR_ENV_VAR]) / filename


def read_ranks(path: str | Path) -> Ranks:
    """Read a rank file into a mapping from token bytes to token ID, which is also the merge rank."""
    lines = map(bytes.split, Path(path).read_bytes().splitlines())
    return {base64.b64decode(token): int(rank) for token, rank in filter(None, lines)}


def build_encoder(
    ranks: Ranks,
    pattern: str = SPLIT_PATTERN,
    special_tokens: dict[str, int] | None = None,
) -> tiktoken.Encoding:
    """Build a BPE encoder that pre-tokenizes text with ``pattern``."""
    return tiktoken.Encoding(
        "ranks",
        pat_str=pattern,
        mergeable_ranks=ranks,
        special_tokens=special_tokens or {},
    )
