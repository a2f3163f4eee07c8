"""Helpers for public tokenizer files, which are read on the driver and shipped to the executors with the job."""

import base64
import os
from pathlib import Path

# Printable Latin-1 bytes map to themselves. The rest map to consecutive code points starting at 256.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_NON_PRINTABLE_BYTES = [byte for byte in range(256) if byte not in _PRINTABLE_BYTES]
_BYTE_TO_CHAR = {byte: chr(byte) for byte in _PRINTABLE_BYTES} | {
    byte: chr(256 + i) for i, byte in enumerate(_NON_PRINTABLE_BYTES)
}
_CHAR_TO_BYTE = {character: byte for byte, character in _BYTE_TO_CHAR.items()}


def tokenizer_file(name: str, directory: str | None = None) -> str:
    """Return the path to a file in `directory`, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a `.tiktoken` file into a mapping from token to rank. The rank is also the token id."""
    lines = (
        line.split() for line in Path(path).read_bytes().splitlines() if line.strip()
    )
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def token_bytes_to_string(token: bytes) -> str:
    """Convert token bytes to the tokenizers library's format, with one printable character per byte."""
    return token.decode("latin-1").translate(_BYTE_TO_CHAR)


def unspell(token: str) -> bytes:
    """Convert the output of `token_bytes_to_string` back to bytes, skipping unmapped characters."""
    return bytes(
        _CHAR_TO_BYTE[character] for character in token if character in _CHAR_TO_BYTE
    )
