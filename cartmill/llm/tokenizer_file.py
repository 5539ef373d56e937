"""A tokenizer file that is read once on the driver and sent to the executors."""

from __future__ import annotations

import hashlib
import json
import os
from dataclasses import dataclass
from importlib.metadata import version
from pathlib import Path

# Split pattern for word-level vocabularies: matches contractions, letters, single digits and symbols, not whitespace.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": WORD_PATTERN},
    "behavior": "Removed",
    "invert": True,
}
# Normalisers whose output for a word does not depend on its position or context.
_WORDWISE_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)


@dataclass(frozen=True)
class TokenizerFile:
    """The contents of a tokenizers ``.json`` file or a sentencepiece ``.model`` file."""

    library: str
    content: bytes

    @classmethod
    def read(cls, name: str, base_dir: str | None = None) -> TokenizerFile:
        """Read a tokenizer file, resolving a relative ``name`` against ``base_dir`` (default: ``$TOKENIZER_DIR``)."""
        path = Path(base_dir or os.environ.get("TOKENIZER_DIR", ""), name)
        library_by_suffix = {".json": "tokenizers", ".model": "sentencepiece"}
        if path.suffix not in library_by_suffix:
            raise ValueError(f"{name} is neither a .json nor a .model tokenizer.")
        return cls(library_by_suffix[path.suffix], path.read_bytes())

    def version_digest(self) -> str:
        """Return a SHA-256 digest of the library name, its installed version and the file contents."""
        return hashlib.sha256(
            f"{self.library} {version(self.library)}\n".encode() + self.content
        ).hexdigest()

    def works_word_by_word(self) -> bool:
        """Return whether words are known to be tokenized independently, ignoring ASCII whitespace between them."""
        if self.library != "tokenizers":
            return False
        spec = json.loads(self.content)
        normalizer = spec["normalizer"] or {"normalizers": []}
        pre_tokenizer = spec["pre_tokenizer"] or {}
        first_step, *remaining_steps = pre_tokenizer.get("pretokenizers") or [
            pre_tokenizer
        ]
        return (
            all(
                step in _WORDWISE_NORMALIZERS
                for step in normalizer.get("normalizers", [normalizer])
            )
            and first_step == _WORD_SPLIT
            and all(step["type"] == "ByteLevel" for step in remaining_steps)
            and all(
                token["content"].split() == [token["content"]]
                for token in spec["added_tokens"]
            )
        )
