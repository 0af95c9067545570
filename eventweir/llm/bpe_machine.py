"""A byte-level BPE tokenizer, implemented as a cascade of three deterministic transducers.

The *reader* turns bytes into characters and special tokens, the *splitter* marks word boundaries,
and the *merger* turns the bytes of a word into tokens. Each buffers only what later input can
still change, so the cascade has finitely many states. :mod:`eventweir.llm.transducer` compiles its
transitions into a table; the code here runs once per transition, never per byte of text.
"""

from __future__ import annotations

import json
from enum import IntEnum
from functools import lru_cache
from os.path import commonprefix

from tokenizers import Tokenizer

# End-of-text sentinel. This byte never occurs in valid UTF-8.
END_OF_TEXT_BYTE = 0xFF

# Suffixes that the byte-level pre-tokenizer splits into separate words.
CONTRACTIONS = (b"'s", b"'t", b"'re", b"'ve", b"'m", b"'ll", b"'d")

_WORD_END = b""


class CharClass(IntEnum):
    """Character classes. A word is a run of one class, with an optional leading space."""

    NONE = 0
    LETTER = 1
    NUMBER = 2
    SYMBOL = 3
    SPACE = 4


# (reader buffer, current run's class, splitter buffer). ``State`` adds the merger's pending bytes.
PretokenizerState = tuple[bytes, CharClass, bytes]
State = tuple[PretokenizerState, bytes]
START_STATE: State = ((b"", CharClass.NONE, b""), b"")


def validate_tokenizer(tokenizer_json: str) -> None:
    """Raise ``ValueError`` if the tokenizer uses a feature that the transducers do not support."""
    config = json.loads(tokenizer_json)
    model = config["model"]
    pretokenizer = config.get("pre_tokenizer") or {}
    added_tokens = config.get("added_tokens") or []
    special_tokens = sorted(token["content"] for token in added_tokens)
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    if (
        model.get("type") != "BPE"
        or any(model.get(option) for option in unsupported_options)
        or config.get("normalizer")
        or pretokenizer.get("type") != "ByteLevel"
        or pretokenizer.get("add_prefix_space")
        or not pretokenizer.get("use_regex", True)
        or any(
            token.get(flag)
            for token in added_tokens
            for flag in ("single_word", "lstrip", "rstrip")
        )
        or any(
            token in other
            for token in special_tokens
            for other in special_tokens
            if token != other
        )
    ):
        raise ValueError("only plain byte-level BPE tokenizers can be compiled")


class BpeMachine:
    """The state transition function for the tokenizer defined by ``tokenizer_json``."""

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        added_tokens = self._tokenizer.get_added_tokens_decoder()
        self._specials = {
            token.content.encode(): token_id for token_id, token in added_tokens.items()
        }
        self._special_starts = _proper_prefixes(self._specials)
        self._alphabet = _byte_alphabet()
        char_to_byte = {char: byte for byte, char in enumerate(self._alphabet)}
        tokens = {
            token_id: bytes(map(char_to_byte.get, token))
            for token, token_id in self._tokenizer.get_vocab().items()
            if token_id not in added_tokens
        }
        self._lengths = {token_id: len(token) for token_id, token in tokens.items()}
        self._token_starts = _proper_prefixes(tokens.values())
        self._contraction_starts = _proper_prefixes(CONTRACTIONS)
        self._advance = lru_cache(1 << 15)(self._advance)
        self._merged = lru_cache(1 << 15)(self._merged)

    def step(self, state: State, byte: int) -> tuple[State, list[int]]:
        """Consume ``byte`` and return the next state and any finalized token IDs."""
        pretokenizer_state, word = state
        pretokenizer_state, parts = self._advance(pretokenizer_state, byte)
        emitted: list[int] = []
        for part in parts:
            word, tokens = (
                (word, [part]) if isinstance(part, int) else self._merge(word, part)
            )
            emitted += tokens
        return (pretokenizer_state, word), emitted

    def _advance(
        self, state: PretokenizerState, byte: int
    ) -> tuple[PretokenizerState, list[bytes | int]]:
        """Run the reader and splitter, emitting word parts, boundaries and special token IDs."""
        read_buffer, run_class, buffer = state
        read_buffer, symbols = self._read(read_buffer, byte)
        emitted: list[bytes | int] = []
        for symbol in symbols:
            if isinstance(symbol, bytes):
                run_class, buffer, parts = self._split(run_class, buffer, symbol)
            else:
                run_class, buffer, parts = CharClass.NONE, b"", _split_at_end(buffer)
            emitted += [*parts, symbol] if isinstance(symbol, int) else parts
        return (read_buffer, run_class, buffer), emitted

    def _read(self, buffer: bytes, byte: int) -> tuple[bytes, list[bytes | int | None]]:
        """Emit complete characters, special token IDs, and ``None`` at the end of the text."""
        at_end = byte == END_OF_TEXT_BYTE
        buffer += b"" if at_end else bytes([byte])
        symbols: list[bytes | int | None] = []
        while buffer and (at_end or buffer not in self._special_starts):
            if buffer in self._specials:
                return b"", [*symbols, self._specials[buffer]]
            char_size = (
                1 + (buffer[0] >= 0xC0) + (buffer[0] >= 0xE0) + (buffer[0] >= 0xF0)
            )
            if char_size > len(buffer) and not at_end:
                break
            symbols.append(buffer[:char_size])
            buffer = buffer[char_size:]
        return buffer, [*symbols, None] if at_end else symbols

    def _split(
        self, run_class: CharClass, buffer: bytes, char: bytes
    ) -> tuple[CharClass, bytes, list[bytes]]:
        """Emit characters and word boundaries, buffering spaces and apostrophes for lookahead."""
        char_class = self._kind(char)
        if buffer.startswith(b"'"):
            if buffer + char in CONTRACTIONS:
                return CharClass.NONE, b"", [buffer + char, _WORD_END]
            if buffer + char in self._contraction_starts:
                return run_class, buffer + char, []
            flushed = [b"'", _WORD_END, buffer[1:]] if buffer[1:] else [b"'"]
            run_class, buffer, parts = self._split(
                CharClass.LETTER if buffer[1:] else CharClass.SYMBOL, b"", char
            )
            return run_class, buffer, flushed + parts
        if buffer:
            if char_class is CharClass.SPACE:
                return char_class, char, [buffer]
            if buffer == b" ":
                return char_class, b"", [_WORD_END, buffer + char]
            run_class, next_buffer, parts = self._split(CharClass.NONE, b"", char)
            return run_class, next_buffer, [_WORD_END, buffer, *parts]
        if char_class is run_class:
            return run_class, b"", [char]
        if char_class is CharClass.SPACE or char == b"'":
            return char_class, char, [_WORD_END]
        return char_class, b"", [_WORD_END, char]

    def _merge(self, word: bytes, part: bytes) -> tuple[bytes, tuple[int, ...]]:
        """Emit the tokens that no continuation of the word can change.

        For any continuation, a token boundary falls either at the end of the buffered bytes or at
        the start of a suffix that is a proper prefix of a token. Merges never cross a boundary, so
        the tokens before it depend only on the preceding bytes. The common prefix of the
        tokenizations at all candidate boundaries is therefore final.
        """
        if part == _WORD_END:
            return b"", self._merged(word)
        word += part
        if word in self._token_starts:
            return word, ()
        boundaries = [
            pos for pos in range(1, len(word)) if word[pos:] in self._token_starts
        ]
        finalized = commonprefix(
            [self._merged(word[:pos]) for pos in (*boundaries, len(word))]
        )
        return word[sum(map(self._lengths.get, finalized)) :], finalized

    def _merged(self, word: bytes) -> tuple[int, ...]:
        encoded_word = word.decode("latin-1").translate(self._alphabet)
        return tuple(token.id for token in self._tokenizer.model.tokenize(encoded_word))

    def _kind(self, char: bytes) -> CharClass:
        """Classify a character by probing the pre-tokenizer, to match its Unicode version."""
        text = char.decode(errors="replace")
        for sample, char_class in (
            ("a", CharClass.LETTER),
            ("1", CharClass.NUMBER),
            ("!", CharClass.SYMBOL),
        ):
            if len(self._tokenizer.pre_tokenizer.pre_tokenize_str(sample + text)) == 1:
                return char_class
        return CharClass.SPACE


def _split_at_end(buffer: bytes) -> list[bytes]:
    if buffer.startswith(b"'"):
        return [b"'", _WORD_END, buffer[1:], _WORD_END]
    return [buffer, _WORD_END]


def _proper_prefixes(strings) -> set[bytes]:
    return {string[:size] for string in strings for size in range(1, len(string))}


def _byte_alphabet() -> str:
    """Return the byte-to-Unicode table: visible Latin-1 unchanged, the rest from U+0100 upward."""
    substitutes = map(chr, range(256, 512))
    latin1_chars = map(chr, range(256))
    return "".join(
        c if c.isprintable() and c != " " else next(substitutes) for c in latin1_chars
    )
