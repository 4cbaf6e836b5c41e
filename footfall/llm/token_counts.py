"""Count byte-level BPE tokens without materializing the token sequence."""

import json
import re
from functools import cache, lru_cache
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from footfall.llm.batches import Batches, split_batches, map_batches, decode_strings
from footfall.llm.frames import private_name, repartition_if_small
from footfall.llm.transducers import (
    CUT_BEFORE_LAST,
    CUT_HERE,
    Char,
    MergeTransducer,
    scan,
    split_step,
)

# Characters scanned per block. For longer texts, both transducer states carry over between blocks.
BLOCK = 1 << 20

# Sentinel for a text boundary or special token. Encodes as 0xFF, which never occurs in valid UTF-8.
_BORDER = "\udcff"


class Vocabulary(NamedTuple):
    """Input for compiling the transducers. ``classes`` maps each code point to a ``Char``."""

    merges: tuple[tuple[bytes, bytes], ...]
    special_tokens: tuple[str, ...]
    classes: bytes


def count_tokens(
    documents: DataFrame,
    tokenizer_path: str,
    text_col: str = "text",
    output_col: str = "n_tokens",
) -> DataFrame:
    """Add a column with each text's token count, matching the ``tokenizers`` library.

    ``tokenizer_path`` points to a byte-level BPE tokenizer in that library's JSON format. No
    special tokens are added, and there is no truncation or padding. A special token that appears
    in the text counts as one token.

    Null or empty texts have 0 tokens, and working memory is bounded regardless of text length.
    All rows, including duplicates, and all columns are preserved, except that an existing
    ``output_col`` is overwritten. Empty input produces empty output.
    """
    vocabulary = documents.sparkSession.sparkContext.broadcast(
        read_vocabulary(tokenizer_path)
    )
    temp_col = private_name("tokens")

    def append_token_counts(batches: Batches) -> Batches:
        counter = _get_token_counter(vocabulary.value)
        for batch in split_batches(batches, text_col, 4 * BLOCK):
            yield batch.append_column(
                temp_col, pa.array(counter.count(decode_strings(batch[text_col])))
            )

    schema = StructType(list(documents.schema)).add(temp_col, "long")
    counted_df = map_batches(
        repartition_if_small(documents), append_token_counts, schema
    )
    return counted_df.withColumn(output_col, F.col(temp_col)).drop(temp_col)


def read_vocabulary(path: str) -> Vocabulary:
    """Load a tokenizer file, rejecting unsupported options that would affect token counts."""
    spec = json.loads(Path(path).read_text(encoding="utf-8"))
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    added_tokens = spec["added_tokens"]
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    if (
        (model["type"], pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or spec["normalizer"]
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(model.get(option) for option in unsupported_options)
        or any(
            token[flag]
            for token in added_tokens
            for flag in ("single_word", "lstrip", "rstrip")
        )
    ):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")

    # The file stores printable bytes as is and maps the rest to code points starting at 256.
    printable = [byte for byte in range(33, 256) if chr(byte).isprintable()]
    byte_decoder = dict(
        enumerate((byte for byte in range(256) if byte not in printable), 256)
    )
    pairs = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    )
    return Vocabulary(
        tuple(
            tuple(part.translate(byte_decoder).encode("latin-1") for part in pair)
            for pair in pairs
        ),
        tuple(
            sorted((token["content"] for token in added_tokens), key=len, reverse=True)
        ),
        _build_character_classes(),
    )


@cache
def _build_character_classes() -> bytes:
    """Classify code points using ``tokenizers``, whose Unicode version may differ from Python's."""
    from tokenizers import Regex, pre_tokenizers

    classes = np.full(0x110000, Char.MARK, np.uint8)
    code_points = np.delete(np.arange(0x110000, dtype="<u4"), slice(0xD800, 0xE000))
    for chunk in np.array_split(code_points, 17):
        characters = chunk.tobytes().decode("utf-32-le")
        for char_class, pattern in (
            (Char.LETTER, r"\p{L}"),
            (Char.DIGIT, r"\p{N}"),
            (Char.BLANK, r"\s"),
        ):
            splitter = pre_tokenizers.Split(
                Regex(pattern + "+"), "removed", invert=True
            )
            for _, (start, end) in splitter.pre_tokenize_str(characters):
                classes[chunk[start:end]] = char_class
    for char_class in (Char.STMD, Char.RV, Char.E, Char.L):
        classes[list(char_class.name.lower().encode())] = char_class
    classes[[ord(" "), ord("'"), ord(_BORDER)]] = (
        Char.SPACE,
        Char.APOSTROPHE,
        Char.BORDER,
    )
    return classes.tobytes()


class TokenCounter:
    """Counts tokens by running a batch of sentinel-delimited texts through both transducers."""

    def __init__(self, vocabulary: Vocabulary):
        self._classes = np.frombuffer(vocabulary.classes, np.uint8)
        self._special = re.compile(
            "|".join(map(re.escape, vocabulary.special_tokens)) or _BORDER
        )
        self._merger = MergeTransducer(vocabulary.merges)

    def count(self, texts: list[str]) -> np.ndarray:
        texts = [self._special.sub(_BORDER, text) for text in texts]
        joined = _BORDER.join(["", *texts, ""])
        boundaries = np.cumsum([0, *(len(text) + 1 for text in texts)])
        boundary_totals = []
        split_state = merge_state = num_emitted = 0
        for start in range(0, len(joined), BLOCK):
            end = start + BLOCK
            block = joined[start:end]
            lookahead = joined[end : end + 1] or _BORDER
            split_mask, split_state = self._cuts(block, lookahead, split_state)
            symbols = np.frombuffer(
                block.encode(errors="surrogateescape"), "u1"
            ).astype(np.int16)
            char_offsets = np.flatnonzero(symbols >> 6 != 0b10)
            symbols[char_offsets[split_mask]] += MergeTransducer.PIECE_START
            states, counts = scan(
                self._merger.step, symbols, self._merger.make_room(merge_state)
            )
            running_totals = num_emitted + np.cumsum(counts)
            block_boundaries = boundaries[
                slice(*np.searchsorted(boundaries, [start, end]))
            ]
            boundary_totals.append(
                running_totals[char_offsets[block_boundaries - start]]
            )
            merge_state = states[-1]
            num_emitted = running_totals[-1]
        # The difference between consecutive boundaries includes one extra token for the sentinel.
        return np.diff(np.concatenate(boundary_totals)) - 1

    def _cuts(self, block: str, lookahead: str, state: int) -> tuple[np.ndarray, int]:
        """Return a mask of the characters that start a pre-token, and the state after the block.

        A split can depend on the next character, so one character of lookahead is required.
        """
        utf32 = (block + lookahead).encode("utf-32-le", "surrogatepass")
        states, flags = scan(
            split_step, self._classes.take(np.frombuffer(utf32, "<u4")), state
        )
        return (flags[:-1] & CUT_HERE | flags[1:] & CUT_BEFORE_LAST) > 0, states[-2]


@lru_cache(maxsize=1)
def _get_token_counter(vocabulary: Vocabulary) -> TokenCounter:
    """Return the worker's cached counter so compiled transitions are reused across tasks."""
    return TokenCounter(vocabulary)
