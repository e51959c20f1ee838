"""Synthetic test texts, plus reference token IDs from the `tokenizers` library."""

import random
from functools import cache

from tokenizers import Tokenizer

from shardwright.llm.jobs import WORD_TOKENIZER_FILE
from shardwright.llm.tokenizer import get_tokenizer_path

DOCUMENTS_SCHEMA = "doc_id bigint, text string"
# Column names that the operators use internally.
CONFLICTING_COLUMNS = "row_key size block bucket digest root score statistics matches scan key layout kept affected _salt".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n\n",
    "a",
    "It's they'LL we've 'quoted' don't!!! 3.14159, 1e10; x<=y",
    "tabs\tand\r\nbreaks \n \x0b\x0c mixed  \x1c\x1f spaces \x85 next \xa0 wide \u2003\u3000 end ",
    "e\u0301 composed \u0301 lone mark, İstanbul ΟΔΟΣ ǅ ß ﬁ 한글 \u1112\u1161\u11ab",
    "漢字かな交じり文" * 40,
    "😀👍🏽 family 👨\u200d👩\u200d👧 " * 12,
    "before<|endoftext|>after\n\n<|endoftext|>  <|startoftext|> <|ENDOFTEXT|> <|endoftext|",
    "nul\x00 bytes\x00\x00 a\x00 a",
    "x" * 3000,
    " ".join("w" * length for length in range(1, 40)),
]


def generate_prose(
    seed: int, num_words: int, syllables: str = "ka lo mi ren tu sha ve dor in ul"
) -> str:
    rng = random.Random(seed)
    syllable_pool = syllables.split()
    words = (
        "".join(rng.choices(syllable_pool, k=rng.randint(1, 4)))
        for _ in range(num_words)
    )
    return " ".join(
        word + rng.choice(["", "", "", "", "", "", ",", "."]) for word in words
    )


def generate_low_quality_text(seed: int, num_words: int) -> str:
    """Generate low-quality text: all caps, symbol-heavy, menu-like or a single repeated word."""
    words = generate_prose(seed, num_words).split()
    return [
        "!! ".join(words).upper(),
        "$$$ ".join(words),
        " | ".join(words),
        f"{words[0]} " * num_words,
    ][seed % 4]


def generate_fuzz_text(seed: int, length: int) -> str:
    """Generate a random sequence of characters and words that tokenizers treat specially."""
    fragments = [
        *"aAbsté1 \n\t.,!'\"<|ΣİЖ漢😀\xa0\u2003\u0301",
        "  ",
        "'ll",
        "the",
        " the",
        "<|endoftext|>",
    ]
    return "".join(random.Random(seed).choices(fragments, k=length))


def with_conflicting_columns(df):
    return df.selectExpr("*", *[f"'{name}' AS {name}" for name in CONFLICTING_COLUMNS])


@cache
def library(name: str = WORD_TOKENIZER_FILE) -> Tokenizer:
    return Tokenizer.from_file(get_tokenizer_path(name))


def reference_token_ids(text: str | None, name: str = WORD_TOKENIZER_FILE) -> list[int]:
    return library(name).encode(text or "", add_special_tokens=False).ids


def connected_components(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
