"""Small test corpora. All texts and labels are synthetic."""

import random
import re
import struct
from collections import Counter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledewire.llm.jobs import WORD_TOKENIZER
from ledewire.llm.tokenizing import tokenizer_file
from tests.support import make_dataframe

SYLLABLES = "ka re mu to ne sa vo du pe ha zé ñu".split()
# Names that the operators use for their output and internal columns.
CONFLICTING_COLUMN_NAMES = """
    score label shard slot size weight item row key block digest count cell group tokens piece start
    length ids offset sequence_id copies n_words kept example words rows first a.b
""".split()


def generate_text(seed: int, num_words: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(num_words)
    )


def apply_random_edits(text: str, seed: int, num_edits: int) -> str:
    """Randomly replace, delete or insert up to ``num_edits`` words."""
    rng, words = random.Random(seed), text.split()
    for _ in range(num_edits):
        index = rng.randrange(len(words))
        words[index : index + rng.randint(0, 1)] = [
            f"w{rng.randrange(50)}"
        ] * rng.randint(0, 1)
    return " ".join(words)


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\x0b\x0c"),
    (4, "One"),
    (5, "one"),
    (6, "ÉCOLE école İstanbul Σίσυφος 漢字 😀 é ́x no break nul\x00byte \x1c"),
    (7, "it's ^ 'll a^b <|endoftext|>  12,345 #*$%&|<>\n\n  end  "),
    (8, "a b c a b c a b\nline\nline\n \n \nline\r\nline"),
    (9, generate_text(9, 80)),
    (9, generate_text(9, 80)),
    (9, generate_text(10, 60)),
    (None, generate_text(9, 80)),
    (None, None),
    (-(2**62), generate_text(11, 30)),
    (2**62, generate_text(12, 30_000)),
    (12, "x" * 20_000),
]


def make_documents(spark: SparkSession, rows) -> DataFrame:
    """Build a documents DataFrame with extra columns whose names collide with the operators' own."""
    docs = make_dataframe(spark, rows, "doc_id long, text string")
    return docs.withColumns({name: F.lit("own") for name in CONFLICTING_COLUMN_NAMES})


def make_labels(spark: SparkSession, rows) -> DataFrame:
    return make_dataframe(spark, rows, "doc_id long, label int")


def to_multiset(result) -> Counter:
    """Return rows as a multiset."""
    return Counter(
        map(tuple, result.collect() if isinstance(result, DataFrame) else result)
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def split_lowercase_words(text: str | None) -> list[str]:
    return split_words((text or "").encode().lower().decode())


def packed(ids) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def reference_token_ids(
    texts, eos_id: int, tokenizer_name: str = WORD_TOKENIZER
) -> list[list[int]]:
    """Encode each full text directly with the tokenizer and append ``eos_id``."""
    tokenizer = Tokenizer.from_file(tokenizer_file(tokenizer_name))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids + [eos_id]
        for text in texts
    ]
