"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
import re

from tests.support import make_df

# Column names that the operators use internally, plus some that require quoting.
CONFLICTING_COLUMN_NAMES = [
    *(
        "id",
        "row_id",
        "size",
        "draw",
        "last",
        "copy",
        "sender",
        "part",
        "label",
        "head",
        "length",
    ),
    *("range", "found", "digest", "piece", "toxic", "weight", "a.b", "odd `name`"),
]


def generate_text(seed: int, num_words: int, vocabulary: int = 3000) -> str:
    rng = random.Random(seed)
    return " ".join(f"wörd{rng.randrange(vocabulary)}" for _ in range(num_words))


def mutate_text(text: str, seed: int, num_edits: int) -> str:
    """Return the text with random words replaced, deleted or duplicated."""
    rng, words = random.Random(seed), text.split()
    for _ in range(num_edits):
        i = rng.randrange(len(words))
        words[i : i + 1] = rng.choice([[], [words[i]] * 2, [f"new{rng.randrange(50)}"]])
    return " ".join(words)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "x",
    "Two Words",
    "two  words\n",
    "no break space   　x \x1c\x00 zero",
    "漢字だけの文章" * 30,
    "🙂 emoji \U0010ffff\U0010fffe İß it's  <|endoftext|> ''s 12 34   ",
    "a" * 700,
    "same line\nsame line\n\n \n \nsame line\r\n",
]


def documents(spark, texts, doc_ids=None, clashing=False):
    """Create a DataFrame with one document per text, coalesced to three partitions."""
    doc_ids = range(len(texts)) if doc_ids is None else doc_ids
    rows = [
        (n, text, None if n is None else f"s{n % 3}") for n, text in zip(doc_ids, texts)
    ]
    docs = make_df(spark, "doc_id bigint, text string, source string", *rows).coalesce(
        3
    )
    if not clashing:
        return docs
    return docs.selectExpr("*", *["'extra'"] * len(CONFLICTING_COLUMN_NAMES)).toDF(
        *docs.columns, *CONFLICTING_COLUMN_NAMES
    )


def read_document_texts(tables) -> dict[int, str]:
    return dict(tables.query("SELECT doc_id, text FROM documents ORDER BY doc_id"))
