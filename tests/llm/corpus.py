"""Helpers for building small synthetic test corpora."""

import random
import re

from tests.support.frames import df_from_tuples

DOCUMENT_SCHEMA = "doc_id bigint, text string"

# Names that collide with the operators' internal columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "block",
    "digest",
    "row",
    "score",
    "label",
    "part",
    "queue",
    "_slice",
    "extra_3",
    "a.b",
)


def generate_text(seed, num_words, vocabulary=50_000):
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary):x}" for _ in range(num_words))


def mutate_text(text, seed, num_edits):
    rng, words = random.Random(seed), text.split()
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"edit{seed}x{position}"
    return " ".join(words)


def split_words(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased)


def make_edge_case_rows(first_id):
    """Return rows with null, empty, wordless, non-ASCII and very long texts, a duplicate row and a null ID."""
    texts = [
        None,
        "",
        " \n\t",
        "?!",
        "Ünï ΣΑΣ 漢字かな 🙂 a\x00b",
        "x" * 20_000,
        generate_text("long", 30_000),
    ]
    rows = list(enumerate(texts, first_id))
    return [
        *rows,
        (first_id + 50, "said twice over"),
        (first_id + 50, "said twice over"),
        (None, "nobody's text"),
    ]


def documents(spark, rows, schema=DOCUMENT_SCHEMA):
    return df_from_tuples(spark, schema, rows)


def with_conflicting_columns(df):
    return df.selectExpr("*", *(f"'kept' AS `{name}`" for name in CONFLICTING_COLUMNS))
