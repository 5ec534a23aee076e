"""Small test corpora. All text is synthetic."""

import random

from panelflow.sources.tables import create_literal_df

SYLLABLES = "ka lo mi nu re sa ti vo zu be da fe é ñu".split()

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMNS = (
    "count key start size first node words ids hits kept spans passages n_words n_removed n_bytes "
    "text_hash hit_words item_ids contaminated language margin fingerprint toxicity_score "
    "quality_score decoded"
).split()


def words(seed, num_words):
    """Generate synthetic words. Different seeds produce no shared word sequences."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices(SYLLABLES, k=rng.randint(2, 4))) for _ in range(num_words)
    ]


def make_text(seed, num_words):
    return " ".join(words(seed, num_words))


def replace_every_nth_word(text, every):
    """Replace every n-th word with a placeholder based on its position."""
    return " ".join(
        f"x{n}" if n % every == 0 else w for n, w in enumerate(text.split(), 1)
    )


SHARED_TEXT = make_text("shared", 70)

# Nulls, empty and very long texts, duplicate ids and rows, extreme ids and unusual characters.
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \n\t "),
    (4, "?!"),
    (5, "a"),
    (None, None),
    (None, SHARED_TEXT),
    (6, SHARED_TEXT),
    (6, SHARED_TEXT),
    (6, f"{make_text(1, 30)}. {SHARED_TEXT}"),
    (7, SHARED_TEXT),
    (8, f"{make_text(2, 40_000)}\n{SHARED_TEXT}"),
    (9, "z" * 30_000),
    (10, "la " * 4000),
    (11, "la " * 300),
    (-(2**63), "\x00 Ünï cödé 漢字 🙂 it's  \n\n x\x1c y\r\n"),
    (2**63 - 1, f"{SHARED_TEXT} 12345"),
]


def make_docs(spark, rows, extra_cols=()):
    """Create a (doc_id, text) DataFrame, with each column in `extra_cols` set to "own"."""
    schema = ", ".join(
        ["doc_id bigint, text string", *(f"`{name}` string" for name in extra_cols)]
    )
    return create_literal_df(
        spark, [(*row, *["own"] * len(extra_cols)) for row in rows], schema
    )


def make_numbered_docs(spark, texts):
    return make_docs(spark, list(enumerate(texts)))


def make_labels(spark, label_col, rows):
    return create_literal_df(spark, list(rows), f"doc_id bigint, {label_col} int")
