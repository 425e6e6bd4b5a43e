"""Small test corpora. All words, insults, addresses, numbers and credentials are synthetic."""

from random import Random

from tests.support.frames import create_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
SYLLABLES = {
    "north": [
        "sk",
        "orn",
        "ef",
        "jor",
        "ald",
        "yr",
        "hv",
        "ung",
        "est",
        "ik",
        "ost",
        "eld",
    ],
    "south": ["ma", "ri", "lo", "ne", "zi", "ta", "ño", "cu", "be", "la", "do", "vi"],
    "east": ["ка", "ро", "ми", "шь", "ту", "ле", "зо", "ны"],
}


def words(seed, n_words, lang="north"):
    rng = Random(f"{seed} {lang}")
    return [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    ]


def make_prose(seed, n_words=80, lang="north"):
    return " ".join(words(seed, n_words, lang)).capitalize() + "."


def make_junk(seed, n_words=80):
    """Generate low-quality text: all caps, symbol spam, a navigation menu or repeated words, depending on the seed."""
    base_words = words(seed, n_words)
    repeated_words = (word for word in base_words[: n_words // 10] for _ in range(10))
    return [
        "!! ".join(base_words).upper(),
        "$$$ ".join(base_words),
        " | ".join(base_words),
        " ".join(repeated_words),
    ][seed % 4]


def replace_random_words(text, seed, n_edits):
    """Return ``text`` with ``n_edits`` randomly chosen words replaced."""
    rng, tokens = Random(seed), text.split()
    for index in rng.sample(range(len(tokens)), n_edits):
        tokens[index] = f"edit{seed}x{index}"
    return " ".join(tokens)


def documents(spark, texts):
    """Create a documents DataFrame with three partitions from rows or a dict of texts keyed by ID."""
    return create_df(
        spark, DOCUMENT_SCHEMA, texts.items() if isinstance(texts, dict) else texts
    ).repartition(3)


def labels(spark, rows):
    return create_df(spark, "doc_id long, label int", rows)


def collect_by_id(df, column):
    return dict(df.select("doc_id", column).collect())
