"""Small synthetic corpora and pure-Python reference implementations of the operators."""

import random
import re
from collections import Counter
from collections.abc import Callable, Hashable, Iterable, Sequence
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = (
    "node check first row rows document lines kept blanks pos col hub bucket label draw found host template "
    "shard length piece start others a.b"
).split()

_SYLLABLES = "ba de fi go ku la me ni po ru sa te vi wo zu".split()


def generate_text(
    seed: Hashable, n_words: int, syllables: Sequence[str] = _SYLLABLES
) -> str:
    """Generate a text of `n_words` synthetic words."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def replace_random_words(text: str, seed: Hashable, n_edits: int) -> str:
    """Return `text` with `n_edits` randomly chosen words replaced."""
    rng = random.Random(str(seed))
    tokens = text.split(" ")
    for i in rng.sample(range(len(tokens)), n_edits):
        tokens[i] = f"x{rng.randrange(10**4)}"
    return " ".join(tokens)


LONG_TEXT = "\n".join(generate_text(("long", line), 300) for line in range(200))

EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \n\t\n"),
    (4, "?! ... --"),
    (5, "One"),
    (6, "Ünïcode ΣΊΣΥΦΟΣ 汉字 😀 é ́ İ no break\x00nul \x1f it's 2024, <|endoftext|>!"),
    (7, generate_text("twice", 30)),
    (7, generate_text("twice", 30)),
    (8, generate_text("one id", 30)),
    (8, generate_text("two texts", 30)),
    (None, generate_text("no id", 30)),
    (9, LONG_TEXT),
    (10, "z" * 20_000),
    (-(2**62), generate_text("far", 12)),
]


def documents(
    spark: SparkSession, rows: Iterable[tuple], clashing: bool = False
) -> DataFrame:
    """Build a (doc_id, text) DataFrame. If `clashing`, add a column for each of `CONFLICTING_COLUMN_NAMES`."""
    docs = spark.createDataFrame(list(rows), "doc_id long, text string")
    return with_conflicting_columns(docs) if clashing else docs


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *[lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES]
    )


def to_row_counter(df: DataFrame, *columns: str) -> Counter:
    """Collect the given columns (all by default) as a multiset of tuples."""
    return Counter(map(tuple, (df.select(*columns) if columns else df).collect()))


def nulls_first(value: object) -> tuple:
    return value is not None, value


def words(text: str | None) -> list[str]:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased)


def shingles(tokens: Sequence, width: int) -> list[tuple]:
    return (
        [
            tuple(tokens[start : start + width])
            for start in range(max(1, len(tokens) - width + 1))
        ]
        if tokens
        else []
    )


def reference_components(
    nodes: Iterable[Hashable], has_edge: Callable[[Hashable, Hashable], bool]
) -> dict:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for left, right in combinations(components, 2):
        if components[left] is not components[right] and has_edge(left, right):
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(members) for node, members in components.items()}
