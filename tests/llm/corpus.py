"""Small test corpora and pure Python reference implementations of the metrics. All texts are synthetic."""

import random
import re
from collections.abc import Callable, Iterable, Sequence
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import make_df

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

# Column names that the operators use internally, plus one that requires quoting.
CONFLICTING_COLUMNS = (
    "block bucket class_id copies count draw group is_duplicate key label name place priority range rank row score "
    "shard size slot start task text_key training word with.dot"
).split()


def generate_words(seed: int, length: int, vocab_size: int = 5000) -> list[str]:
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocab_size)}" for _ in range(length)]


def apply_random_edits(words: Sequence[str], seed: int, num_edits: int) -> list[str]:
    """Return a copy of the words with random substitutions, deletions and insertions."""
    rng, words = random.Random(seed), list(words)
    for edit in range(num_edits):
        i = rng.randrange(len(words))
        new_word = f"new{seed}x{edit}"
        words[i : i + 1] = rng.choice([[new_word], [], [new_word, words[i]]])
    return words


LONG_TEXT = " ".join(generate_words(-1, 120_000))
EDGE_CASE_ROWS = [
    (1, None, None, None, None),
    (2, "", "en", "a", 0),
    (3, " \t\n\v\f\r ", "en", "a", 7),
    (4, "?! 12 ...", "de", None, 9),
    (5, "One", None, "b", 3),
    (6, "ÉTÉ Été été İ ß ΣΑΣ é ́ 中文 字 😀 \0 <|endoftext|>x it's", "fr", "é", 1),
    (7, LONG_TEXT, "en", "b", len(LONG_TEXT)),
    (8, "x" * 70_000, "en", "b", 70_000),
    (9, "the same row comes three times over", "en", "a", 35),
    (9, "the same row comes three times over", "en", "a", 35),
    (9, "the same row comes three times over", "en", "a", 35),
    (10, "one id has two texts", "en", "a", 20),
    (10, "and this is the other of them", "de", "b", 29),
    (None, "a text whose row lacks an id", "en", "a", 28),
    (None, None, None, None, None),
    (-(2**63), "the smallest id", "en", "a", 15),
]


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a documents DataFrame with three partitions. Omitted columns are null."""
    return make_df(spark, rows, DOCUMENT_SCHEMA).repartition(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit("theirs").alias(name) for name in CONFLICTING_COLUMNS))


def plain_words(text: str | None) -> list[str]:
    return re.findall(r"[^\W_]+", (text or "").lower())


def plain_shingles(text: str | None) -> list[tuple]:
    words = plain_words(text)
    return [tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))]


def edit_distance(left: Sequence, right: Sequence) -> int:
    prev_row = list(range(len(right) + 1))
    for i, left_item in enumerate(left, 1):
        curr_row = [i]
        for j, right_item in enumerate(right):
            curr_row.append(
                min(
                    prev_row[j] + (left_item != right_item),
                    prev_row[j + 1] + 1,
                    curr_row[-1] + 1,
                )
            )
        prev_row = curr_row
    return prev_row[-1]


def local_alignment_score(query: Sequence, passage: Sequence) -> int:
    prev_row, best_score = [0] * (len(passage) + 1), 0
    for word in query:
        curr_row = [0]
        for j, other in enumerate(passage):
            curr_row.append(
                max(
                    0,
                    prev_row[j] + (2 if word == other else -1),
                    prev_row[j + 1] - 1,
                    curr_row[-1] - 1,
                )
            )
        prev_row = curr_row
        best_score = max(best_score, *curr_row)
    return best_score


def reference_connected_components(
    items: dict[int, object], has_edge: Callable[[object, object], bool]
) -> dict[int, int]:
    """Map each ID to the smallest ID in its connected component."""
    components = {item_id: item_id for item_id in items}
    for left_id, right_id in combinations(items, 2):
        low, high = sorted([components[left_id], components[right_id]])
        if low != high and has_edge(items[left_id], items[right_id]):
            components = {
                item_id: low if label == high else label
                for item_id, label in components.items()
            }
    return components
