"""Small synthetic corpora, including edge cases that every operator must handle."""

import random
import re
from collections import Counter
from collections.abc import Hashable, Iterable
from typing import NamedTuple

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsehouse.llm.corpus import DOCUMENTS, WORD_PATTERN

_ASCII_LOWER = {code: code + 32 for code in range(ord("A"), ord("Z") + 1)}

# Names that collide with the operators' internal columns, plus one that needs quoting.
CONFLICTING_COLUMNS = [
    "row",
    "document",
    "line",
    "kept",
    "size",
    "shard",
    "score",
    "group",
    "node",
    "col",
    "position",
    "a.b",
]


class Doc(NamedTuple):
    doc_id: int | None
    text: str | None
    lang: str | None = "en"
    source: str | None = "web"
    n_chars: int | None = None


def make_random_text(
    seed: Hashable, num_words: int, alphabet: str = "etaoinshrdlu"
) -> str:
    """Generate random words, deterministically for a given seed."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(num_words)
    )


def replace_random_words(text: str, seed: Hashable, num_edits: int) -> str:
    """Return `text` with `num_edits` randomly chosen words replaced."""
    rng = random.Random(str(seed))
    words = text.split(" ")
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = make_random_text((seed, i), 1)
    return " ".join(words)


def make_edge_case_docs() -> list[Doc]:
    """Build documents with nulls in every column, empty and long texts, unusual characters, duplicate rows and IDs."""
    duplicate_doc = Doc(9006, make_random_text("repeated", 30))
    return [
        Doc(9000, None),
        Doc(9001, ""),
        Doc(9002, " \t\n\r\x0b\x0c\n"),
        Doc(9003, "1234 ... !!"),
        Doc(9004, make_random_text("long", 60_000)),
        Doc(9005, "x" * 100_000),
        duplicate_doc,
        duplicate_doc,
        Doc(9007, make_random_text("first under one id", 25)),
        Doc(9007, make_random_text("second under one id", 26)),
        Doc(None, make_random_text("no id", 27)),
        Doc(None, None, None, None),
        Doc(9008, make_random_text("no language", 28), None),
        Doc(9009, make_random_text("no source", 29), source=None),
        Doc(9010, "İstanbul ÉTÉ été 😀😀 a\x00b 日本語 ß\r\nΣΑΣ"),
        Doc(-(2**63), "least id"),
        Doc(2**63 - 1, "greatest id"),
    ]


def make_docs_df(
    spark: SparkSession, docs: Iterable[Doc], partitions: int = 3
) -> DataFrame:
    """Create a DataFrame of the documents with `CONFLICTING_COLUMNS` added."""
    types = [pa.int64(), pa.string(), pa.string(), pa.string(), pa.int64()]
    table = pa.Table.from_pylist(
        [doc._asdict() for doc in docs], pa.schema(zip(Doc._fields, types))
    )
    return (
        spark.createDataFrame(table)
        .repartition(partitions)
        .withColumns(dict.fromkeys(CONFLICTING_COLUMNS, F.lit("theirs")))
    )


def load_sample_docs(data_dir: str) -> list[Doc]:
    """Load the documents from a sample data directory."""
    return [
        Doc(**row) for row in pq.read_table(DOCUMENTS.path_in(data_dir)).to_pylist()
    ]


def split_words(text: str | None, pattern: str = WORD_PATTERN) -> list[str]:
    """Tokenize `text` into words, lowercasing ASCII letters only."""
    return re.findall(pattern, (text or "").translate(_ASCII_LOWER))


def to_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect the given columns as a multiset of tuples."""
    return Counter(map(tuple, df.select(*columns).collect()))


def find_connected_components(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> dict[Hashable, frozenset]:
    """Map each node to its connected component, computed by merging sets."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components.update(dict.fromkeys(components[b], components[a]))
    return {node: frozenset(members) for node, members in components.items()}
