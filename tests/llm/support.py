"""Test corpus builders and reference implementations of the operators. All texts are synthetic."""

import random
import re
import string
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from shelflift.session import create_literal_df

COLUMNS = {
    "documents": {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    },
    "labels": {"doc_id": pa.int64(), "quality": pa.int32()},
    "embeddings": {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())},
    "pages": {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()},
}

# Names that collide with the operators' output and intermediate columns.
CONFLICTING_COLUMNS = """
    Score predicted held_out lang_pred secrets token_ids decoded n_words kept piece pieces length
    offset rank row node root digest key keys identity document masked payload size lines a.b
""".split()


def generate_text(
    seed: int, num_words: int, syllables: str = "th an er on re ing ed st"
) -> str:
    """Generate sentences of synthetic words built from random syllables."""
    rng = random.Random(seed)
    syllable_pool = syllables.split()
    words = [
        "".join(rng.choices(syllable_pool, k=rng.randint(1, 4)))
        for _ in range(num_words)
    ]
    return " ".join(
        " ".join(words[i : i + 9]).capitalize() + "." for i in range(0, num_words, 9)
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "x",
    "12 34 !? \x00\x1c",
    "İstanbul ΟΔΟΣ ǅ ß J̌ é ́ Ⅻ ½ 🧺🧺 日本語の文。 한국어",
    "a  b \n 　c\u0085 d  e \n\n f\r\n",
    "it's I'LL 'tis a'd,'re <|endoftext|> a<|startoftext|>b <|ENDOFTEXT|> </w>",
    "a" * 3001 + " " + "ab" * 2000 + "!" * 999,
    generate_text(0, 30_000),
    generate_text(1, 60),
]


def create_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a DataFrame of the texts with sequential ``doc_id`` values starting at 0."""
    return create_literal_df(
        spark, enumerate(texts), "doc_id long, text string"
    ).coalesce(3)


def write_corpus(corpus_dir: Path, **tables: list[tuple]) -> str:
    """Write each table (empty by default) with ``CONFLICTING_COLUMNS`` added; return the path."""
    corpus_dir.mkdir(exist_ok=True)
    for table_name, columns in COLUMNS.items():
        rows = [
            dict(zip(columns, row, strict=True)) for row in tables.get(table_name, [])
        ]
        table = pa.Table.from_pylist(rows, pa.schema(columns))
        for column_name in CONFLICTING_COLUMNS:
            table = table.append_column(
                column_name, pa.array(["extra"] * len(rows), pa.string())
            )
        pq.write_table(table, corpus_dir / f"{table_name}.parquet")
    return str(corpus_dir)


def read_table_rows(corpus_dir: str, table_name: str = "documents") -> list[dict]:
    return pq.read_table(Path(corpus_dir) / f"{table_name}.parquet").to_pylist()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def get_shingles(text: str | None, width: int) -> set[tuple[str, ...]]:
    lowercase_table = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    words = split_words((text or "").translate(lowercase_table))
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def components_by_brute_force(shingle_sets: list[set], threshold_pct: int) -> list[int]:
    """Label each set with its component's lowest index, using all-pairs Jaccard similarity."""
    labels = list(range(len(shingle_sets)))
    for i, left in enumerate(shingle_sets):
        for j, right in enumerate(shingle_sets[:i]):
            if left and 100 * len(left & right) >= threshold_pct * len(left | right):
                min_label, max_label = sorted((labels[i], labels[j]))
                labels = [
                    min_label if label == max_label else label for label in labels
                ]
    return labels
