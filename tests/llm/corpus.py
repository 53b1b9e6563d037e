"""Small, fully synthetic test corpora."""

import random
from collections.abc import Iterable
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tests.support import make_arrow_table, make_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
BENCHMARK_SCHEMA = "item_id long, text string"
PAGES_SCHEMA = "page_id long, url string, html string"
SYLLABLES = {
    "aa": ["th", "er", "ing", "ou", "wh", "ed", "ly"],
    "bb": ["sch", "ung", "ä", "ein", "ß", "ach", "zu"],
    "cc": ["ción", "ñ", "os", "que", "ll", "do", "ja"],
}
EDGE_CASE_TEXTS = [
    None,
    None,
    "",
    " \t\n\v\f\r",
    "\n\n",
    "12 + 34 = 46 €",
    "x",
    "X",
    "Two words",
    "two words\x1cjoined 😀 \x00 İstanbul",
    "a" * 300,
    "a" * 120,
    "ha " * 200,
    "line\r\nline\r\nline\r\n",
    "it's  <|endoftext|> they've,  \n done.",
]


def words(rng: random.Random, count: int, lang: str = "aa") -> list[str]:
    return [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(count)
    ]


def generate_prose(rng: random.Random, n_lines: int, lang: str = "aa") -> str:
    sentences = (" ".join(words(rng, rng.randint(4, 25), lang)) for _ in range(n_lines))
    return "\n".join(f"{sentence.capitalize()}." for sentence in sentences)


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    tokens = text.split(" ")
    for position in rng.sample(range(len(tokens)), n_edits):
        tokens[position] = f"edit{rng.randrange(10**6)}"
    return " ".join(tokens)


def to_document_rows(texts: Iterable[str | None]) -> list[dict]:
    return [{"doc_id": doc_id, "text": text} for doc_id, text in enumerate(texts)]


def documents(
    spark: SparkSession, rows: Iterable[dict], num_partitions: int = 3
) -> DataFrame:
    return make_df(spark, DOCUMENTS_SCHEMA, rows).repartition(num_partitions)


def build_tables(seed: int = 5) -> dict[str, list[dict]]:
    """Build a corpus with (near-)duplicates, shared passages, benchmark quotes and edge cases."""
    rng = random.Random(seed)
    items = [" ".join(words(rng, size)) for size in (30, 14, 10, 3)] + [None, "", "?!"]
    shared_passage = generate_prose(rng, 5)
    labelled = [(text, None) for text in EDGE_CASE_TEXTS] + [
        (generate_prose(rng, 1500), "aa")
    ]
    for i in range(90):
        lang = rng.choice(list(SYLLABLES))
        text = generate_prose(rng, rng.randint(3, 20), lang)
        if i % 6 == 0:
            text += "\n" + shared_passage
        if i % 7 == 0:
            text = f"{rng.choice(items[:4]).upper().replace(' ', ', ', 2)} {text}"
        labelled.append((text, lang))
        if i % 9 == 0:
            labelled += [
                (apply_random_edits(rng, text, n), lang) for n in (0, 1, 2, 3, 5)
            ]
    ids = rng.sample(range(-50, 10**12), len(labelled))
    sources = rng.choices(["hot", "warm", "cool", None], [10, 4, 2, 1], k=len(ids))
    return {
        "documents": [
            {
                "doc_id": doc_id,
                "text": text,
                "lang": lang,
                "source": source,
                "n_chars": len(text or ""),
            }
            for doc_id, (text, lang), source in zip(ids, labelled, sources)
        ],
        "benchmark": [{"item_id": 8 + i, "text": text} for i, text in enumerate(items)],
        "pages": [
            {"page_id": page_id, "url": f"http://site.example/{page_id}", "html": text}
            for page_id, (text, _) in zip(ids, labelled)
        ],
    }


def write_tables(data_dir: Path, tables: dict[str, list[dict]]) -> str:
    for name, schema in {
        "documents": DOCUMENTS_SCHEMA,
        "benchmark": BENCHMARK_SCHEMA,
        "pages": PAGES_SCHEMA,
    }.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)
