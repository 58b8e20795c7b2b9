"""Fixtures for the sample corpus plus edge-case rows. All texts, names and numbers here are synthetic."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\v\f",
    "\n\n\n",
    "one",
    "ONE",
    "x" * 100_000,
    " ".join(f"long{i % 5000}x{i % 7}" for i in range(120_000)),
    "İstanbul ÉCOLE \N{KELVIN SIGN} 漢字\u00a0仮名\u2003𝒳 😀 a\x00b c\x1cd mail@example.org\u0085x",
    "it's  <|endoftext|>  we'll   go \n\n 12.5%\t'til  ",
    "same line here\r\nsame line here\r\nsame line here\n\n \nsame line here",
]
EDGE_CASE_URLS = [
    None,
    "",
    "no scheme",
    "://",
    "http://EXAMPLE.com/en/",
    "http://example.com",
    "http://example.com?x=/en/",
    "http://notexample.com/en/a",
    "http://a.www.example.com/en/a#b",
    "http://ÉX.net/es/://x",
    "http://net/fr/\n",
    "http://example.com:80/en/",
    "http://example.com/EN/",
]
EDGE_CASE_ROWS = {
    "documents": [
        {"doc_id": 10**12 + i, "text": text} for i, text in enumerate(EDGE_CASE_TEXTS)
    ],
    "pages": [
        {"page_id": 10**12 + i, "url": url} for i, url in enumerate(EDGE_CASE_URLS)
    ],
    "labels": [
        {"doc_id": 10**12, "toxic": 0},
        {"doc_id": 10**12 + 1},
        {"doc_id": -1, "toxic": 1},
    ],
    "benchmark": [
        {"item_id": 1000, "text": None},
        {"item_id": 1001, "text": "?!"},
        {"item_id": 1002, "text": "Same LINE"},
        {"item_id": 1002, "text": "Same LINE"},
        {"item_id": 999, "text": "line, here"},
        {"item_id": None, "text": "we'll go"},
    ],
}


class Corpus:
    def __init__(self, folder):
        self.folder = str(folder)

    def rows(self, name):
        return pq.read_table(f"{self.folder}/{name}.parquet").to_pylist()

    def column(self, name, column):
        """Return a column's values keyed by ``doc_id``."""
        return {row["doc_id"]: row[column] for row in self.rows(name)}

    @property
    def texts(self):
        return self.column("documents", "text")


@pytest.fixture(scope="session")
def corpus(sample, tmp_path_factory):
    folder = tmp_path_factory.mktemp("corpus")
    for name, edge_case_rows in EDGE_CASE_ROWS.items():
        table = pq.read_table(sample / f"{name}.parquet")
        table = pa.concat_tables(
            [pa.Table.from_pylist(edge_case_rows, table.schema), table]
        )
        (folder / f"{name}.parquet").mkdir()
        for part in range(3):
            pq.write_table(
                table.take(list(range(part, len(table), 3))),
                folder / f"{name}.parquet/{part}.parquet",
            )
    return Corpus(folder)


@pytest.fixture(scope="session")
def empty_corpus(sample, tmp_path_factory):
    folder = tmp_path_factory.mktemp("empty-corpus")
    for name in EDGE_CASE_ROWS:
        pq.write_table(
            pq.read_schema(sample / f"{name}.parquet").empty_table(),
            folder / f"{name}.parquet",
        )
    return Corpus(folder)


@pytest.fixture(scope="session")
def documents(spark):
    """Return a factory that builds a documents DataFrame from texts, with ``doc_id`` starting at 0."""
    return lambda texts: spark.createDataFrame(
        list(enumerate(texts)), "doc_id bigint, text string"
    ).coalesce(3)
