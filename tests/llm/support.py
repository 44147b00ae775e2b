"""Synthetic test corpora and reference implementations of the corpus operators."""

import re
from itertools import combinations, product
from pathlib import Path
from random import Random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from faregate.duckdb_sql import build_statement
from tests.support import Rows, make_arrow_table, make_df

DOCUMENT_SCHEMA = (
    "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
)
SCHEMAS = {
    "documents": DOCUMENT_SCHEMA,
    "labels": "doc_id BIGINT, quality INT, toxic INT",
    "pages": "page_id BIGINT, url STRING, html STRING",
}

# Names that collide with the operators' output and intermediate columns.
CONFLICTING_COLUMNS = """row ROW_ kept keep_id group_size class_id n_links score signals n_words probability
    counts hash pool part node block site line number removed_lines licences ids host path rule
    verdict key lot toxic text_sha256 value dotted.name""".split()

# Nonsense words used as placeholders for toxic language.
TOXIC_WORDS = "grolk snerd blarg twonk drazz".split()

_FUNCTION_WORDS = "the of and to a in is that it for was on".split()
_WORDS = list(
    map("".join, product("ba ko mi nu re sa ti lo ve du fa pe".split(), repeat=3))
)


def generate_text(seed: int, num_words: int = 80) -> str:
    """Generate text from synthetic words, with two sentences per line."""
    rng = Random(seed)
    words = [
        rng.choice(_FUNCTION_WORDS if i % 3 == 1 else _WORDS) for i in range(num_words)
    ]
    sentences = [
        " ".join(words[i : i + 10]).capitalize() + "." for i in range(0, num_words, 10)
    ]
    return "\n".join(
        " ".join(sentences[i : i + 2]) for i in range(0, len(sentences), 2)
    )


def generate_toxic_text(seed: int) -> str:
    return (
        f"{generate_text(seed)} You {', '.join(Random(seed).sample(TOXIC_WORDS, 3))}!"
    )


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_documents_df(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    return make_df(spark, DOCUMENT_SCHEMA, enumerate(texts))


def edge_case_documents() -> list[tuple]:
    """Return normal and toxic documents, followed by edge-case rows for the operators."""
    cookie_notice = "This made-up site uses cookies."
    rows = [
        (i, f"{generate_text(i)}\n {cookie_notice}\r", "en", f"site{i % 7}")
        for i in range(60)
    ]
    rows += [(i, generate_toxic_text(i), "en", "site0") for i in range(60, 100)]
    return rows + [
        (100, None),
        (101, ""),
        (102, " \t\n\v\f\r"),
        (103, "one"),
        (104, "é😀\u00a0ｚ\x00 İß <|endoftext|> \u2028\x1c\x85 x\u0301"),
        (105, generate_text(105, 60_000)),
        (106, "x" * 20_000),
        (107, "again and " * 3000),
        (108, generate_text(108).replace(" ", " \t ")),
        (-(2**63), generate_text(108)),
        (2**63 - 1, generate_text(108) + " Changed."),
        (110, generate_text(110), "en", "a"),
        (110, generate_text(110), "en", "a"),
        (110, generate_text(110), "de", "b"),
        (110, generate_text(111)),
        (None, generate_text(110)),
        (None, generate_text(112)),
        (None, generate_text(113) + "\nReleased under the MIT License."),
        (None, None),
    ]


def edge_case_tables() -> dict[str, Rows]:
    article = f"<nav><a>Home</a></nav><article><p>{generate_text(1, 40)}</article>"
    urls = [
        None,
        "",
        "example.org/es/",
        "http://",
        "http://example.org",
        "HTTP://Blog.EXAMPLE.org/es/?a=/b#c",
        "http://example.org/ES/",
        "http://notexample.org/es/",
        "http://example.org.evil.com/de/x",
        "http://example.org:80/es/",
        "http://example.org/en/1\n2",
        "http://example.org?/es/",
        "a://b://example.com/de/",
        "http://İ.com/fr/\U0010ffff",
        "http://org/",
    ]
    return {
        "documents": edge_case_documents(),
        "labels": [
            *((i, 1, int(i >= 60)) for i in range(100)),
            *[
                (0, None, None),
                (None, 1, 1),
                (1, 1, 0),
                (100, 0, 0),
                (3, 1, 7),
                (999, 1, 1),
            ],
        ],
        "pages": [
            *((i, url, article) for i, url in enumerate(urls)),
            *[
                (20, "http://a.com/de/", None),
                (21, None, ""),
                (22, None, "<a <![x <!-- "),
            ],
            *[(None, "http://a.com/de/", article)] * 2,
            (23, None, f"{article}<footer>{'x' * 150_000}</footer>"),
        ],
    }


def write_corpus(folder: Path, **tables: Rows) -> str:
    """Write the three tables (empty by default) as Parquet, each with all `CONFLICTING_COLUMNS`."""
    for name, schema in SCHEMAS.items():
        table = make_arrow_table(schema, tables.get(name, ()))
        for column in CONFLICTING_COLUMNS + ["text", "n_chars"]:
            if column not in table.column_names:
                table = table.append_column(
                    column, pa.array(["extra"] * len(table), pa.string())
                )
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def run_reference_query(name: str, data_dir: str) -> pa.Table:
    """Run the DuckDB reference query `name` against the corpus in `data_dir`."""
    with duckdb.connect() as conn:
        for table in SCHEMAS:
            columns = make_arrow_table(SCHEMAS[table], ()).column_names
            conn.register(
                table, pq.read_table(f"{data_dir}/{table}.parquet", columns=columns)
            )
        return pa.table(conn.sql(build_statement(name)))


def brute_force_links_and_clusters(
    texts: list[str | None],
) -> tuple[list[int], list[int]]:
    """Compare all pairs and return each text's link count and cluster ID (lowest member index)."""
    shingles = [
        set(zip(*(words[i:] for i in range(5)))) or {tuple(words)}
        for words in map(words_of, texts)
    ]
    link_counts, cluster_ids = [0] * len(texts), list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        overlap = len(shingles[a] & shingles[b])
        if 5 * overlap >= 4 * (len(shingles[a]) + len(shingles[b]) - overlap):
            link_counts[a], link_counts[b] = link_counts[a] + 1, link_counts[b] + 1
            min_id, max_id = sorted([cluster_ids[a], cluster_ids[b]])
            cluster_ids = [
                min_id if cluster_id == max_id else cluster_id
                for cluster_id in cluster_ids
            ]
    return link_counts, cluster_ids
