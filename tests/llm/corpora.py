"""Small test corpora. All texts, URLs and credentials are synthetic."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from larder.llm.tables import SCHEMAS

_ARROW_TYPES = {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string()}

# The operators' output and intermediate column names, used to test for name collisions.
CONFLICTING_COLUMNS = """row address content spread key keys size offset point weight tie shard slot node group
    blob rules findings score rule kept n_words spans items tokens letters label epoch host path
    verdict kept_bytes component_id payload original count _part _place _hot_key""".split()


def table(name: str, rows: list[tuple]) -> pa.Table:
    """Build an Arrow table with the named input schema, filling omitted trailing columns with null."""
    fields = dict(column.split() for column in SCHEMAS[name].split(","))
    schema = pa.schema(
        {column: _ARROW_TYPES[dtype] for column, dtype in fields.items()}
    )
    return pa.Table.from_pylist([dict(zip(fields, row)) for row in rows], schema)


def add_conflicting_columns(arrow_table: pa.Table) -> pa.Table:
    for name in [*CONFLICTING_COLUMNS, "odd.name`"]:
        arrow_table = arrow_table.append_column(
            name, pa.array(["extra"] * len(arrow_table), pa.string())
        )
    return arrow_table


def frame(spark: SparkSession, name: str, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(table(name, rows))


def documents(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """Build a documents DataFrame with IDs starting at 0 and extra columns with conflicting names."""
    return spark.createDataFrame(
        add_conflicting_columns(table("documents", list(enumerate(texts))))
    )


def collect_by_doc_id(df: DataFrame, *columns: str) -> list:
    """Collect the columns in ``doc_id`` order, as scalars for one column and tuples otherwise."""
    rows = df.orderBy("doc_id").selectExpr(*columns).collect()
    return [row[0] if len(columns) == 1 else tuple(row) for row in rows]


def generate_text(seed: int, n_words: int) -> str:
    """Generate ``n_words`` random words of two to four syllables each."""
    rng = random.Random(seed)
    syllables = "ba de fi go hu ka lé mi no pü ra se ti vo wa zu".split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(n_words)
    )


def replace_random_words(text: str, seed: int, n_edits: int) -> str:
    """Return the text with ``n_edits`` randomly chosen words replaced."""
    words = text.split()
    for i in random.Random(seed).sample(range(len(words)), n_edits):
        words[i] = f"edit{seed}x{i}"
    return " ".join(words)


def write_input_tables(data_dir: Path, **rows_by_table: list[tuple]) -> str:
    """Write all four input tables with conflicting columns and small row groups; omitted tables are empty."""
    for name in ("documents", "labels", "benchmark", "pages"):
        arrow_table = add_conflicting_columns(table(name, rows_by_table.get(name, [])))
        pq.write_table(arrow_table, data_dir / f"{name}.parquet", row_group_size=16)
    return str(data_dir)


def write_edge_case_tables(data_dir: Path) -> str:
    """Write tables with nulls in every column, empty and long texts, ties, and duplicate texts and rows."""
    base = generate_text(1, 150)
    passage = generate_text(2, 60)
    item = generate_text(3, 30)
    texts = [
        *(
            None,
            "",
            " \t\r\n\x0b\x0c",
            None,
            "One",
            "one",
            "two words",
            "a\u00a0b \u3000 İ 😀\x00",
        ),
        *(
            base,
            base,
            base.upper(),
            *(replace_random_words(base, seed, seed % 6) for seed in range(12)),
        ),
        *(
            f"{generate_text(seed, 70)} {passage} {generate_text(seed + 50, 70)}"
            for seed in range(10, 20)
        ),
        *(
            f"{generate_text(21, 20)} {item.upper()}!",
            f"{generate_text(22, 900)} {item}",
            "What, is it?",
        ),
        *(
            "a" * 70_000,
            generate_text(23, 25_000),
            "spam " * 300,
            f"{generate_text(24, 8)}\n" * 5 + "\n \n",
        ),
        f"😀 Token = '{'ab12' * 10}' AKIA{'Q7' * 8} AKIA12 secret:token:abcdefgh api_key=abcdef",
        *(
            " ".join(f"{word}###" for word in generate_text(seed, 40).split())
            for seed in range(30, 40)
        ),
        *(f"{generate_text(seed, 40)} you idiot, you moron" for seed in range(40, 44)),
        *(generate_text(seed, 80) for seed in range(100, 140)),
    ]
    sources = ["web", "web", "books", None, "Zines", "web", "émail"]
    docs = [
        (
            i,
            text,
            ["en", None][i % 2],
            sources[i % 7],
            None if i % 3 else len(text or ""),
        )
        for i, text in enumerate(texts)
    ]
    labels = [
        (i, int("###" not in text), int("idiot" in text))
        for i, text in enumerate(texts)
        if text
    ]
    urls = [
        None,
        "",
        "no scheme",
        "HTTP://WWW.Example.COM/en/a?b#c",
        "x://a.net/es/\r\nEvil: 1",
    ]
    htmls = [
        None,
        "",
        "<p>é😀</p>",
        "<p>é😀</p>",
        "\r\n\r\nWARC/1.1\r\n",
        generate_text(5, 30_000),
    ]
    pages = [(i, urls[i % 5], htmls[i % 6]) for i in range(14)]
    return write_input_tables(
        data_dir,
        documents=[
            *docs,
            docs[-1],
            (None, generate_text(200, 50)),
            (None, base),
            (None, None),
        ],
        labels=[*labels, (None, 1, 1), (900, None, None), labels[-1]],
        benchmark=[
            (10, item),
            (9, item),
            (2, "what is it"),
            (3, None),
            (4, "?"),
            (None, "zzz"),
        ],
        pages=[
            *pages,
            pages[-1],
            (None, None, "<p>alone</p>"),
            (None, urls[3], htmls[2]),
        ],
    )
