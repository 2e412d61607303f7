"""Synthetic documents and the edge cases that every operator must handle."""

import random

from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from gridcarbon.session import create_local_df

# Names that collide with the operators' internal columns, plus one that requires quoting.
CONFLICTING_COLUMN_NAMES = """count copies document draw end fingerprint first key kept n_words part quality
    row seed segment size slice source_key spans start stays target term words a.b""".split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "Two Words",
    "ÄÖ É İ ß\u00a0no-break\u2003em  \u3000 wide\u0085next\x00nul \x1cfile",
    "😀 emoji 👩‍👩‍👧 and 漢字, it's <|endoftext|> done.  \n\n",
]

_COMMON_WORDS = "the of and to a in is that it for".split()


def generate_text(n_words, seed):
    """Generate a mix of random words and stop words. Different seeds share no passages."""
    rng = random.Random(seed)

    def generate_word():
        random_word = "".join(rng.choices("abcdefghiklmnoprstuv", k=rng.randint(3, 8)))
        return rng.choice(_COMMON_WORDS) if rng.random() < 0.3 else random_word

    return " ".join(generate_word() for _ in range(n_words))


def table(spark, schema_ddl, rows):
    return create_local_df(spark, rows, StructType.fromDDL(schema_ddl))


def documents(spark, rows):
    """Create a documents DataFrame from (doc_id, text) or (doc_id, text, source) tuples."""
    rows_with_source = [(*row, "s")[:3] for row in rows]
    return table(spark, "doc_id long, text string, source string", rows_with_source)


def make_edge_case_rows():
    """Return the edge-case texts plus a very long text, a duplicate row, a duplicate id and a null id."""
    texts = [*EDGE_CASE_TEXTS, generate_text(60_000, "long")]
    return [
        *enumerate(texts),
        (3, "one"),
        (4, generate_text(30, "same id")),
        (None, generate_text(30, "no id")),
    ]


def with_conflicting_columns(df):
    return df.select("*", *(lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES))


def assert_columns_pass_through(result_df, input_df):
    assert result_df.dtypes == input_df.dtypes
    passthrough_values = {
        row[-len(CONFLICTING_COLUMN_NAMES) :] for row in result_df.collect()
    }
    assert passthrough_values == {tuple(CONFLICTING_COLUMN_NAMES)}
