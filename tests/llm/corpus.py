"""Small made-up corpora with the odd rows every operator has to take."""

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string, quality int, copies string"


def documents(spark: SparkSession, texts: list, sources=("a", "b", None)) -> DataFrame:
    """Rows with nulls in every column, texts given, and columns whose names the operators use themselves."""
    rows = [(i, text, ["en", "de", None, "xx"][i % 4], sources[i % len(sources)], len(text or ""), "mine", 7, "mine")
            for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def odd_texts() -> list:
    """Null, empty and blank texts, ties and repeats, one very long text, and characters beyond the basic plane."""
    return [None, "", " \t\n\x0b", "one", "one", "two words", "é 漢字 😀 \x1c\x85 end", "word " * 30_000,
            "x" * 200_000, "\n".join(["same line here"] * 5), " " * 150_000 + "end", "İ ß ŒUVRE Don't can't 12ab34"]


def as_rows(df: DataFrame) -> list[tuple]:
    return sorted(map(tuple, df.collect()), key=lambda row: tuple((value is None, str(value)) for value in row))
