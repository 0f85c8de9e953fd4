import pytest

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, size string, _text string, spans int"


@pytest.fixture(scope="session")
def odd_texts():
    """Texts made up for the tests: null, empty, blank, repeated, very long, with unusual characters."""
    prose = "The quick brown fox jumps over the lazy dog. It was a fine day by the river."
    return [
        None, "", " \n\t ", prose, prose, prose + " Again.", "a", "a b", "x y z x y z x y z", "!!! ???", "12345",
        "straße Ärger ΣΑΣ naïve 語 🙂", "one\n\none\none\n two", "\x1cfirst\x85second\xa0third", "<|endoftext|> ends",
        "word " * 30_000, "# $ % & | < > * " * 20,
    ]


@pytest.fixture
def documents(spark, odd_texts):
    """Those texts with extra columns whose names operators might use themselves."""
    rows = [(n * 3, text, "en" if n % 4 else None, "src", None, "s", "t", n) for n, text in enumerate(odd_texts)]
    return spark.createDataFrame(rows, COLUMNS).repartition(3)


@pytest.fixture
def no_documents(spark):
    return spark.createDataFrame([], COLUMNS)
