"""Small documents with every oddity that the operators must survive; all texts are made up for the tests."""

SENTENCE = "the quick brown fox jumps over the lazy dog while seven wise owls watch from an old oak tree"

ODD_TEXTS = [
    SENTENCE,
    SENTENCE,
    SENTENCE.upper(),
    None,
    "",
    "   \n\t ",
    "one",
    "x" * 5000,
    " ".join(f"word{i}" for i in range(20_000)),
    "é😀 ñandú über",
]


def odd_documents(spark):
    """Rows with NULL and repeated ids, repeated rows and columns whose names operators use themselves."""
    rows = [(i, t, "a", 0.5, 1) for i, t in enumerate(ODD_TEXTS)] + [(0, ODD_TEXTS[0], "b", 0.1, 2), (None, "no id here", None, None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, found string, score double, size int")
