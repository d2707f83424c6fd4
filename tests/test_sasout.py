"""DATA-step programs with value comments.  Programs below are made up for
these tests."""

from wavelore.operators.sasout import sasout_labels
from wavelore.sources.documents import documents_of_kind
from wavelore.sources.tables import read_table


def _parse(spark, text):
    docs = spark.createDataFrame([(1990, "p", text)], "year smallint, path string, text string")
    out = {}
    for r in sasout_labels(docs).collect():
        out.setdefault(r["var"], {})[r["value"]] = r["label"]
    return out


def test_unquoted_description_block_comment(spark):
    text = "LABEL HEALTH = GENERAL HEALTH\n /* 01 = 'Good'\n 02 = 'Bad' */;\n"
    assert _parse(spark, text) == {"HEALTH": {"1": "Good", "2": "Bad"}}


def test_quoted_description_same_line_comment(spark):
    text = "LABEL health = 'General health'; /* 1 = \"Good\" 9 = 'Refused' */\n"
    assert _parse(spark, text) == {"HEALTH": {"1": "Good", "9": "Refused"}}


def test_star_box(spark):
    text = "LABEL SEX = 'Sex';\n  * 1 = 'Male'\n    2 = 'Female' ;\n"
    assert _parse(spark, text) == {"SEX": {"1": "Male", "2": "Female"}}


def test_block_comment_beats_star_box_and_first_wins(spark):
    text = (
        "LABEL A = 'x';\n * 1 = 'star' ;\n"
        "LABEL A = 'x'; /* 1 = 'block' */\n"
        "LABEL A = 'x'; /* 1 = 'later block' */\n"
    )
    assert _parse(spark, text) == {"A": {"1": "block"}}


def test_comments_without_pairs_and_empty_labels(spark):
    text = "LABEL A = 'x'; /* see appendix */\nLABEL B = 'y'; /* 1 = '' 2 = 'two' */\n"
    assert _parse(spark, text) == {"B": {"2": "two"}}


def test_known_damage_is_reproduced(spark):
    text = "LABEL A = 'x'; /* 1-30 = 'Days' 7 = 'Don't know' */\n"
    assert _parse(spark, text) == {"A": {"-30": "Days", "7": "Don"}}


def test_no_label_statement_gives_nothing(spark):
    assert _parse(spark, "DATA X; INPUT A 1-2; RUN;") == {}
