import random

from salestats.llm.spelling_variants import one_edit_apart, spelling_variants, word_counts


def near(a, b):
    """Whether one inserted, deleted or replaced letter makes one word the other."""
    if len(a) > len(b):
        a, b = b, a
    at = next((k for k in range(len(a)) if a[k] != b[k]), len(a))
    return a != b and (a[at:] == b[at + 1:] or len(a) == len(b) and a[at + 1:] == b[at + 1:])


def made_up_words(letters, count, least):
    """Words of few letters, so that many are near each other and share frequent grams."""
    chance = random.Random(count)
    return sorted({"".join(chance.choices(letters, k=chance.randint(least, least + 4))) for _ in range(count)})


def test_near_words_equal_a_comparison_of_all_pairs(spark):
    for letters, least in (("ab", 6), ("abcdé", 6), ("ab", 2), ("xy", 3)):
        words = made_up_words(letters, 400, least)
        table = spark.createDataFrame([(w,) for w in [*words, None, "", "a"]], "word string")
        got = {tuple(r) for r in one_edit_apart(table, least).collect()}
        assert got == {(a, b) for a in words for b in words if near(a, b)}


def test_frequent_beginnings_make_longer_grams(spark):
    words = ["preamble" + w for w in made_up_words("abcdefgh", 300, 3)]
    got = {tuple(r) for r in one_edit_apart(spark.createDataFrame([(w,) for w in words], "word string")).collect()}
    assert got == {(a, b) for a in words for b in words if near(a, b)}


def test_forms_lead_to_the_most_frequent_spelling(spark):
    counts = {"letter": 500, "lettter": 60, "lettteer": 5, "better": 500, "setter": 499, "latter": 200, "lonely": 7, "lonelx": 7}
    rows = {r["word"]: r for r in spelling_variants(spark.createDataFrame(list(counts.items()), "word string, n long")).collect()}
    assert rows.keys() == counts.keys()
    assert rows["lettteer"]["form"] == "lettter" and rows["lettteer"]["root"] == "letter" and rows["lettteer"]["form_n"] == 60
    assert rows["letter"]["form"] is None and rows["letter"]["root"] == "letter" and rows["letter"]["n_near"] == 4
    assert rows["setter"]["form"] is None  # its near words are not frequent enough
    assert rows["lonelx"]["n_near"] == 1 and rows["lonelx"]["root"] == "lonelx"


def test_words_are_counted_over_all_texts(spark):
    docs = spark.createDataFrame([(1, "Étable ÉTABLE étable, x-ray Letters"), (1, None), (2, ""), (3, "LETTERS letters1letters")],
                                 "doc_id long, text string")
    got = dict(map(tuple, word_counts(docs, 6, 1).collect()))
    assert got == {"Étable": 2, "étable": 1, "letters": 4}


def test_an_empty_table_gives_no_rows(spark):
    assert spelling_variants(spark.createDataFrame([], "word string, n long")).collect() == []
