"""Word counts over titles: hand-worked cases for tokenising, normalising and top-N."""

from __future__ import annotations

from pagetally.plans import titles

# Titles of the worked example; the last one is blank.
EXAMPLE = ["The_Red_Fox", "Red_River_(film)", "List_of_red_birds", "Fox_River,_Ohio", "RED-fox", "Zebra", ""]
EXAMPLE_DELIMS = "_(),- \n"
EXAMPLE_STOPS = ["the", "of", "List"]


def example(make_tables):
    return make_tables(titles=list(enumerate(EXAMPLE, start=1)), stops=EXAMPLE_STOPS,
                       delimiters=EXAMPLE_DELIMS)


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_title_count_counts_every_kept_occurrence(spark, make_tables):
    got = sorted(rows(titles.title_count(spark, example(make_tables))))
    # 'List' as a stop word never matches: words are lower-cased, entries are not.
    assert got == [("birds", 1), ("film", 1), ("fox", 3), ("list", 1), ("ohio", 1),
                   ("red", 4), ("river", 2), ("zebra", 1)]


def test_top_titles_tie_goes_to_larger_word_and_output_ascends(spark, make_tables):
    got = rows(titles.top_titles(spark, example(make_tables), n=4))
    assert got == [("zebra", 1), ("river", 2), ("fox", 3), ("red", 4)]


def test_top_title_statistics(spark, make_tables):
    got = rows(titles.top_title_statistics(spark, example(make_tables), n=4))
    assert got == [("Mean", 2), ("Sum", 10), ("Min", 1), ("Max", 4), ("Var", 1)]


def test_no_rows_for_zero_or_negative_n(spark, make_tables):
    folder = example(make_tables)
    assert rows(titles.top_title_statistics(spark, folder, n=0)) == []
    assert rows(titles.top_titles(spark, folder, n=-3)) == []


def test_delimiters_are_literal_characters(spark, make_tables):
    folder = make_tables(titles=[(1, "a]b^c\\d-e&&f")], delimiters="]^\\-&", stops=["x"])
    assert sorted(rows(titles.title_count(spark, folder))) == [(c, 1) for c in "abcdef"]


def test_blank_token_becomes_the_empty_word_and_counts(spark, make_tables):
    folder = make_tables(titles=[(1, "a_ _b")], delimiters="_", stops=["x"])
    assert sorted(rows(titles.title_count(spark, folder))) == [("", 1), ("a", 1), ("b", 1)]


def test_empty_word_is_dropped_when_listed(spark, make_tables):
    folder = make_tables(titles=[(1, "a_ _b")], delimiters="_", stops=[""])
    assert sorted(rows(titles.title_count(spark, folder))) == [("a", 1), ("b", 1)]


def test_empty_delimiter_set_makes_each_title_one_token(spark, make_tables):
    folder = make_tables(titles=[(1, "Red Fox"), (2, ""), (3, None), (4, " red fox\r")], delimiters="", stops=[])
    assert sorted(rows(titles.title_count(spark, folder))) == [("red fox", 2)]
    assert sorted(rows(titles.title_tokens(spark, folder))) == [(1, 1, "Red Fox"), (4, 1, " red fox\r")]


def test_full_unicode_lower_casing(spark, make_tables):
    folder = make_tables(titles=[(1, "İlkava_ΚΟΣΜΑΣ_Straße_ＡＢ")], delimiters="_", stops=[])
    got = dict(rows(titles.title_count(spark, folder)))
    assert got == {"i̇lkava": 1, "κοσμας": 1, "straße": 1, "ａｂ": 1}


def test_ascii_case_changes_nothing(spark, make_tables):
    lower = make_tables(titles=[(1, "red_fox_the"), (2, "river")], delimiters="_", name="lower")
    upper = make_tables(titles=[(1, "RED_Fox_THE"), (2, "RiVeR")], delimiters="_", name="upper")
    got_lower = sorted(rows(titles.title_count(spark, lower)))
    assert got_lower == sorted(rows(titles.title_count(spark, upper)))
    assert got_lower == [("fox", 1), ("red", 1), ("river", 1)]


def test_positions_survive_stop_word_removal(spark, make_tables):
    folder = make_tables(titles=[(7, "The_Fox_of_the_River")], delimiters="_", stops=["the", "of"])
    assert rows(titles.title_words_kept(spark, folder).orderBy("pos")) == [(7, 2, "fox"), (7, 5, "river")]
    assert rows(titles.title_bigram_count(spark, folder)) == [("fox", "river", 1)]


def test_stop_word_hits_and_page_frequency(spark, make_tables):
    folder = make_tables(titles=[(1, "the_fox_the"), (2, "fox"), (3, "List")],
                         delimiters="_", stops=["the", "List", "the"])
    assert rows(titles.stop_word_hits(spark, folder)) == [("the", 2)]
    got = sorted(rows(titles.word_page_frequency(spark, folder)))
    assert got == [("fox", 2, 2), ("list", 1, 1)]


def test_title_length_summary_counts_titles_without_kept_words(spark, make_tables):
    folder = make_tables(titles=[(1, "a_b_c"), (2, "the"), (3, None), (4, "d")], delimiters="_", stops=["the"])
    # Kept words per non-null title: 3, 0, 1.
    got = rows(titles.title_length_summary(spark, folder))
    assert got == [("Mean", 1), ("Sum", 4), ("Min", 0), ("Max", 3), ("Var", 1)]


def test_duplicate_titles_ignore_case_and_surrounding_space(spark, make_tables):
    folder = make_tables(titles=[(5, " Red_Fox\r"), (3, "red_fox"), (4, "Red Fox"), (6, "   "), (7, "\t")])
    assert rows(titles.duplicate_titles(spark, folder)) == [("red_fox", 2, 3)]
