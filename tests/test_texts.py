"""Tags and titles compared across spellings, and changed values between releases. Rows are made up for the tests."""

from reelhouse.functions.texts import fold_text
from reelhouse.operators import audience_tags, link_recovery


def test_spellings_of_a_tag_are_taken_together(spark):
    assert fold_text(" Film\t  NOIR\n") == "film noir" and fold_text("Café") == "café" != fold_text("cafe")
    assert fold_text(None) is fold_text("  ") is None
    tags = spark.createDataFrame(
        [(1, 7, "Noir", 5), (1, 7, "noir ", 5), (2, 7, "NOIR", 5), (2, 7, None, 5), (3, 7, " ", 5), (3, 7, "a, b", 9_999_999)],
        "userId long, movieId long, tag string, timestamp long",
    )
    spelled = audience_tags.spellings(tags)
    fact = {(x.month_key, x.tag): (x.tag_count, x.users) for x in audience_tags.fact_tag_month(tags, spelled).collect()}
    assert fact == {(197001, "noir"): (3, 2), (197001, None): (2, 2), (197004, "a, b"): (1, 1)}
    assert {x.tag: x.spellings for x in audience_tags.dim_tag(spelled).collect()}["noir"] == ["NOIR", "Noir", "noir "]


def test_links_are_recovered_by_name_and_year(spark):
    movies = spark.createDataFrame(
        [(1, "Harbor, The (1995)"), (2, "Linked (1990)"), (3, "Twice (2000)"), (4, "No year"), (5, None), (6, "HARBOR  the (1995)"), (1, "Other")],
        "movieId long, title string",
    )
    links = spark.createDataFrame([(2, "2", None), (1, "999", None), (3, "n/a", None)], "movieId long, imdbId string, tmdbId string")
    basics = spark.createDataFrame(
        [("tt0000001", "movie", "the  harbor", "X", "1995"), ("tt0000002", "movie", "Linked", "L", "1990"), ("tt0000003", "movie", "Twice", "Twice", "2000"),
         ("tt0000004", "movie", "Zwei", "twice", "2000"), ("tt0000005", "short", "The Harbor", "X", "1995"), ("tt0000006", "movie", "The Harbor", "X", "1996")],
        "tconst string, titleType string, primaryTitle string, originalTitle string, startYear string",
    )
    found = link_recovery.recovered_links(movies, links, basics)
    assert {x.movie_key: (x.candidates, x.imdb_tconst) for x in found.collect()} == {
        1: (1, "tt0000001"), 3: (2, None), 4: (0, None), 5: (0, None), 6: (0, None),
    }
    assert [tuple(x) for x in link_recovery.as_links(found).collect()] == [(1, "0000001", None)]
