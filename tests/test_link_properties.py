"""Link splitting, prefix test and platform labels against a plain-Python statement of the rules."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from missionscope.functions import links as L

# Fragments that generated cells are made of: separator pieces, prefixes,
# platform names in several cases, spaces and punctuation.
FRAGMENTS = [
    L.LINK_SEPARATOR, "  //", "//  ", "//", " ", "", "http", "https://", "www.", "wwww.", "@",
    "twitter", "Twitter", "TWITTER", "facebook", "Facebook", "FACEBOOK", "instagram", "Instagram",
    "linkedin", "Linkedin", "flickr", "Flickr", "youtube", "YouTube", "Youtube", ".com/", "x", "é", "?q=1",
]

cells = st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=8).map("".join), min_size=1, max_size=30)


def expected_links(cell: str) -> list[tuple[str, str]]:
    pieces = cell.split(L.LINK_SEPARATOR)[:-1]
    kept = [p for p in pieces if any(p.startswith(prefix) for prefix in L.URL_PREFIXES)]
    return [(p, expected_platform(p)) for p in kept]


def expected_platform(url: str) -> str:
    for name in L.PLATFORMS:
        if name.lower() in url or name in url:
            return name
    return L.NO_PLATFORM


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(cells)
def test_links_match_plain_python(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, cell string")
    pieces = df.select("i", F.posexplode(L.terminated_pieces(F.col("cell"))).alias("pos", "url"))
    kept = pieces.where(L.starts_with_any(F.col("url"))).select("i", "pos", "url", L.platform_of(F.col("url")).alias("p"))
    got: dict[int, list] = {}
    for row in kept.orderBy("i", "pos").collect():
        got.setdefault(row["i"], []).append((row["url"], row["p"]))
    for i, value in enumerate(values):
        assert got.get(i, []) == expected_links(value), value
