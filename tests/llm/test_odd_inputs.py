"""Text operators on rows without ids of their own, vectors of mixed lengths and unusual pages. All content is made up."""

from __future__ import annotations

import random
import re

import pytest

from missionscope.llm import decontamination, extraction, nearest, quotations, surrogates

GOOD = "This is the text that was written for all of the people who live in this old town by the sea, and it is long."


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_passages(text, items, size=10):
    own, hit, found = words(text), set(), set()
    for item, passage in items:
        whole = words(passage)
        windows = [whole[i : i + size] for i in range(max(len(whole) - size, 0) + 1)] if whole else []
        for window in windows:
            for start in range(len(own) - len(window) + 1):
                if own[start : start + len(window)] == window:
                    hit.update(range(start, start + len(window)))
                    found.add(str(item))
    return len(own), len(hit), sorted(found)


def test_passages_of_rows_with_repeated_and_missing_ids(spark):
    draw = random.Random(11)
    vocabulary = ["a", "b", "C", "été", "42", "d", "e"]
    text = lambda n: "".join(draw.choice(vocabulary) + draw.choice([" ", ", ", "-"]) for _ in range(n))
    items = [(i, text(draw.choice([1, 2, 3, 5, 12]))) for i in range(12)] + [(90, None), (91, " - ")]
    docs = [(draw.choice([None, 1, 2, 3]), text(draw.randint(0, 30))) for _ in range(80)]
    docs += [(1, f"{text(5)}{items[3][1]}{text(5)}"), (None, items[4][1]), (7, None), (7, ""), (7, None), docs[0], docs[0]]
    found = decontamination.find_passages(
        spark.createDataFrame(docs, "id long, text string"), spark.createDataFrame(items, "item long, text string"), "id", "item"
    )
    got = [(r["id"], r["n_words"], r["n_hit"], r["items"]) for r in found.collect()]
    expected = [(i, *plain_passages(t, items)) for i, t in docs]
    assert sorted(got, key=repr) == sorted(expected, key=repr)


def test_vectors_are_compared_within_their_length(spark):
    draw = random.Random(2)
    rows = [(i, [float(draw.randint(-9, 9)) for _ in range(2 + i % 3)]) for i in range(60)] + [(100, [1.0] * 9)]
    got = nearest.nearest_by_product(spark.createDataFrame(rows, "id long, v array<double>"), "id % 5 = 0", best=4)
    expected = set()
    for query, own in rows[::5]:
        scored = sorted((-sum(a * b for a, b in zip(own, v)), i) for i, v in rows if i != query and len(v) == len(own))
        expected |= {(query, rank, i, int(-score)) for rank, (score, i) in enumerate(scored[:4], 1)}
    assert {tuple(r) for r in got.collect()} == expected


@pytest.mark.parametrize("page, text", [
    (f"<div class='page has-sidebar'><p>{GOOD}</p></div>", GOOD),
    (f"<section class='social history'><h2>Old guilds</h2><p>{GOOD}</p><p>{GOOD}</p></section><div class='sidebar'><p>{GOOD}</p></div>", f"Old guilds\n{GOOD}\n{GOOD}"),
    (f"<article><p>{GOOD}</p><p><a href=x>{GOOD}</a></p><ul><li><a href=y>Next</a></ul></article>", f"{GOOD}\n{GOOD}"),
    (f"<main><p>{GOOD}</p></main><div class='comments'><article><p>{GOOD} I agree.</p></article></div>", GOOD),
    ("<nav><a href=x>Главная</a></nav><p>Старый дом стоял у самой реки, и каждое утро рыбаки проходили мимо него к своим лодкам.</p><p><a href=y>Дальше</a></p>",
     "Старый дом стоял у самой реки, и каждое утро рыбаки проходили мимо него к своим лодкам."),
    ("<div><a href=x>Home</a></div><p>Ogni mattina i pescatori passavano davanti alla vecchia casa sul fiume per raggiungere le barche.</p>",
     "Ogni mattina i pescatori passavano davanti alla vecchia casa sul fiume per raggiungere le barche."),
])
def test_main_text_where_markup_misleads(page, text):
    assert extraction.main_text(page) == text


def test_main_text_of_a_very_long_page():
    assert extraction.main_text(f"<p>{GOOD}</p>" * 20_000) == "\n".join([GOOD] * 20_000)


def test_secrets_come_from_the_setting_or_are_new(spark):
    assert surrogates.secret_of(spark) != surrogates.secret_of(spark)
    spark.conf.set("spark.missionscope.secret", "made up for this test")
    try:
        assert surrogates.secret_of(spark) == "made up for this test"
    finally:
        spark.conf.unset("spark.missionscope.secret")


def test_personal_data_without_titles_and_numbers_that_are_no_cards(spark):
    texts = [
        "Contact John Miller or Dr. Anna Weber. Miller is in.",
        "from 2001:db8::7f to 2001:DB8::7F at 10:20:30",
        "почта иван@почта.рф",
        "order 4111111111111112, card 4111111111111111",
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    names, network, mail, numbers = (r.text for r in surrogates.replace_personal_data(docs, "doc_id", "key").orderBy("doc_id").collect())
    found = re.fullmatch(r"Contact (\w+) (\w+) or Dr\. (\w+) (\w+)\. (\w+) is in\.", names)
    assert found[2] == found[5] and not {"John", "Miller", "Anna", "Weber"} & set(found.groups())
    assert found[3] in surrogates.GIVEN_NAMES["latin", "female"].split()
    first, second = re.fullmatch(r"from (\S+) to (\S+) at 10:20:30", network).groups()
    assert first == second and re.fullmatch("(?:[0-9a-f]{4}:){7}[0-9a-f]{4}", first)
    assert re.fullmatch(r"почта [а-я]{4}@[а-я]{5}\.рф", mail) and "иван" not in mail
    assert re.fullmatch(r"order 4111111111111112, card 4\d{15}", numbers) and "4111111111111111" not in numbers


def test_quotes_wrapped_anew_find_their_message(spark):
    rows = [
        (1, 1, "The harbour opens at nine. Bring the\nlong rope and both of the\nlanterns, please."),
        (2, 2, "Nothing to add."),
        (3, 3, "On Monday Ann wrote:\n> The harbour opens\n> at nine. Bring the long rope and\n> both of the lanterns, please.\nI will. As Bob wrote: soon."),
        (4, 4, "> > Bring the long\n> > rope and both of the lanterns, please.\n> I will.\n\nThanks."),
        (5, 5, "word " * 200_000 + "\n> Thanks."),
    ]
    messages = spark.createDataFrame([(i, "t", n, text) for i, n, text in rows], "id long, thread string, n int, text string")
    found = {r.id: r for r in quotations.link_quotations(messages, "id", "thread", "n").collect()}
    assert {i: r.reply_to for i, r in found.items()} == {1: None, 2: None, 3: 1, 4: 3, 5: 4}
    assert found[3].text == "I will. As Bob wrote: soon." and found[4].text == "Thanks."
    assert found[5].text == ("word " * 200_000).strip()
