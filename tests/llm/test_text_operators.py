"""Text operators on small rows made up for these tests, against plain statements of what they compute."""

from __future__ import annotations

import math
import os
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash

from missionscope.llm import (
    byte_pair,
    decontamination,
    extraction,
    language,
    language_model,
    nearest,
    quality,
    quotations,
    simhash,
    surrogates,
)

ODD_TEXTS = [None, "", " \n\t ", "...", "word", "Two words", "x" * 5000, "long text " * 3000, "Ünïcode  漢字 😀", "Two words"]


def documents(spark, texts, **more):
    """Rows with ids from 0, an extra column named like one that operators add, and the texts."""
    rows = [(i, text, 0.5) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, score double")


@pytest.fixture(scope="module")
def tokenizer():
    path = byte_pair.default_tokenizer()
    if not os.path.exists(path):
        pytest.skip("no tokenizer file")
    return byte_pair.BytePairTokenizer.from_file(path)


def test_encoding_equals_the_tokenizers_library(spark, tokenizer):
    tokenizers = pytest.importorskip("tokenizers")
    other = tokenizers.Tokenizer.from_str(tokenizer.spec)
    texts = [*ODD_TEXTS, "It's <|endoftext|> we'LL 1234 ΑΣ", "é İ \x1c\x85"]
    for row in byte_pair.encode_texts(documents(spark, texts), tokenizer).collect():
        ids = other.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        assert list(row.token_ids) == ids
        assert row.decoded == other.decode(ids, skip_special_tokens=False)


def test_encoding_an_empty_table(spark, tokenizer):
    assert byte_pair.encoding_digests(documents(spark, ["x"]).limit(0), tokenizer).collect() == []


def test_codewords_differ_in_several_places():
    for count in (2, 3, 4, 9):
        code = language.codewords(count)
        distance = [(code[i] != code[j]).sum() for i in range(count) for j in range(i)]
        assert min(distance) >= (1 if count == 2 else 2)


def test_languages_of_held_out_texts(spark):
    samples = {"en": "the house and the garden were with them this morning", "de": "der Garten und das Haus sind nicht für mich"}
    rows = [(i, f"{samples[k]} {i}", k) for i, k in enumerate(["en", "de"] * 20)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.fit_languages(labelled, "doc_id")
    found = language.identify_languages(documents(spark, ["this garden and the house", "das Haus und der Garten", *ODD_TEXTS[:4]]), model)
    by_id = {r.doc_id: r for r in found.collect()}
    assert [by_id[i].lang_pred for i in range(6)] == ["en", "de", "und", "und", "und", "und"]
    assert all(0 <= r.score <= 1 for r in by_id.values())
    nothing = language.fit_languages(labelled.limit(0), "doc_id")
    assert {r.lang_pred for r in language.identify_languages(labelled, nothing).collect()} == {"und"}


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_equal_brute_force(spark):
    base = " ".join(f"w{i}" for i in range(400))
    texts = [*ODD_TEXTS, base, base + " end", base.replace("w7 ", "v7 "), base]
    found = {r.doc_id: r for r in simhash.near_duplicates(documents(spark, texts), "doc_id").collect()}
    prints = [plain_fingerprint(t) for t in texts]
    label = list(range(len(texts)))
    for _ in texts:
        label = [min(label[j] for j, q in enumerate(prints) if (p ^ q).bit_count() <= 3) for p in prints]
    assert [found[i].component_id for i in range(len(texts))] == label
    assert [found[i].fingerprint for i in range(len(texts))] == [f"{p:016x}" for p in prints]


@pytest.mark.parametrize("reach", [3, 12])
def test_long_posting_lists_lose_no_link(reach):
    random = np.random.default_rng(reach)
    flips = [sum(1 << int(b) for b in random.choice(24, random.integers(0, reach), replace=False)) for _ in range(900)]
    prints = np.unique(np.array(flips, dtype=np.uint64))
    links = simhash.link_long_list(prints, 3)
    label = simhash.local_components(len(prints), *links)
    pairs = np.nonzero(np.bitwise_count(prints[:, None] ^ prints) <= 3)
    assert (label == simhash.local_components(len(prints), *pairs)).all()


def test_passages_and_near_passages(spark):
    item = "one two three four five six seven eight nine ten eleven"
    texts = [f"Before. {item.upper()}! after", item.replace("five", "five and"), "short item here", *ODD_TEXTS[:5]]
    items = spark.createDataFrame([(1, item), (2, "Short, item"), (3, None), (None, "word"), (1, item)], "item_id long, text string")
    found = decontamination.find_passages(documents(spark, texts), items, "doc_id", "item_id")
    by_id = {r.doc_id: (r.n_words, r.n_hit, r["items"], r.near_items) for r in found.collect()}
    assert by_id[0] == (13, 11, ["1"], [])
    assert by_id[1] == (12, 0, [], ["1"])
    assert by_id[2] == (3, 2, ["2"], [])
    assert all(by_id[i][1:] == (0, [], []) for i in range(3, 8))
    assert decontamination.find_passages(documents(spark, texts), items.limit(0), "doc_id", "item_id").count() == len(texts)


def test_surrogates_keep_form_identity_and_distinctness(spark):
    # All people, numbers and addresses here are made up.
    texts = [
        "Mr. John Smith, a.b1@x.example.com. Smith called +1 (017) 555-7713 about 4111 1111 1111 1111.",
        "Frau Smith from 10.0.0.1 wrote to a.b1@x.example.com",
        None,
        "",
        "nothing here 2.0",
    ]
    found = {r.doc_id: r for r in surrogates.replace_personal_data(documents(spark, texts), "doc_id", "key").collect()}
    first, second = found[0].text, found[1].text
    for original in ("John", "Smith", "a.b1@", "555-7713", "4111 1111 1111", "10.0.0.1"):
        assert original not in first + second
    surname = re.match(r"Mr\. \w+ (\w+),", first)[1]
    assert f". {surname} called +1 (" in first and f"Frau {surname} from" in second
    mail = re.search(r"\S+@\S+\.com", second)[0]
    assert mail in first
    card = [int(d) for d in re.sub(r"\D", "", re.search(r"4\d{3} \d{4} \d{4} \d{4}", first)[0])]
    assert sum(d if i % 2 else sum(divmod(2 * d, 10)) for i, d in enumerate(card)) % 10 == 0
    assert [found[i].text for i in (2, 3, 4)] == [None, "", "nothing here 2.0"]
    values = spark.range(3000).selectExpr("'social' AS kind", "concat('123-45-', lpad(id, 4, '0')) AS value")
    made = surrogates.distinct_surrogates(values, "key").toPandas()
    assert len(made) == 3000 and made.surrogate.is_unique and not set(made.surrogate) & set(made.value)


def test_long_secrets_are_replaced_whole(spark):
    # The keys are made up.
    secrets = ["0123456789abcdef" * 8 + "ab", "0123456789ABCDEF" * 20, "sk-" + "a1B2c" * 30]
    rows = surrogates.replace_personal_data(documents(spark, [f"key {s}, end" for s in secrets]), "doc_id", "key").collect()
    for row in rows:
        own = secrets[row.doc_id]
        made = re.fullmatch("key (.*), end", row.text)[1]
        assert row.n_replaced == 1 and len(made) == len(own)
        assert not any(own[i : i + 16] in made for i in range(3, len(own) - 16))


def test_spellings_of_one_entity_share_a_surrogate(spark):
    """Made-up numbers and addresses in several forms: the digits drawn are the same, the form stays."""
    spellings = {
        "phone": ["+49 30 1234 5678", "+49-30-1234-5678", "+49 (30) 1234 5678"],
        "card": ["4111 1111 1111 1111", "4111-1111-1111-1111", "4111111111111111"],
        "mail": ["Ana.Ruiz@site.example", "ana.ruiz@site.example", "ANA.RUIZ@SITE.EXAMPLE"],
    }
    texts = [f"x {value} y" for values in spellings.values() for value in values]
    found = sorted(surrogates.replace_personal_data(documents(spark, texts), "doc_id", "key").collect(), key=lambda r: r.doc_id)
    made = [r.text[2:-2] for r in found]
    for number, (kind, values) in enumerate(spellings.items()):
        own = made[3 * number : 3 * number + 3]
        bare = {(v if kind == "mail" else re.sub("[ ()-]", "", v)).lower() for v in own}
        assert len(bare) == 1 and not bare & {v.lower() for v in values}
        for before, after in zip(values, own, strict=True):
            assert re.sub("[0-9]", "0", re.sub("[a-z]", "a", re.sub("[A-Z]", "A", before)))[:12] == (
                re.sub("[0-9]", "0", re.sub("[a-z]", "a", re.sub("[A-Z]", "A", after)))[:12]
            )
    assert all(m.startswith("+49") for m in made[:3])


def test_language_model_equals_plain_computation(spark):
    texts = ["a b a b c", "a b d", "b c a b", "The cat a b", None, "d d d e e f g h", "a b c", *ODD_TEXTS]
    model = language_model.fit_language_model(documents(spark, texts), "doc_id")
    split = [[*(t or "").encode().lower().split(), "end"] for t in texts]
    pairs = Counter(p for w in split for p in zip(["start", *w], w, strict=False))
    words, before = Counter(x for w in split for x in w), Counter(b for _, b in pairs)
    after = defaultdict(list)
    for (a, _), n in pairs.items():
        after[a].append(n)
    low, high = model.word_discounts, model.pair_discounts
    rest = sum(low[min(n, 3)] for n in before.values()) / len(pairs)

    def chance(a, b):
        single = max(before[b] - low[min(before[b], 3)], 0) / len(pairs) + rest / (len(words) + 1)
        if a not in after:
            return single
        taken = max(pairs[a, b] - high[min(pairs[a, b], 3)], 0)
        return (taken + sum(high[min(n, 3)] for n in after[a]) * single) / sum(after[a])

    asked = [*texts, "unseen words a b"]
    for row in language_model.score_texts(documents(spark, asked), model).collect():
        own = [*(asked[row.doc_id] or "").encode().lower().split(), "end"]
        expected = sum(math.log10(chance(a, b)) for a, b in zip(["start", *own], own, strict=False))
        assert row.score == pytest.approx(expected, rel=1e-9)
        assert (row.n_tokens, row.n_known) == (len(own), sum(w in words for w in own))


def test_quality_of_held_out_texts(spark):
    random = np.random.default_rng(3)
    words = "river stone garden window letter morning paper silver mountain village".split()
    good = [" ".join(random.choice(words, 60)) for _ in range(120)]
    bad = ["!! ".join(random.choice(words, 60)).upper() for _ in range(120)]
    docs = documents(spark, [*good, *bad, *ODD_TEXTS])
    labels = spark.createDataFrame([(i, int(i < 120)) for i in range(240) if i % 3], "doc_id long, quality int")
    model = quality.fit_quality(docs, labels, "doc_id", "text", "quality")
    score = {r.doc_id: r.score for r in quality.score_quality(docs, model).collect()}
    right = [(score[i] >= 0.5) == (i < 120) for i in range(0, 240, 3)]
    assert np.mean(right) > 0.95 and len(score) == 250 and all(0 <= s <= 1 for s in score.values())


def test_nearest_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(nearest, "QUERIES_PER_PIVOT", 3)
    monkeypatch.setattr(nearest, "CHUNK_ROWS", 70)
    random = np.random.default_rng(5)
    vectors = np.concatenate([random.normal(c, 0.2, (60, 6)) for c in (-2, 0, 3)]).tolist()
    vectors[7] = vectors[8] = vectors[9]
    rows = [*enumerate(vectors), (500, None), (501, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (502, [float("nan")] * 6)]
    table = nearest.whole_vectors(spark.createDataFrame(rows, "vec_id long, e array<double>"), "vec_id", "e")
    found = {tuple(r) for r in nearest.nearest_by_product(table, "id % 10 = 0", best=5).collect()}
    whole = np.floor(64 * np.array(vectors))
    expected = set()
    for query in range(0, 180, 10):
        ranked = sorted((-int(whole[query] @ v), i) for i, v in enumerate(whole) if i != query)[:5]
        expected |= {(query, rank, i, -score) for rank, (score, i) in enumerate(ranked, 1)}
    assert found == expected


def test_main_text_of_pages(spark):
    # Both pages are made up.
    article = "<article><h1>Title</h1><p>It is the <b>story</b> of a house &amp; its garden.<br>More</p><p>End.</p><div class='comments'><p>I like it and the house a lot</p></div></article>"
    page = f"<nav><a href=x>Home</a></nav><script>var a='</p>';</script><div class='ad'>Buy this and that</div>{article}<footer>All of the rights</footer>"
    plain = "<p><a href=x>Home</a></p><p>This is the text that was written for all of the people who live in this old town by the sea.</p><p>Short.</p>"
    pages = spark.createDataFrame([(1, page), (2, plain), (3, None), (4, "")], "page_id long, html string")
    found = {r.page_id: r.text for r in extraction.extract_main_text(pages).collect()}
    assert found[1] == "Title\nIt is the story of a house & its garden. More\nEnd."
    assert found[2].endswith("by the sea.\nShort.") and not found[2].startswith("Home")
    assert found[3] == found[4] == ""


def test_conversations_from_quotations(spark):
    # The messages are made up.
    rows = [
        (1, "t", 1, "Shall we meet?"),
        (2, "t", 2, "> Shall we  MEET?\nYes."),
        (3, "t", 3, "> > Shall we meet?\n> Yes.\nFine."),
        (4, "t", 4, "Something else"),
        (5, None, 1, None),
        (6, "u", 9, "> Shall we meet?\nUnrelated thread"),
    ]
    messages = spark.createDataFrame(rows, "id long, thread string, n int, text string")
    found = {r.id: (r.text, r.reply_to, r.n_quoted, r.conversation_id) for r in quotations.link_quotations(messages, "id", "thread", "n").collect()}
    assert found == {
        1: ("Shall we meet?", None, 0, 1),
        2: ("Yes.", 1, 1, 1),
        3: ("Fine.", 2, 2, 1),
        4: ("Something else", None, 0, 4),
        5: (None, None, 0, 5),
        6: ("Unrelated thread", None, 1, 6),
    }


def test_replies_to_repeated_lines_and_empty_messages(spark):
    # The messages are made up.
    rows = [
        (1, "deeper", 1, "Shall we meet?"),
        (2, "deeper", 2, None),
        (3, "deeper", 3, "> > Shall we meet?\nStill open."),
        (11, "repeated", 1, "Is it ready?\nYes."),
        (12, "repeated", 2, "Is it tested?"),
        (13, "repeated", 3, "> Is it tested?\nYes."),
        (14, "repeated", 4, "> Yes.\nGood."),
        (15, "repeated", 5, "Yes."),
        (21, "signature", 1, "The plan is done.\nAnn"),
        (22, "signature", 2, "The room is booked.\nAnn"),
        (23, "signature", 3, "> The plan is done.\n> Ann\nThank you."),
        (24, "signature", 4, "> The plan is done.\n> The room is booked.\nBoth are good."),
        (31, None, 1, "One"),
        (32, None, 1, "> One\nSame place in the order"),
        (33, None, 2, "> One\nLater"),
    ]
    messages = spark.createDataFrame(rows, "id long, thread string, n int, text string")
    found = {r.id: (r.reply_to, r.conversation_id) for r in quotations.link_quotations(messages, "id", "thread", "n").collect()}
    replies = {3: (1, 1), 13: (12, 12), 14: (13, 12), 23: (21, 21), 24: (22, 22), 33: (31, 31)}
    assert found == {row[0]: replies.get(row[0], (None, row[0])) for row in rows}


def test_text_after_many_unclosed_tags():
    # The pages are made up.
    text = "This is the text that was written for all of the people who live in this old town by the sea."
    for start, item, end in (("<select>", "<option>One", "</select>"), ("<nav><ul>", "<li>One", "</ul></nav>"), ("<nav>", "<div>One", "</nav>")):
        assert extraction.main_text(f"{start}{item * 500}{end}<p>{text}</p>") == text
    assert extraction.main_text(f"<ul><li class='share'>Share this<li>{text}</ul><p class='ad'>Buy this<p>{text}") == f"{text}\n{text}"
    assert extraction.main_text(f"<ul class='menu'><li><ul><li>{text}</ul><li>{text}</ul></b></div><p>{text}</p>") == text


def test_middling_blocks_follow_their_neighbours():
    # The pages are made up.
    good = "This is the text that was written for all of the people who live in this old town by the sea."
    open_ = "Fishermen repaired the harbour walls after heavy storms and sold fresh mackerel to visitors every morning."
    bad = "Copyright Example Press Limited, registered office Harbour Street, telephone enquiries weekdays only."
    words = extraction.WORD.findall(open_.lower())
    assert 0.15 < sum(w in extraction.STOP_WORDS for w in words) / len(words) < 0.28 and 70 < len(open_) < 200
    page = "".join(f"<p>{text}</p>" for text in (bad, open_, bad, open_, good, open_, good))
    assert extraction.main_text(page) == "\n".join([open_, good, open_, good])
