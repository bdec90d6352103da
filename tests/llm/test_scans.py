"""Spans of secrets and personal data, against plain searches.  All credentials,
addresses and numbers here are made up for the tests."""

import hashlib
import math
import random
import re

import pytest
from pyspark.sql import functions as F

from skylag.llm import personal_data, secrets
from skylag.llm.personal_data import personal_data_spans
from skylag.llm.secrets import find_secrets, guesses_log10, secret_spans
from skylag.llm.spans import span_summary


def summary(spans, kinds):
    spans = sorted(spans, key=lambda s: (s[1], kinds.index(s[0])))
    return ",".join(f"{k}:{a}:{b}" for k, a, b in spans)


def plain_secrets(text):
    assign = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
    return ([("assign", *m.span()) for m in assign.finditer(text) if len(m[2]) >= 6]
            + [("access", *m.span()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
            + [("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24])


def luhn(digits):
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def plain_personal_data(text):
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    return ([("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
            + [("ip", *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if all(int(p) <= 255 for p in m[0].split("."))]
            + [("card", *m.span()) for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text) if 14 <= len(digits(m)) <= 19 and luhn(digits(m))]
            + [("phone", *m.span()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 10 <= len(digits(m)) <= 15])


PIECES = ["token", "Password", "api_key", "apikey", "secret", ":", "=", " ", "'", '"', "abcdef", "x9", "AKIA", "ABCDEFGH12345678", "é", "🙂", "\n",
          "0123456789abcdef", "fade", "ſecret", "@", "mail", ".", "a.b", "com", "-", "+", "_", "1", "25", "255", "256", "007", "10.2.3.4", "(555)",
          "4242424242424242", "4111 1111 1111 1111", "+1 (555) 010-9999", "%"]


def made_up_texts(n=400):
    rng = random.Random(6)
    return [None, ""] + ["".join(rng.choices(PIECES, k=rng.randint(1, 40))) for _ in range(n)]


def check_summary(rows, texts, plain, kinds, more):
    for r in rows:
        want = plain(texts[r.doc_id] or "")
        assert r.base_sha256 == hashlib.sha256(summary(want, kinds).encode()).hexdigest(), texts[r.doc_id]
        assert [r[f"n_{k}"] for k in kinds] == [sum(s[0] == k for s in want) for k in kinds]
        listed = [tuple(s.split(":")) for s in r.spans.split(",") if s]
        assert [s for s in listed if s[0] != more] == [tuple(map(str, s)) for s in sorted(want, key=lambda s: (s[1], kinds.index(s[0])))]


def test_secret_formats_match_a_plain_search(documents):
    texts = made_up_texts()
    rows = secret_spans(documents(texts)).select("doc_id", *span_summary(F.col("found"), secrets.BASE_KINDS, [secrets.GUESSED_KIND])).collect()
    assert len(rows) == len(texts)
    check_summary(rows, texts, plain_secrets, secrets.BASE_KINDS, secrets.GUESSED_KIND)


def test_personal_data_formats_match_a_plain_search(documents):
    texts = made_up_texts()
    rows = personal_data_spans(documents(texts)).select("doc_id", *span_summary(F.col("found"), personal_data.BASE_KINDS, [personal_data.CONTEXT_KIND])).collect()
    assert len(rows) == len(texts)
    check_summary(rows, texts, plain_personal_data, personal_data.BASE_KINDS, personal_data.CONTEXT_KIND)


def test_very_long_texts_are_searched_whole(documents):
    texts = ["1" * 200_000, "a" * 200_000, "a@" + "b." * 20_000 + "c", "+1" + "-" * 100_000, " ".join(["10.0.0.1,"] * 50_000)]
    found = {r.doc_id: r.found for r in personal_data_spans(documents(texts)).collect()}
    assert [len(found[i]) for i in range(5)] == [0, 0, 1, 0, 50_000]
    assert tuple(found[2][0]) == ("email", 0, len(texts[2])) and max(s.end for s in found[4]) == len(texts[4]) - 1


@pytest.mark.parametrize("weak, strong", [
    ("changeme", "xq7vplaz"), ("password123", "pzxkvqw8r31"), ("20240131", "73905218"), ("aaaaaaaaaaaa", "ahwkqpzmvytr"),
    ("qwertyuiop", "qtwpeoriuy"), ("abcabcabc", "abcqzxhkw"), ("p4ssw0rd", "p9xsq7rz"),
])
def test_guessable_values_cost_less(weak, strong):
    assert guesses_log10(weak) < 6 < guesses_log10(strong)


def test_segmentation_is_the_cheapest_one():
    assert guesses_log10("") == 0
    joined = guesses_log10("dragon1999")
    assert joined == pytest.approx(guesses_log10("dragon") + guesses_log10("1999"))
    assert guesses_log10("z" * 100_000) < 7


def test_only_strong_credentials_are_added():
    text = "pwd: changeme\nbearer = qZ8$kfLw!9xTr2\nauth: passwordpassword"
    found = find_secrets(text)
    assert [(k, text[a:b]) for k, a, b, _ in found] == [("credential", "qZ8$kfLw!9xTr2")]


@pytest.mark.parametrize("text, value", [
    ('password = "sunshine$9fK2!xQz7"', "sunshine$9fK2!xQz7"), ("secret: sunshine$9fK2!xQz7\n", "sunshine$9fK2!xQz7"),
    ("{'token':'sunshine\"9fK2!xQz7','n':1}", 'sunshine"9fK2!xQz7'), ("token=sunshineü9fK2!xQz7 ", "sunshineü9fK2!xQz7"),
    ('{"password":"xK9qLw2ZpR7v","n":1}', None), ("(token=xK9qLw2ZpR7v).", None), ('token=abcdef {"pwd":"abc","id":"xK9qLw2ZpR7v"}', None), ('"token=xK9qLw2ZpR7v"', None),
])
def test_credentials_are_whole_behind_base_characters(text, value):
    # Made-up credentials.
    found = find_secrets(text)
    assert [k for k, *_ in found][:1] == ["assign"]
    assert [(text[a:b], g) for k, a, b, g in found if k == secrets.GUESSED_KIND] == ([(value, guesses_log10(value))] if value else [])


def test_contexts_of_known_entities_reveal_other_identifiers(documents):
    known = [f"Please write to person{i}@mail.example.com today" for i in range(12)]
    unseen = ["They write to AB-778899-Z now", "Build of version 778899 is out", "Nothing to see"]
    rows = personal_data_spans(documents(known + unseen)).collect()
    more = {r.doc_id: [(s.kind, s.start, s.end) for s in r.found if s.kind == personal_data.CONTEXT_KIND] for r in rows}
    assert more.pop(12) == [("identifier", 14, 25)]
    assert not any(more.values())
    assert personal_data_spans(documents([]).limit(0)).count() == 0
    assert secret_spans(documents([]).limit(0)).count() == 0


def identifiers(rows, texts):
    return {r.doc_id: [texts[r.doc_id][s.start:s.end] for s in sorted(r.found, key=lambda s: s.start) if s.kind == personal_data.CONTEXT_KIND]
            for r in rows if any(s.kind == personal_data.CONTEXT_KIND for s in r.found)}


@pytest.mark.parametrize("known", [
    [f"You can reach me under +1 (555) 010-99{i} today" for i in range(10, 18)],
    [f"You can reach me under 4111 1111 1111 {n} today" for n in range(1000, 1100) if luhn(f"411111111111{n}")],
    [f"You can reach me under {name}@mail.example.com today" for name in ("ann", "bob", "cleo", "dan", "eve", "fay")],
])
def test_entities_of_every_format_teach_their_contexts(documents, known):
    # Made-up numbers and addresses; they differ only after their first word, or have no digit.
    texts = known + ["Then reach me under AB-778899-Z now"]
    assert identifiers(personal_data_spans(documents(texts)).collect(), texts) == {len(known): ["AB-778899-Z"]}


def test_single_words_and_records_give_contexts(documents):
    # Made-up records.
    known = [f"Contact: {name}@mail.example.com" for name in ("ann", "bob", "cleo", "dan", "eve", "fay", "gus", "hal", "ida", "jo")]
    texts = known + ["Contact: 12345678", "Count: 12345678x Contact: X1234567 Total: 123-45-6789"]
    assert identifiers(personal_data_spans(documents(texts)).collect(), texts) == {10: ["12345678"], 11: ["X1234567"]}


def test_long_values_and_many_credentials():
    # Made-up credentials.  A long value is cut only where that makes it cheaper.
    value = "".join(random.Random(1).choices("kV9xQ2mZ%", k=160_000))
    parts = guesses_log10(value[:100_000]) + guesses_log10(value[100_000:])
    assert parts - 10 < guesses_log10(value) <= parts + 1e-6
    text = "token=abcdef pwd=xK9qLw2ZpR7v " * 3000
    kinds = [kind for kind, *_ in find_secrets(text)]
    assert kinds.count("assign") == kinds.count(secrets.GUESSED_KIND) == 3000


def test_rows_that_share_a_doc_id_keep_their_own_spans(documents):
    known = [f"record holder mail user{i}@mail.example" for i in range(12)]  # made-up addresses
    texts = known + ["record holder mail X1234567 and more", "short", " ".join(f"{i}," for i in range(3000))]
    found = personal_data_spans(documents(texts, ids=[*range(12), 20, 20, 20])).where("doc_id = 20").collect()
    assert sorted([(s.kind, s.start, s.end) for s in r.found] for r in found) == [[], [], [("identifier", 19, 27)]]


def plain_guesses(value, ranks):
    """The cheapest of all cuts, each part costed for itself."""
    def character(c):
        return math.log10(10 if c.isdigit() else 26 if c.isalpha() else 33)

    def cost(part):
        costs = [sum(map(character, part))]
        if part.lower() in ranks and len(part) >= 3:
            costs.append(math.log10(ranks[part.lower()] * (1 if part.islower() else 2)))
        for size in (1, 2, 3, 4):
            times = len(part) // size
            if times >= 2 and len(part) >= 3 and part == part[:size] * times:
                costs.append(sum(map(character, part[:size])) + math.log10(times))
        return min(costs)

    best = [0.0]
    for end in range(1, len(value) + 1):
        best.append(min(best[start] + cost(value[start:end]) for start in range(end)))
    return best[-1]


def test_the_cheapest_cut_equals_trying_all():
    rng = random.Random(12)
    ranks = secrets.word_ranks(["elephant", "giraffe", "zum"])
    for _ in range(300):
        # Made-up values without digits in a row, walks or letters that stand for others.
        value = "".join(rng.choices(["elephant", "Giraffe", "zum", "n", "z", "K", "%", "uu"], k=rng.randint(1, 7)))
        assert guesses_log10(value, ranks) == pytest.approx(plain_guesses(value, ranks)), value


def test_common_words_and_addresses_are_no_secrets(documents):
    docs = documents(["elephant giraffe elephant"] * 3 + ["pwd: elephantgiraffe", "auth: https://mail.example/login", "pwd: zq8vkx2mwp7r", "pwd=" + "z" * 150_000])
    common = secrets.common_words(docs, 3)
    assert common == ["elephant", "giraffe", "pwd"] and secrets.common_words(docs, 0) == []
    found = {r.doc_id: [s.kind for s in r.found] for r in secret_spans(docs, common=common).collect()}
    assert [found[i] for i in (3, 4, 5, 6)] == [[], [], ["credential"], []]
