"""Personal data by form against Python's own matching, and terms that give it away. All data is made up."""

import random
import re

from roamlens.llm import privacy
from roamlens.llm.privacy import sanitise

SCHEMA = "doc_id long, text string, spans string, kind string"
FORMS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def expected(text):
    out = []
    for rank, (kind, form) in enumerate(FORMS.items()):
        for m in re.finditer(form, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            fine = {
                "email": True,
                "ip": all(int(p) <= 255 for p in m[0].split(".")) if kind == "ip" else False,
                "card": 14 <= len(digits) <= 19 and luhn(digits),
                "phone": 10 <= len(digits) <= 15,
            }[kind]
            if fine:
                out.append((m.start(), rank, kind, m.end()))
    return [(kind, start, end) for start, _, kind, end in sorted(out)]


def made_up_texts():
    rng = random.Random(4)
    bits = ["a@b.co", "x.y@mail-1.example.com", "@", ".", "-", " ", "é", "𝄞", "+1 (555) 010-4477", "+", "4111 1111 1111 1111", "4111-1111-1111-1112", "10.0.0.1", "300.1.2.3", "0255.000.1.2", "1.2", "7", "_", "\n", "Word", "(", "5500005555555559"]
    texts = ["".join(rng.choice(bits) for _ in range(rng.randint(1, 30))) for _ in range(400)]
    long = ["a" * 60_000, "a." * 20_000 + "@b", "1." * 20_000, "1 " * 20_000, "a@b" + ".c" * 20_000, "+1" + "(" * 20_000]
    return texts + long + [None, "", texts[0], texts[0]]


def test_forms_match_python(spark):
    texts = made_up_texts()
    rows = [(i % 390, text, "clash", "clash") for i, text in enumerate(texts)]
    found = sanitise(spark.createDataFrame(rows, SCHEMA)).collect()
    got = sorted((r.doc_id, r.text or "", [(s.kind, s.start, s.end) for s in r.spans if s.kind != "term"]) for r in found)
    assert got == sorted((i, text or "", expected(text)) for i, text, *_ in rows)


def test_terms_that_always_stand_next_to_an_entity_are_hidden(spark):
    rows = [(i, f"{i} call Zarquon +1 555 010 4477 today", None, None) for i in range(5)]
    rows += [(10 + i, f"we call people today {i}", None, None) for i in range(400)]
    found = {r.doc_id: r for r in sanitise(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found[3].sanitised == "3 call [term] [phone] today"
    assert found[12].sanitised == rows[7][1]


def test_terms_are_hidden_at_all_their_places(spark):
    """Names and numbers are made up. Zarquon stands far from one number, Quibble with another number in each text."""
    rows = [(i, f"Zarquon asks, as number {i} of many people do. Call +1 555 010 4477, says ZARQUON", None, None) for i in range(3)]
    rows += [(10 + i, f"Quibble: many people say number {i} is a{i}@b.example today", None, None) for i in range(3)]
    rows += [(20 + i, f"as many people do, call and say today what number {i} asks and says of b, a{i} is an example", None, None) for i in range(400)]
    found = {r.doc_id: r for r in sanitise(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found[2].sanitised == "[term] asks, as number 2 of many people do. Call [phone], says [term]"
    assert found[11].sanitised == "[term]: many people say number 1 is [email] today"
    assert found[25].sanitised == rows[11][1]


def test_other_words_are_dropped_before_the_shuffle(spark, monkeypatch):
    """Made-up texts. A text with more terms than ``_FEW`` gets the same places."""
    texts = spark.createDataFrame([("a", "İzmir, no\nİZMIR or 10.0.0.1"), ("b", "no"), ("c", None)], "text_key string, text string")
    terms = spark.createDataFrame([("a", "i̇zmir"), ("a", "0"), ("b", "no")], "text_key string, term string")
    entities = spark.createDataFrame([("a", 19, 27)], "text_key string, start long, end long")
    for few in (0, 100):
        monkeypatch.setattr(privacy, "_FEW", few)
        found = privacy.find_terms(texts, terms, entities)
        assert sorted(map(tuple, found.collect())) == [("a", 0, 5), ("a", 10, 15), ("b", 0, 2)]
    plan = privacy.find_terms(texts, terms, entities)._jdf.queryExecution().executedPlan().toString()
    by_term = re.search(r"Exchange hashpartitioning\(text_key#\d+, term#", plan).start()
    assert by_term < re.search("Filter .*may_be_term", plan).start() < plan.index("Generate")


def test_terms_of_repeated_and_missing_texts(spark):
    """Made-up rows: equal texts are hidden alike, and rows without a text stay as they are."""
    rows = [(i // 2, f"{'vwxyz'[i // 2]} call Zarquon +1 555 010 4477 or zarquon@b.example", None, None) for i in range(10)]
    rows += [(None, None, None, None), (7, "", None, None)] + [(10 + i, f"we call people today {i} or b example", None, None) for i in range(400)]
    found = sanitise(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(found) == len(rows)
    assert sorted(r.sanitised for r in found if r.text and "Zarquon" in r.text) == [f"{'vwxyz'[i // 2]} call [term] [phone] or [email]" for i in range(10)]
    assert sorted(("none" if r.text is None else r.sanitised, r.spans) for r in found if not r.text) == [("", []), ("none", [])]


def test_words_that_say_nothing_about_entities_stay(spark):
    """Made-up texts of common and rare words; every eighth also holds an address, whatever its words are."""
    pick = random.Random(6)
    words = [f"w{i}" for i in range(3_000)]
    rows = [(i, " ".join(pick.choices(words, k=20)) + (f" 10.0.{i % 250}.{i // 250}" if i % 8 == 0 else ""), None, None) for i in range(1_000)]
    found = sanitise(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sum(s.kind == "ip" for r in found for s in r.spans) == 125
    assert sum(s.kind == "term" for r in found for s in r.spans) == 0


def test_no_rows(spark):
    assert sanitise(spark.createDataFrame([], SCHEMA)).collect() == []
