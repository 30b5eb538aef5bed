"""Personal data in texts, and the words around it that give it away.

Protected entities are e-mail addresses, IP addresses, card numbers and phone numbers, found by their form.
Any other word of a text may reveal its entities even when they are hidden. How strongly it does so is
estimated from the whole corpus: the pointwise mutual information of term and entity, as a share of the
information that the entity carries. Most entities stand in one text only, which tells nothing about them, so
terms are also held against each kind of entity. Terms above a threshold are hidden wherever they stand in the
texts that hold the entity.

Only built-in functions are used. Texts are reduced to their findings before anything is shuffled, and equal
texts are looked at once, with their number as weight.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roamlens.config import materialize
from roamlens.llm.rules import bind

#: Forms of the protected entities, in the order in which equal starts are listed. Repeats are possessive where
#: nothing could be won by giving back, so that long runs take linear time.
FORMS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: A character without which a form cannot occur.
NEEDS = {"email": "@", "ip": ".", "phone": "+"}
TERM = "term"
KINDS = (*FORMS, TERM)

#: Letters, their marks and digits make words; every word of a text may be a term.
_WORD, _BETWEEN = r"[\p{L}\p{M}\p{N}]++", r"[^\p{L}\p{M}\p{N}]++"
#: Terms in more than this share of all rows are few enough to be sent to every task.
_COMMON = 0.01
#: A term is revealing by mere chance in at most one of so many corpora.
_CHANCE = 100
#: The words of a text are held against its terms before they are shuffled if it has no more terms than this.
_FEW = 100


def _luhn(digits: Column) -> Column:
    """Whether the weighted digit sum of a card number is a multiple of ten."""
    weighed = F.transform(F.split(F.reverse(digits), "(?!^)(?!$)"), lambda d, i: d.cast("int") * (1 + i % 2))
    return F.aggregate(weighed, F.lit(0), lambda total, x: total + F.when(x > 9, x - 9).otherwise(x)) % 10 == 0


def _valid(kind: Column, match: Column) -> Column:
    """Whether a string of the right form is an entity: address parts up to 255, and numbers of digits."""
    digits = F.regexp_replace(match, "[^0-9]", "")
    parts = F.transform(F.split(match, r"\."), lambda part: F.ltrim(part, F.lit("0")))
    small = F.forall(parts, lambda part: (F.length(part) < 3) | ((F.length(part) == 3) & (part <= "255")))
    card = F.when(F.length(digits).between(14, 19), _luhn(digits)).otherwise(False)
    return F.when(kind == "ip", small).when(kind == "card", card).when(kind == "phone", F.length(digits).between(10, 15)).otherwise(True)


def _candidates(text: Column, kind: str) -> Column:
    """All strings of a form, each with the length of the text since the one before."""
    form = FORMS[kind]

    def with_gaps(matches: Column) -> Column:
        row = lambda pieces: F.transform(
            matches,
            lambda match, i: F.struct(
                F.lit(kind).alias("kind"),
                i.alias("i"),
                F.length(F.get(pieces, i)).cast("long").alias("gap"),
                match.alias("match"),
            ),
        )
        return F.when(F.size(matches) > 0, bind(F.split(text, form, -1), row))

    found = bind(F.regexp_extract_all(text, F.lit(form), F.lit(0)), with_gaps)
    return F.when(F.contains(text, F.lit(NEEDS[kind])), found) if kind in NEEDS else found


def texts_with_entities(docs: DataFrame) -> DataFrame:
    """The distinct texts of ``docs`` (``text_key``, ``text``) that hold entities.

    Returns ``text_key``, ``text``, ``copies`` (rows with this text) and ``found``, all strings of a form.
    """
    none = F.array().cast("array<struct<kind: string, i: int, gap: bigint, match: string>>")
    every = F.concat(*(F.coalesce(_candidates(F.col("text"), kind), none) for kind in FORMS))
    found = bind(every, lambda x: F.when(F.exists(x, lambda one: _valid(one["kind"], one["match"])), x))
    texts = docs.select("text_key", "text", found.alias("found")).filter("found is not null")
    return texts.groupBy("text_key").agg(F.any_value("text").alias("text"), F.count("*").alias("copies"), F.any_value("found").alias("found"))


def _with_ends(rows: DataFrame, match: str, *keys: str) -> DataFrame:
    """Adds ``start`` and ``end`` of each match from the gaps between them, which ``i`` puts in order."""
    before = Window.partitionBy(*keys).orderBy("i").rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumn("end", F.sum(F.col("gap") + F.length(match)).over(before))
    return rows.withColumn("start", F.col("end") - F.length(match))


def find_entities(texts: DataFrame) -> DataFrame:
    """Entities of ``texts_with_entities``: ``text_key``, ``copies``, ``kind``, ``start``, ``end`` (exclusive), ``match``."""
    rows = _with_ends(texts.select("text_key", "copies", F.inline("found")), "match", "text_key", "kind")
    return rows.filter(_valid(F.col("kind"), F.col("match"))).select("text_key", "copies", "kind", "start", "end", "match")


def _terms(text: str) -> Column:
    """The distinct words of a text in lower case."""
    return F.array_remove(F.array_distinct(F.transform(F.split(text, _BETWEEN), F.lower)), "")


def _subjects(entities: DataFrame, min_texts: int) -> DataFrame:
    """What terms may reveal, by text: an array of ``subject`` and ``holders``, the rows that hold it.

    Subjects are entities and kinds of entities. Those that stand in the same texts have the same statistics and are
    one subject, so a long list of addresses costs no more than one of them.
    """

    def counted(entity: Column, hint) -> DataFrame:
        own = entities.select("text_key", "copies", entity.alias("entity")).distinct()
        same = own.groupBy("entity").agg(F.bit_xor(F.xxhash64("text_key")).alias("subject"), F.sum("copies").alias("holders"), F.count("*").alias("texts"))
        return own.join(hint(same.filter(F.col("texts") >= min_texts)), "entity").select("text_key", "subject", "holders")

    each = counted(F.xxhash64("kind", F.lower("match")), lambda x: x).unionByName(counted(F.col("kind"), F.broadcast))
    return each.groupBy("text_key").agg(F.collect_set(F.struct("subject", "holders")).alias("subjects"))


def revealing_terms(texts: DataFrame, entities: DataFrame, docs: DataFrame, threshold: float, min_texts: int) -> DataFrame:
    """The terms that reveal an entity of their text, or that there is one of its kind: ``text_key`` and ``term``.

    The disclosure of e by term t is PMI(t; e) / I(e) = log(P(e | t) / P(e)) / -log P(e), where P(e | t) is the
    share of the rows with t that hold e, and P(e) the share of all rows that hold e. Pairs seen in fewer than
    ``min_texts`` different texts tell nothing and are left out. So are pairs that chance explains: with as many
    words as the corpus has, less than one in ``_CHANCE`` corpora may hold such a pair if words and entities are independent.
    """
    n_docs = docs.count()
    words = materialize(docs.select(F.explode(_terms("text")).alias("term")).groupBy("term").agg(F.count("*").alias("places")), "term-counts")
    common = F.broadcast(words.filter(F.col("places") > _COMMON * n_docs))
    # P(e | t) is at most holders / places, so a common term cannot reveal a rare entity.
    may_reveal = lambda s: F.col("places").isNull() | (F.col("places") / n_docs <= F.pow(s["holders"] / n_docs, F.lit(threshold)))
    near = texts.join(_subjects(entities, min_texts), "text_key").select("text_key", "copies", "subjects", F.explode(_terms("text")).alias("term"))
    near = near.join(common, "term", "left").select("text_key", "copies", "term", F.filter("subjects", may_reveal).alias("subjects"))
    near = materialize(near.filter(F.size("subjects") > 0), "terms-by-text")

    pairs = near.select("copies", "term", F.inline("subjects")).groupBy("subject", "holders", "term").agg(F.sum("copies").alias("together"), F.count("*").alias("texts")).filter(F.col("texts") >= min_texts)
    information = -F.log(F.col("holders") / n_docs)
    disclosure = 1 + F.log(F.col("together") / F.col("places")) / information
    # The Chernoff bound on a term's share of rows with the entity; equal texts count once.
    share, expected = F.least(F.col("together") / F.col("places"), F.lit(1.0)), F.col("holders") / n_docs
    apart = share * F.log(share / expected) + F.when(share < 1, (1 - share) * F.log((1 - share) / (1 - expected))).otherwise(0.0)
    evidence = F.col("places") * F.col("texts") / F.col("together") * apart
    sure = evidence >= math.log(_CHANCE * max(words.count(), 1))
    # A term in fewer rows than min_texts has no pairs.
    revealing = pairs.join(words.filter(F.col("places") >= min_texts), "term").filter((information > 0) & (disclosure >= threshold) & sure)
    # This table grows with the corpus, so it is not broadcast. It is written first, so that the join can split a term with very many texts.
    revealing = materialize(revealing.groupBy("term").agg(F.collect_set("subject").alias("revealed")), "revealed-subjects").hint("merge")
    found = near.select("text_key", "term", F.col("subjects.subject").alias("subjects")).join(revealing, "term")
    return found.filter(F.arrays_overlap("subjects", "revealed")).select("text_key", "term")


def find_terms(texts: DataFrame, terms: DataFrame, entities: DataFrame) -> DataFrame:
    """All places of the ``terms`` of each text outside its entities: ``text_key``, ``start`` and ``end``."""
    may_be_term = lambda word: (F.size("own") > _FEW) | F.array_contains("own", F.lower(word))
    row = lambda gaps: F.transform(
        F.regexp_extract_all("text", F.lit(_WORD), F.lit(0)),
        lambda word, i: F.struct(i.alias("i"), F.length(F.get(gaps, i)).cast("long").alias("gap"), word.alias("word"), may_be_term(word).alias("may_be_term")),
    )
    own = terms.groupBy("text_key").agg(F.collect_list("term").alias("own"))
    words = texts.join(own, "text_key").select("text_key", F.inline(bind(F.split("text", _WORD, -1), row)))
    places = _with_ends(words, "word", "text_key").filter("may_be_term").withColumn("term", F.lower("word")).join(terms, ["text_key", "term"], "left_semi")
    every = places.select("text_key", "start", "end", F.lit(True).alias("is_term")).unionByName(entities.select("text_key", "start", "end", F.lit(False).alias("is_term")))
    # Both windows look back, the second in reverse order: looking ahead takes quadratic time.
    so_far = lambda order: Window.partitionBy("text_key").orderBy(order).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    entity = lambda column: F.when(~F.col("is_term"), F.col(column))
    last, following = F.max(entity("end")).over(so_far(F.asc("start"))), F.min(entity("start")).over(so_far(F.desc("start")))
    free = every.withColumns({"last": last, "following": following}).filter("is_term and start >= coalesce(last, 0) and end <= coalesce(following, end)")
    return free.select("text_key", "start", "end")


def _hidden(text: Column, spans: Column) -> Column:
    """The text with a label in place of each span; spans that overlap share the label of the first."""
    start = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast("array<string>").alias("parts"))

    def step(done: Column, span: Column) -> Column:
        parts = F.concat(done["parts"], F.array(F.substring(text, done["at"].cast("int") + 1, (span["start"] - done["at"]).cast("int")), F.concat(F.lit("["), span["kind"], F.lit("]"))))
        return F.struct(F.greatest(done["at"], span["end"]).alias("at"), F.when(span["start"] >= done["at"], parts).otherwise(done["parts"]).alias("parts"))

    finish = lambda done: F.concat(F.array_join(done["parts"], ""), F.substring(text, done["at"].cast("int") + 1, 2**31 - 1))
    return F.when(F.size(spans) > 0, F.aggregate(spans, start, step, finish)).otherwise(text)


def sanitise(docs: DataFrame, threshold: float = 0.9, min_texts: int = 2) -> DataFrame:
    """Find and hide personal data in every text of ``docs`` (any columns, ``text`` among them).

    Adds ``spans``, an array of ``start``, ``rank`` (place in ``KINDS``), ``kind`` and ``end`` in order, with offsets
    in characters, and ``sanitised``, the text with a label in place of each span. Spans of kind ``term`` are
    words that carry at least ``threshold`` of the information about an entity of their text, or about there being
    one of its kind, as seen in ``min_texts`` different texts; all other kinds are found by form alone. A missing text has no spans and stays missing. New columns replace those of their names.
    """
    docs = docs.drop("spans", "sanitised", "text_key").withColumn("text_key", F.md5(F.coalesce("text", F.lit("")).cast("binary")))
    texts = materialize(texts_with_entities(docs), "texts-with-entities")
    entities = materialize(find_entities(texts), "entities")
    terms = materialize(revealing_terms(texts, entities, docs, threshold, min_texts), "revealing-terms")
    terms = find_terms(texts, terms, entities).withColumn("kind", F.lit(TERM))
    every = entities.select("text_key", "start", "end", "kind").unionByName(terms).distinct()
    rank = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind")).cast("int")
    spans = every.groupBy("text_key").agg(F.sort_array(F.collect_list(F.struct("start", rank.alias("rank"), "kind", "end"))).alias("spans"))
    none = F.array().cast(spans.schema["spans"].dataType)
    marked = docs.join(spans, "text_key", "left").drop("text_key").withColumn("spans", F.coalesce("spans", none))
    return marked.withColumn("sanitised", _hidden(F.col("text"), F.col("spans")))
