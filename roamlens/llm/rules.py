"""Quality rules: a table of thresholds on text ratios, compiled into one projection of built-in functions."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]"
SYMBOLS = "#*$%&|<>"

#: Very common words of English, German, French and Spanish; running text holds some of them.
STOP_WORDS = """
the of and to in a is that for it was with as on be at by this are from
der die das und ist zu den mit von nicht ein eine sich auf
le la les et des est du une dans que pour qui sur
el los las y del se un por con para es no
""".split()


@dataclass(frozen=True)
class Rule:
    """A text passes if ``ratio``, a name in ``RATIOS``, lies from ``least`` to ``most``."""

    ratio: str
    least: float | None = None
    most: float | None = None


#: Counts are those of ``measures``; each ratio is 0 for a text without words.
RATIOS = {
    "chars_per_word": "word_chars / greatest(n_words, 1)",
    "symbols_per_word": "n_symbols / greatest(n_words, 1)",
    "stop_word_share": "n_stop_words / greatest(n_words, 1)",
    "repeated_line_share": "n_dup_lines / greatest(n_lines, 1)",
    "repeated_word_share": "n_repeat_words / greatest(n_words, 1)",
    "n_words": "n_words",
}

BASE_RULES = (Rule("n_words", least=50), Rule("repeated_word_share", most=0.5))
RULES = (
    Rule("chars_per_word", least=2, most=15),
    Rule("symbols_per_word", most=0.1),
    Rule("stop_word_share", least=0.02),
    Rule("repeated_line_share", most=0.5),
)


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def _repeat_words(words: Column, size: int = 3) -> Column:
    """How many words lie in runs of ``size`` words that are found twice or more."""
    starts = F.when(F.size(words) >= size, F.sequence(F.lit(0), F.size(words) - size)).otherwise(F.array().cast("array<int>"))
    runs = F.transform(starts, lambda i: F.xxhash64(*(F.get(words, i + k) for k in range(size))))

    def count(runs: Column) -> Column:
        pairs = F.sort_array(F.transform(runs, lambda run, i: F.struct(run.alias("run"), i.alias("at"))))
        same = lambda x, y: F.get(x, y)["run"].eqNullSafe
        twice = bind(pairs, lambda p: F.filter(p, lambda x, k: same(p, k - 1)(x["run"]) | same(p, k + 1)(x["run"])))
        places = F.sort_array(F.transform(twice, lambda x: x["at"]))
        # A run adds the words up to the next run, or all of its own.
        own = bind(places, lambda p: F.transform(p, lambda x, k: F.coalesce(F.least(F.lit(size), F.get(p, k + 1) - x), F.lit(size))))
        return F.aggregate(own, F.lit(0), lambda total, n: total + n)

    return bind(runs, lambda r: F.when(F.size(F.array_distinct(r)) == F.size(r), 0).otherwise(count(r)))


def measures(text: Column) -> dict[str, Column]:
    """Counts of a text by name. A word is a run of characters other than space and 0x09-0x0D."""
    words = F.array_remove(F.split(text, SPACE + "+"), "")
    lines = F.filter(F.split(text, "\n"), lambda line: F.length(F.btrim(line, F.lit(" \t\n\x0b\x0c\r"))) > 0)
    counted = bind(
        words,
        lambda w: F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
            F.size(F.filter(w, lambda x: x.isin(STOP_WORDS))).cast("long").alias("n_stop_words"),
            _repeat_words(w).cast("long").alias("n_repeat_words"),
        ),
    )
    lined = bind(lines, lambda x: F.struct(F.size(x).cast("long").alias("n_lines"), (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines")))
    symbols = F.length(text) - F.length(F.translate(text, SYMBOLS, ""))
    return {"_words": counted, "_lines": lined, "n_symbols": symbols.cast("long")}


def passes(rules: tuple[Rule, ...]) -> Column:
    """One condition for a whole table of rules over the columns of counts."""
    out = F.lit(True)
    for rule in rules:
        value = F.expr(RATIOS[rule.ratio])
        out &= (value >= rule.least if rule.least is not None else F.lit(True)) & (value <= rule.most if rule.most is not None else F.lit(True))
    return out


def apply_rules(docs: DataFrame, rules: tuple[Rule, ...] = RULES, base_rules: tuple[Rule, ...] = BASE_RULES) -> DataFrame:
    """Judge every text of ``docs`` (any columns, ``text`` among them) by ``base_rules`` and then ``rules``.

    Adds the counts ``n_words``, ``word_chars`` (characters in words), ``n_symbols``, ``n_dup_lines`` (lines
    with a word that equal an earlier line), ``n_lines`` (with a word), ``n_stop_words`` and
    ``n_repeat_words`` (words in three-word runs found twice or more), ``base_failed`` and ``kept``; they
    replace columns of these names. A missing text counts as empty, has 0 everywhere and fails.
    """
    counted = docs.withColumns(measures(F.coalesce("text", F.lit(""))))
    names = {"_words": ("n_words", "word_chars", "n_stop_words", "n_repeat_words"), "_lines": ("n_lines", "n_dup_lines")}
    counted = counted.withColumns({name: F.col(group)[name] for group, own in names.items() for name in own}).drop(*names)
    return counted.withColumn("base_failed", ~passes(base_rules)).withColumn("kept", ~F.col("base_failed") & passes(rules))
