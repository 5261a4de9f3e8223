"""Quality rules for documents, compiled from a table into one projection.

Each rule bounds one measure of a text, such as the symbols for a word or the
share of stop words. The table of rules becomes one Spark expression, so a text
is judged where it lies, without user functions and without a shuffle.

Words are runs without space, tab, line feed, vertical tab, form feed or
carriage return. A null or empty text has no words and fails. Equal rows are
judged alike, and each row on its own.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_BLANK = r"[\x20\x09-\x0D]+"
_SYMBOL = r"[#*$%&|<>]"
_WINDOW = 5
#: The most common words of English, German, French and Spanish.
STOP_WORDS = (
    "the of and to a in is that for it was with be as on at by this from are "
    "der die das und in den von zu mit sich auf für ist im dem nicht ein eine als auch "
    "de la le les et des un une du que est pour qui dans par pas au sur en ne "
    "el los las y se del por con no su para es al lo una como más o pero sus"
).split()


@dataclass(frozen=True)
class Rule:
    """A text passes if its measure is not below ``least`` and not above ``most``."""

    name: str
    measure: str
    least: float | None = None
    most: float | None = None


#: Measures that texts as a whole must have in any case.
BASE = (
    Rule("too_few_words", "n_words", least=10),
    Rule("repeated_runs", "repeated_share", most=0.2),
)
RULES = (
    Rule("word_length", "mean_word_chars", least=2.5, most=12),
    Rule("symbols", "symbols_per_word", most=0.1),
    Rule("few_letters", "lettered_share", least=0.7),
    Rule("few_stop_words", "stop_word_share", least=0.06),
    Rule("repeated_lines", "repeated_line_share", most=0.35),
    Rule("cut_lines", "cut_line_share", most=0.3),
)


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _repeated_words(words: Column) -> Column:
    """How many words lie in runs of five that the text holds more than once.

    Runs are known by a 64-bit hash. Where some are equal, they are sorted, so
    that equal ones are neighbours, and each repeated run adds the words up to
    the next one's start.
    """
    last = F.greatest(F.size(words) - _WINDOW + 1, F.lit(0))
    runs = F.transform(F.slice(words, F.lit(1), last), lambda w, i: F.xxhash64(w, *(F.get(words, i + k) for k in range(1, _WINDOW))))

    def starts(ordered: Column) -> Column:
        def near(i: Column, x: Column) -> Column:
            return F.coalesce(F.get(ordered, i)["hash"] == x["hash"], F.lit(False))

        return F.sort_array(F.transform(F.filter(ordered, lambda x, i: near(i - 1, x) | near(i + 1, x)), lambda x: x["at"]))

    def covered(at: Column) -> Column:
        steps = F.transform(at, lambda x, i: F.least(F.coalesce(F.get(at, i + 1) - x, F.lit(_WINDOW)), F.lit(_WINDOW)))
        return F.aggregate(steps, F.lit(0), lambda a, b: a + b)

    def total(hashes: Column) -> Column:
        ordered = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0)).otherwise(_let(_let(ordered, starts), covered))

    return _let(runs, total)


def measures(text: Column, stop_words: list[str] = STOP_WORDS) -> Column:
    """The counts of one text as a struct of longs."""
    text = F.coalesce(text, F.lit(""))

    def counts(words: Column) -> Column:
        found = {
            "n_words": F.size(words),
            "word_chars": F.char_length(F.array_join(words, "")),
            "n_repeat_words": _repeated_words(words),
            "n_stop_words": F.size(F.filter(words, lambda w: F.lower(F.btrim(w, F.lit(".,;:!?\"'()"))).isin(stop_words))),
            "n_lettered": F.size(F.filter(words, lambda w: w.rlike(r"\p{L}"))),
        }
        return F.struct(*(c.cast("long").alias(n) for n, c in found.items()))

    def lines(all_: Column) -> Column:
        found = {"n_lines": F.size(all_), "n_dup_lines": F.size(all_) - F.size(F.array_distinct(all_)), "n_cut_lines": F.size(F.filter(all_, lambda x: F.rtrim(x).endswith("...") | F.rtrim(x).endswith("…")))}
        return F.struct(*(c.cast("long").alias(n) for n, c in found.items()))

    return F.struct(
        _let(F.filter(F.split(text, _BLANK), lambda w: w != ""), counts).alias("words"),
        _let(F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")), lines).alias("lines"),
        (F.size(F.split(text, _SYMBOL, -1)) - 1).cast("long").alias("n_symbols"),
    )


def _failed(rules: tuple[Rule, ...], ratios: dict[str, Column]) -> list[Column]:
    """For each rule its name where the text breaks it, else null."""
    out = []
    for rule in rules:
        value = ratios[rule.measure]
        bounds = [value < F.lit(rule.least)] if rule.least is not None else []
        bounds += [value > F.lit(rule.most)] if rule.most is not None else []
        broken = bounds[0] if len(bounds) == 1 else bounds[0] | bounds[1]
        out.append(F.when(F.coalesce(broken, F.lit(False)), F.lit(rule.name)))
    return out


def judge(docs: DataFrame, text: str = "text", rules: tuple[Rule, ...] = RULES, stop_words: list[str] = STOP_WORDS) -> DataFrame:
    """Add to each document its counts, ``base_failed``, ``failed_rules`` and ``kept``; columns of these names are replaced."""
    added = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "failed_rules", "kept"]
    others = [c for c in docs.columns if c not in added or c == text]
    found = docs.select(F.struct(*others).alias("row"), measures(F.col(text), stop_words).alias("m"))
    words, lines, symbols = F.col("m.words"), F.col("m.lines"), F.col("m.n_symbols")
    n = words["n_words"]
    ratios = {
        "n_words": n,
        "repeated_share": F.try_divide(words["n_repeat_words"], n),
        "mean_word_chars": F.try_divide(words["word_chars"], n),
        "symbols_per_word": F.try_divide(symbols, n),
        "lettered_share": F.try_divide(words["n_lettered"], n),
        "stop_word_share": F.try_divide(words["n_stop_words"], n),
        "repeated_line_share": F.try_divide(lines["n_dup_lines"], lines["n_lines"]),
        "cut_line_share": F.try_divide(lines["n_cut_lines"], lines["n_lines"]),
    }
    # Whole numbers, as 0.2 has no exact double.
    base = (n < 10) | (100 * words["n_repeat_words"] > 20 * n)
    failed = F.array_compact(F.array(*_failed(BASE, ratios), *_failed(rules, ratios)))
    return found.select(
        *(F.col("row")[c].alias(c) for c in others if c not in added),
        n.alias("n_words"), words["word_chars"].alias("word_chars"), symbols.alias("n_symbols"), lines["n_dup_lines"].alias("n_dup_lines"), words["n_repeat_words"].alias("n_repeat_words"),
        base.alias("base_failed"), failed.alias("failed_rules"), (~base & (F.size(failed) == 0)).alias("kept"),
    )
