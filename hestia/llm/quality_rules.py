"""Quality rules learned as an ordered list of threshold conjunctions.

Statistics of a text (lengths, symbols, repeats) are native expressions.
Sequential covering learns the list from labelled rows: a rule grows by the
threshold that gains most, loses the conditions that held-back rows don't
confirm, and its rows are set aside before the next rule grows. The finished
list is one conditional Spark expression, so it can be read and edited.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hestia.llm.text_columns import SPACE, split_words

SYMBOLS = "#*$%&|<>"
WINDOW = 5
MOST_ROWS = 20_000
MOST_RULES = 12
MOST_CONDITIONS = 4
CUTS = 32
LEAST_PRECISION = 0.97
LEAST_ROWS = 5
FEATURES = ("n_words", "mean_word", "symbol_share", "duplicate_line_share", "repeat_share", "distinct_share",
            "exclamation_share", "line_words")


def _repeated_words(hashes: Column) -> Column:
    """How many words lie in a window of five that stands in the text twice or more."""
    after = lambda array, k: F.slice(array, 1 + k, F.greatest(F.size(array) - k, F.lit(0)))

    def joined(left: Column, right: Column, k: int) -> Column:
        """A hash of each item of `left` with the one k places on in `right`."""
        return F.zip_with(F.slice(left, 1, F.greatest(F.size(right) - k, F.lit(0))), after(right, k), lambda a, b: F.xxhash64(a, b))

    bind = lambda value, use: F.transform(F.array(value), use)[0]
    pairs = lambda h: bind(joined(h, h, 1), lambda two: joined(joined(two, two, 2), h, WINDOW - 1))
    keyed = lambda windows: F.sort_array(F.transform(windows, lambda w, i: F.struct(w.alias("key"), i.alias("at"))))

    def repeats(ranked: Column) -> Column:
        equal = lambda w, i: F.coalesce(w["key"] == F.get(ranked, i)["key"], F.lit(False))
        return F.filter(ranked, lambda w, i: equal(w, i + 1) | equal(w, i - 1))

    state = F.struct(F.lit(0).alias("upto"), F.lit(0).alias("total"))
    covered = lambda places: F.aggregate(places, state, lambda s, p: F.struct(
        (p + WINDOW).alias("upto"), (s["total"] + p + WINDOW - F.greatest(p, s["upto"])).alias("total")), lambda s: s["total"])
    # Arrays are bound to names, or each use would compute them anew. Most texts repeat no window.
    return bind(pairs(hashes), lambda windows: F.when(F.size(F.array_distinct(windows)) == F.size(windows), 0).otherwise(
        covered(F.sort_array(F.transform(bind(keyed(windows), repeats), lambda w: w["at"])))))


def text_statistics(texts: DataFrame, text: str = "text") -> DataFrame:
    """Add the counts that rules are made of, as long columns.

    n_words, word_chars (code points in words), n_symbols, n_dup_lines (lines
    with a word that equal an earlier line), n_repeat_words (words in
    five-word windows found more than once), n_distinct_words,
    n_exclamations and n_lines. A null text counts as empty. Former columns of
    these names are replaced.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(whole, "\n"), lambda line: line.rlike(f"[^{SPACE}]"))

    def count(characters: str) -> Column:
        rest = whole
        for c in characters:
            rest = F.replace(rest, F.lit(c), F.lit(""))
        return F.length(whole) - F.length(rest)

    hashed = (texts.withColumn("_words", split_words(whole)).withColumn("_lines", lines)
              .withColumn("_hashes", F.transform("_words", lambda w: F.xxhash64(w))))
    columns = {
        "n_words": F.size("_hashes"), "word_chars": F.length(F.array_join("_words", "")),
        "n_symbols": count(SYMBOLS), "n_dup_lines": F.size("_lines") - F.size(F.array_distinct("_lines")),
        "n_repeat_words": _repeated_words(F.col("_hashes")), "n_distinct_words": F.size(F.array_distinct("_hashes")),
        "n_exclamations": count("!"), "n_lines": F.size("_lines")}
    return hashed.withColumns({k: v.cast("long") for k, v in columns.items()}).drop("_words", "_lines", "_hashes")


def rule_features() -> dict[str, Column]:
    """The ratios that thresholds are learned on, from columns of `text_statistics`."""
    per = lambda part, whole: F.coalesce(F.try_divide(F.col(part), F.col(whole)), F.lit(0.0))
    return dict(zip(FEATURES, (
        F.col("n_words").cast("double"), per("word_chars", "n_words"), per("n_symbols", "word_chars"),
        per("n_dup_lines", "n_lines"), per("n_repeat_words", "n_words"), per("n_distinct_words", "n_words"),
        per("n_exclamations", "n_words"), per("n_words", "n_lines"))))


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool
    cut: float

    def holds(self, row: tuple) -> bool:
        value = row[FEATURES.index(self.feature)]
        return value > self.cut if self.above else value <= self.cut

    def column(self) -> Column:
        value = rule_features()[self.feature]
        return value > self.cut if self.above else value <= self.cut

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.cut:.6g}"


def _covered(rule: list[Condition], rows: list[tuple]) -> tuple[int, int]:
    """Bad and good rows that meet every condition; a row ends with its label, 1 for bad."""
    met = [r[-1] for r in rows if all(c.holds(r) for c in rule)]
    return sum(met), len(met) - sum(met)


def _grow(rows: list[tuple]) -> list[Condition]:
    """Conditions added one by one, each the one with the highest information gain."""
    rule: list[Condition] = []
    while len(rule) < MOST_CONDITIONS:
        bad = sum(r[-1] for r in rows)
        if not bad or bad == len(rows):
            break
        before, best = math.log(bad / len(rows)), (0.0, None)
        for i, feature in enumerate(FEATURES):
            ranked = sorted((r[i], r[-1]) for r in rows)
            total, seen, step = [0], 0, max(1, bad // CUTS)
            for _, label in ranked:
                total.append(total[-1] + label)
            for at in range(1, len(ranked)):
                # A cut is tried after every few bad rows, and where good ones begin.
                if ranked[at][0] == ranked[at - 1][0] or total[at] - seen < step and ranked[at][1] == ranked[at - 1][1]:
                    continue
                seen = total[at]
                for above, hit, n in ((False, total[at], at), (True, bad - total[at], len(ranked) - at)):
                    if hit and (gain := hit * (math.log(hit / n) - before)) > best[0]:
                        best = (gain, Condition(feature, above, (ranked[at][0] + ranked[at - 1][0]) / 2))
        if best[1] is None:
            break
        rule.append(best[1])
        rows = [r for r in rows if best[1].holds(r)]
    return rule


def _prune(rule: list[Condition], rows: list[tuple]) -> list[Condition]:
    """The rule cut after the condition where held-back rows rate it best."""
    def worth(length: int) -> float:
        bad, good = _covered(rule[:length], rows)
        return (bad - good) / (bad + good) if bad + good else -1.0

    return rule[: max(range(1, len(rule) + 1), key=lambda n: (worth(n), n))] if rule else rule


def learn_rules(labelled: DataFrame, bad: str = "bad", most_rows: int = MOST_ROWS) -> list[list[Condition]]:
    """Rejecting rules, in order, from rows with text statistics and a 0/1 column `bad`.

    At most `most_rows` labelled rows, those with the lowest hash of their
    statistics, are brought together to learn from. Rows with a null label
    take no part. Without rows of both labels the list is empty.
    """
    features = rule_features()
    rows = labelled.where(F.col(bad).isNotNull()).select(*(c.alias(n) for n, c in features.items()), F.col(bad).cast("int"))
    rows = [tuple(r) for r in rows.orderBy(F.xxhash64(*FEATURES), *FEATURES, bad).limit(most_rows).collect()]
    grow, hold = [r for i, r in enumerate(rows) if i % 3], rows[::3]
    rules = []
    while len(rules) < MOST_RULES:
        rule = _prune(_grow(grow), hold)
        hit, missed = _covered(rule, grow + hold) if rule else (0, 0)
        if hit < LEAST_ROWS or hit < LEAST_PRECISION * (hit + missed):
            break
        rules.append(rule)
        grow, hold = ([r for r in part if not all(c.holds(r) for c in rule)] for part in (grow, hold))
    return rules


def first_rule(rules: list[list[Condition]]) -> Column:
    """The text of the first rule that a row meets; null if none does."""
    found = F.lit(None).cast("string")
    for rule in reversed(rules):
        met = rule[0].column()
        for condition in rule[1:]:
            met = met & condition.column()
        found = F.when(met, " and ".join(map(str, rule))).otherwise(found)
    return found
