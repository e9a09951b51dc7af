"""Quality rules: text statistics and a decision list learned from labelled texts.

The statistics are built-in Spark functions over whole texts. The rules are
found by sequential covering: grow a conjunction of thresholds that picks out
poor texts, prune it on texts set aside, keep it if it still holds there, and go
on with the texts it doesn't cover. The result is an ordered list of readable
conditions, applied as one Spark expression.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pvfleet.llm.staging import staged

SPACE = r"[\x20\x09-\x0D]+"
MIN_WORDS, MAX_REPEAT_PERCENT = 50, 50

#: Labelled texts, chosen by hash, that rules are learned from.
SAMPLE = 20_000
#: Threshold candidates of each measure, rules in a list, and conditions in a rule.
CUTS, RULES, CONDITIONS = 15, 12, 4
#: A rule must be right this often, and cover this many poor texts, on the texts set aside.
PRECISION, COVER = 0.95, 3

#: What conditions are about, as shares so that text length doesn't matter.
MEASURES = {
    "mean_word": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "repeated_share": ("n_repeat_words", "n_words"),
    "duplicate_lines": ("n_dup_lines", "n_lines"),
    "capital_share": ("n_capitals", "word_chars"),
    "distinct_share": ("n_distinct", "n_words"),
}

#: A condition: measure, whether it must be above the threshold, and the threshold.
Condition = tuple[str, bool, float]
Rule = list[Condition]


def repeated_words(words: Column) -> Column:
    """Words that lie in a three-word window which occurs twice or more in the text."""
    hashes = F.transform(words, lambda w: F.xxhash64(w))

    def windows(h: Column) -> Column:
        return F.transform(F.slice(h, 1, F.greatest(F.size(h) - 2, F.lit(0))), lambda x, i: F.xxhash64(x, h[i + 1], h[i + 2]))

    def places(w: Column) -> Column:
        ordered = F.sort_array(F.transform(w, lambda x, i: F.struct(x.alias("x"), i.alias("i"))))
        return _let(ordered, lambda o: F.sort_array(F.transform(
            F.filter(o, lambda s, k: (s.x == F.get(o, k - 1).x) | (s.x == F.get(o, k + 1).x)), lambda s: s.i
        )))

    def covered(p: Column) -> Column:
        gaps = F.transform(p, lambda i, k: F.least(F.coalesce(F.get(p, k + 1) - i, F.lit(3)), F.lit(3)))
        return F.aggregate(gaps, F.lit(0), lambda total, gap: total + gap)

    # Most texts repeat no window, and then nothing needs to be sorted.
    return _let(_let(hashes, windows), lambda w: F.when(F.size(F.array_distinct(w)) == F.size(w), F.lit(0)).otherwise(_let(places(w), covered)))


def _let(value: Column, use) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def text_statistics(docs: DataFrame, text_col: str, keep: list[Column]) -> DataFrame:
    """The columns ``keep`` and the counts that rules are about, over whole texts; a null text counts as empty."""
    text = F.coalesce(F.col(f"`{text_col}`").cast("string"), F.lit(""))
    split = docs.select(
        *keep,
        text.alias("text"),
        F.filter(F.split(text, SPACE), lambda w: w != "").alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("lines"),
    )
    kept = split.columns[: len(keep)]
    return split.select(
        *[F.col(f"`{c}`") for c in kept],
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace("text", r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        repeated_words(F.col("words")).cast("long").alias("n_repeat_words"),
        F.size("lines").cast("long").alias("n_lines"),
        F.length(F.regexp_replace("text", r"[^\p{Lu}]+", "")).cast("long").alias("n_capitals"),
        F.size(F.array_distinct("words")).cast("long").alias("n_distinct"),
    )


def _measure(name: str) -> Column:
    part, whole = MEASURES[name]
    return F.coalesce(F.try_divide(F.col(part), F.col(whole)), F.lit(0.0))


def learn_rules(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality"
) -> list[Rule]:
    """Ordered rules that pick out texts labelled 0, from up to ``SAMPLE`` labelled texts.

    Rows without a label are left out. The driver receives counts of texts by
    binned measures, never texts. Without poor examples there are no rules.
    """
    key, label = F.col(f"`{id_col}`"), F.col(f"`{label_col}`")
    chosen = labels.where(label.isNotNull() & key.isNotNull()).select(key.alias("key"), (label == 0).cast("int").alias("poor"))
    chosen = chosen.orderBy(F.xxhash64("key"), "poor").limit(SAMPLE)
    texts = docs.select(key.alias("key"), F.col(f"`{text_col}`").alias("text"))
    # At most SAMPLE ids and labels are broadcast.
    texts = texts.join(F.broadcast(chosen), "key")
    stats = text_statistics(texts, "text", [F.col("poor"), (F.pmod(F.xxhash64("key", F.lit(5)), F.lit(3)) == 0).alias("aside")])
    stats = stats.where(~base_failed())
    stats = staged(stats.select("poor", "aside", *[_measure(m).alias(m) for m in MEASURES]), "quality-measures")
    shares = [k / (CUTS + 1) for k in range(1, CUTS + 1)]
    # Cuts of either label, so that a rare kind of poor text has its own.
    found = stats.groupBy("poor").agg(*[F.percentile_approx(m, shares, 1000).alias(m) for m in MEASURES]).collect()
    cuts = {m: sorted({float(c) for row in found for c in row[m] or ()}) for m in MEASURES}
    binned = [sum((F.col(m) > c).cast("int") for c in cuts[m]) if cuts[m] else F.lit(0) for m in MEASURES]
    cells = stats.groupBy("aside", "poor", *[b.alias(m) for b, m in zip(binned, MEASURES)]).count().collect()
    grow = [(tuple(r)[2:-1], r["poor"], r["count"]) for r in cells if not r["aside"]]
    aside = [(tuple(r)[2:-1], r["poor"], r["count"]) for r in cells if r["aside"]]
    names = list(MEASURES)
    rules = [[(names[m], above, cuts[names[m]][c]) for m, above, c in rule] for rule in cover(grow, aside)]
    return _centred(stats, rules)


def _centred(stats: DataFrame, rules: list[Rule]) -> list[Rule]:
    """The rules with each threshold halfway to the next value seen, so that neither side is favoured."""
    used = sorted({(m, c) for rule in rules for m, _, c in rule})
    if not used:
        return rules
    above = stats.agg(*[F.min(F.when(F.col(m) > c, F.col(m))).alias(str(k)) for k, (m, c) in enumerate(used)]).first()
    middle = {key: (key[1] + above[k]) / 2 for k, key in enumerate(used)}
    return [[(m, up, middle[m, c]) for m, up, c in rule] for rule in rules]


def cover(grow: list, aside: list) -> list[list[tuple[int, bool, int]]]:
    """Sequential covering over counted cells (bins, poor, count); conditions are (measure, above, cut)."""
    rules = []
    while len(rules) < RULES:
        rule: list = []
        inside = grow
        while len(rule) < CONDITIONS and any(not poor for _, poor, _ in inside):
            best = _best_condition(inside)
            if not best:
                break
            rule.append(best)
            inside = [c for c in inside if _holds(best, c[0])]
        # Prune from the end while that doesn't make the rule worse on the texts set aside.
        options = [rule[:k] for k in range(1, len(rule) + 1)]
        options = [(_value(o, aside), -len(o), o) for o in options]
        options = [o for o in options if o[0] is not None]
        if not options:
            break
        rules.append(max(options)[2])
        grow, aside = ([c for c in cells if not _covers(rules[-1], c[0])] for cells in (grow, aside))
    return rules


def _holds(condition, bins) -> bool:
    measure, above, cut = condition
    return (bins[measure] > cut) == above


def _covers(rule, bins) -> bool:
    return all(_holds(c, bins) for c in rule)


def _value(rule, cells) -> int | None:
    """Poor texts less good ones that the rule covers, or nothing if it isn't right often enough."""
    poor = sum(n for bins, bad, n in cells if bad and _covers(rule, bins))
    good = sum(n for bins, bad, n in cells if not bad and _covers(rule, bins))
    return poor - good if poor >= COVER and poor >= PRECISION * (poor + good) else None


def _best_condition(cells):
    """The condition with the highest information gain for the poor texts it keeps."""
    total = [sum(n for _, poor, n in cells if poor == k) for k in (0, 1)]
    if not total[1]:
        return None
    before = math.log(total[1] / sum(total))
    best, gain = None, 1e-9
    for measure in range(len(cells[0][0])):
        bins: dict[int, list[int]] = {}
        for own, poor, n in cells:
            bins.setdefault(own[measure], [0, 0])[poor] += n
        below = [0, 0]
        for cut in range(max(bins)):
            below = [a + b for a, b in zip(below, bins.get(cut, (0, 0)))]
            for above in (True, False):
                good, poor = (t - b if above else b for t, b in zip(total, below))
                if poor and poor * (math.log(poor / (poor + good)) - before) > gain:
                    best, gain = (measure, above, cut), poor * (math.log(poor / (poor + good)) - before)
    return best


def rule_expression(rules: list[Rule]) -> Column:
    """Number of the first rule that holds, from 1; null if none does."""
    out = F.lit(None).cast("int")
    for place, rule in reversed(list(enumerate(rules, 1))):
        held = F.lit(True)
        for measure, above, cut in rule:
            held &= (_measure(measure) > cut) if above else (_measure(measure) <= cut)
        out = F.when(held, F.lit(place)).otherwise(out)
    return out


def base_failed() -> Column:
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))


def judge_quality(docs: DataFrame, rules: list[Rule], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, the text's counts, ``base_failed``, ``rule`` and ``kept``.

    A text fails at once with fewer than 50 words, or when over half of its
    words lie in repeated three-word windows. ``rule`` is the number of the
    first learned rule that rejects it. A null or empty text has counts of 0
    and fails. Other columns are ignored; repeated rows each give a row.
    """
    counted = text_statistics(docs, text_col, [F.col(f"`{id_col}`").alias(id_col)])
    rule = F.when(~base_failed(), rule_expression(rules))
    judged = counted.withColumn("base_failed", base_failed()).withColumn("rule", rule)
    return judged.select(
        id_col, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & F.col("rule").isNull()).alias("kept"), "rule",
    )
