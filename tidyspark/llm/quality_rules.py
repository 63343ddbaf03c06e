"""Quality rules as weak supervision: rules vote, and their agreement decides.

Each rule reads one simple figure of a text and votes "good", "bad" or
abstains. No labels are needed: expectation-maximisation over the votes of all
documents estimates how often each rule votes bad on good and on bad text, and
these rates give each document's posterior probability of being good. Only the
counts of distinct vote patterns (at most 3 ** number of rules) take part in
the iterations, so they cost the same at any corpus size.

Only DataFrame functions are used.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidyspark.llm.stored import stored
from tidyspark.llm.text import WHITE_SPACE

#: Texts with fewer words, or with a larger percentage of repeated words, fail outright.
LEAST_WORDS, MOST_REPEATED_PERCENT = 20, 30
WINDOW = 8
#: The largest share of good texts on which a rule is taken to vote bad.
MOST_FALSE_ALARMS = 0.01
#: The least share of bad texts on which it is taken to vote bad.
LEAST_ALARMS = 0.1


@dataclass(frozen=True)
class Rule:
    """Votes bad from ``bad`` on and good up to ``good``; abstains between them."""

    name: str
    figure: Column
    good: float
    bad: float

    def vote(self) -> Column:
        return F.when(self.figure >= self.bad, -1).when(self.figure <= self.good, 1).otherwise(0).cast("int")


def rules() -> list[Rule]:
    words, chars = F.greatest("n_words", F.lit(1)), F.greatest("word_chars", F.lit(1))
    return [
        Rule("symbols", F.col("n_symbols") / words, 0.02, 0.1),
        Rule("repeated words", F.col("n_repeat_words") / words, 0.05, 0.2),
        Rule("repeated lines", F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1)), 0.1, 0.3),
        Rule("capitals", F.col("n_capitals") / chars, 0.1, 0.3),
        Rule("exclamations", F.col("n_exclamations") / words, 0.05, 0.2),
        Rule("other than letters", F.col("n_others") / chars, 0.08, 0.14),
        Rule("word length", F.abs(chars / words - 6), 4, 9),
    ]


def count_of(text: Column, characters: str) -> Column:
    """How many characters of a regular-expression class the text has."""
    return F.length(F.regexp_replace(text, f"[^{characters}]+", ""))


def text_figures(docs: DataFrame) -> DataFrame:
    """``docs`` with the figures that the rules read. A null text has no words and no lines."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    ends = " \t\n\x0b\f\r"
    out = docs.withColumns(
        {
            "_words": F.filter(F.split(text, f"{WHITE_SPACE}+"), lambda w: w != ""),
            "_lines": F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(ends)) != ""),
            "n_symbols": count_of(text, "#*$%&|<>").cast("long"),
            "n_capitals": count_of(text, r"\p{Lu}").cast("long"),
            "n_exclamations": count_of(text, "!?").cast("long"),
            "n_others": F.length(F.regexp_replace(text, rf"[\p{{L}}\p{{M}}\x20\x09-\x0D]+", "")).cast("long"),
        }
    )
    out = out.withColumns(
        {
            "n_words": F.size("_words").cast("long"),
            "word_chars": F.length(F.array_join("_words", "")).cast("long"),
            "n_lines": F.size("_lines").cast("long"),
            "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
            "_hashes": F.transform("_words", lambda w: F.xxhash64(w)),
        }
    ).drop("_words", "_lines")
    window = lambda i: F.xxhash64(*(F.get("_hashes", i + k) for k in range(WINDOW)))
    out = out.withColumn(
        "_windows",
        F.when(F.col("n_words") >= WINDOW, F.transform(F.sequence(F.lit(0), F.size("_hashes") - WINDOW), window)),
    ).drop("_hashes")
    # Sorted with their places, equal windows are neighbours; most texts have none and skip this.
    out = out.withColumn(
        "_sorted",
        F.when(
            F.size(F.array_distinct("_windows")) < F.size("_windows"),
            F.sort_array(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("at")))),
        ),
    ).drop("_windows")
    same = lambda x, i: F.coalesce(F.get("_sorted", i)["h"] == x["h"], F.lit(False))
    out = out.withColumn(
        "_places",
        F.sort_array(
            F.transform(F.filter("_sorted", lambda x, i: same(x, i + 1) | (i > 0) & same(x, F.greatest(i - 1, F.lit(0)))), lambda x: x["at"])
        ),
    ).drop("_sorted")
    covered = F.transform("_places", lambda at, i: F.least(F.lit(WINDOW), F.coalesce(F.get("_places", i + 1) - at, F.lit(WINDOW))))
    return out.withColumn(
        "n_repeat_words", F.coalesce(F.aggregate(covered, F.lit(0), lambda a, b: a + b), F.lit(0)).cast("long")
    ).drop("_places")


def base_failed() -> Column:
    return (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))


def posterior(votes: list[str], prior: float, bad_if_good: list[float], bad_if_bad: list[float]) -> Column:
    """Probability that a text is good, from its votes and the rules' rates of bad votes. Abstentions say nothing."""
    import math

    odds = F.lit(math.log(prior / (1 - prior)))
    for vote, g, b in zip(votes, bad_if_good, bad_if_bad):
        odds += F.when(F.col(vote) == -1, math.log(g / b)).when(F.col(vote) == 1, math.log((1 - g) / (1 - b))).otherwise(0.0)
    return 1 / (1 + F.exp(-odds))


def estimate(patterns: DataFrame, votes: list[str], rounds: int = 12) -> Column:
    """Fit prior and rates to the counted vote patterns; returns the posterior for a row with these votes.

    Bad text mostly trips one rule of many, while a rule rarely votes bad on
    good text: the two rates are held to ``MOST_FALSE_ALARMS`` and ``LEAST_ALARMS``. Otherwise one
    kind of bad text could be taken for a kind of good text. Rates are smoothed
    by a few made-up votes, so rare or one-sided rules stay finite. An empty
    table keeps the starting values.
    """
    prior, good, bad = 0.85, [0.005] * len(votes), [0.3] * len(votes)
    for _ in range(rounds):
        p = patterns.withColumn("p", posterior(votes, prior, good, bad))
        weight = {"g": F.col("p") * F.col("n"), "b": (1 - F.col("p")) * F.col("n")}
        sums = [F.sum(w).alias(k) for k, w in weight.items()]
        for i, vote in enumerate(votes):
            for k, w in weight.items():
                sums += [F.sum(F.when(F.col(vote) == -1, w)).alias(f"{k}{i}_bad"), F.sum(F.when(F.col(vote) != 0, w)).alias(f"{k}{i}_all")]
        s = {k: v or 0.0 for k, v in p.agg(*sums).first().asDict().items()}
        prior = (s["g"] + 8.5) / (s["g"] + s["b"] + 10)
        good = [min((s[f"g{i}_bad"] + 0.05) / (s[f"g{i}_all"] + 10), MOST_FALSE_ALARMS) for i in range(len(votes))]
        bad = [max((s[f"b{i}_bad"] + 2) / (s[f"b{i}_all"] + 10), LEAST_ALARMS) for i in range(len(votes))]
    return posterior(votes, prior, good, bad)


def judge_quality(docs: DataFrame, keep_from: float = 0.5) -> DataFrame:
    """All columns of ``docs`` except text, with figures, base_failed, p_good and kept.

    One row per row of ``docs``. A null or empty text has no words and fails.
    Columns of ``docs`` named like a figure are replaced.
    """
    return _judged(docs, keep_from, ("text",))


def keep_good(docs: DataFrame, keep_from: float = 0.5) -> DataFrame:
    """The rows of ``docs`` that pass the rules, with their columns unchanged."""
    whole = docs.select(F.struct(*(f"`{c}`" for c in docs.columns)).alias("_row"), F.col("text"))
    return _judged(whole, keep_from, ("text",)).where("kept").select("_row.*")


def _judged(docs: DataFrame, keep_from: float, without: tuple[str, ...]) -> DataFrame:
    voters = rules()
    votes = [f"vote_{i}" for i in range(len(voters))]
    figures = text_figures(docs).drop(*without)
    voted = stored(figures.withColumns({v: r.vote() for v, r in zip(votes, voters)}), "quality-votes")
    patterns = stored(voted.groupBy(*votes).agg(F.count("*").alias("n")).coalesce(1), "quality-patterns")
    failed = base_failed()
    good = estimate(patterns, votes)
    return voted.select(
        *(F.col(f"`{c}`") for c in voted.columns if c not in votes),
        failed.alias("base_failed"), good.alias("p_good"), (~failed & (good >= keep_from)).alias("kept"),
    )
