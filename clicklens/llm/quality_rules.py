"""Judge texts by rules whose outcomes are stored once and combined later.

`rule_ledger` measures every text and evaluates every rule a single time. It
stores the measurements and one bit per failed rule. Policies are versioned
sets of rules applied to the bits, so a new policy, or a study of what each
rule removes, never reads the texts again.
"""

from __future__ import annotations

from collections import Counter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import LongType, StructField, StructType

SEPARATORS = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

#: Each rule says when a text fails; its position is its bit, so only append.
RULES: dict[str, str] = {
    "few_words": "n_words < 50",
    "repeated_words": "100 * n_repeat_words > 50 * n_words",
    "many_symbols": "10 * n_symbols > n_words",
    "short_words": "word_chars < 3 * n_words",
    "long_words": "word_chars > 12 * n_words",
    "duplicate_lines": "n_dup_lines >= 3 and 30 * n_dup_lines > n_words",
}

#: Versions of the policy; a text is kept if it fails none of the named rules.
POLICIES: dict[str, tuple[str, ...]] = {
    "base": ("few_words", "repeated_words"),
    "v1": ("few_words", "repeated_words", "many_symbols", "short_words", "long_words", "duplicate_lines"),
}


def text_measures(text: str | None) -> tuple[int, int, int, int, int]:
    """Words, code points in words, symbols, repeated lines and repeated words of a text.

    Words are runs without ASCII white space. A repeated line holds a word and
    equals an earlier line. A repeated word lies in a run of three words that
    occurs twice or more, the first time included.
    """
    if not text:
        return 0, 0, 0, 0, 0
    words = text.encode("utf-8", "surrogatepass").split()
    lines = [line for line in text.split("\n") if line.strip(SEPARATORS)]
    triples = list(zip(words, words[1:], words[2:]))
    repeated = 0
    if len(set(triples)) < len(triples):
        seen, covered = Counter(triples), 0
        for i, triple in enumerate(triples):
            if seen[triple] > 1:
                repeated += i + 3 - max(i, covered)
                covered = i + 3
    return (len(words), len(text) - sum(map(text.count, SEPARATORS)), sum(map(text.count, SYMBOLS)),
            len(lines) - len(set(lines)), repeated)


_MEASURES_TYPE = StructType([StructField(measure, LongType()) for measure in MEASURES])


@F.arrow_udf(_MEASURES_TYPE)
def _measured(texts: pa.Array) -> pa.Array:
    found = [text_measures(text.as_py()) for text in texts]
    columns = zip(*found) if found else [()] * len(MEASURES)
    return pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], list(MEASURES))


def _failed_rules() -> Column:
    """One bit for each rule that the measurements in scope fail."""
    bits = [F.when(F.expr(fails), F.lit(1 << i)).otherwise(F.lit(0)) for i, fails in enumerate(RULES.values())]
    return sum(bits[1:], bits[0]).cast("bigint")


def policy_mask(policy: str) -> int:
    """The bits of the rules that `policy` names."""
    return sum(1 << list(RULES).index(rule) for rule in POLICIES[policy])


def rule_ledger(docs: DataFrame) -> DataFrame:
    """One row per row of `docs` (doc_id, text): the measurements and `failed_rules`.

    Bit i of `failed_rules` is set if the text fails the i-th rule of RULES. A
    null text has no words. Other columns are ignored; doc_id may be null or
    repeated.
    """
    measured = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), _measured("text").alias("measured"))
    return measured.select("doc_id", "measured.*").withColumn("failed_rules", _failed_rules())


def passes(policy: str) -> Column:
    """Whether a ledger row fails no rule of `policy`."""
    return F.col("failed_rules").bitwiseAND(F.lit(policy_mask(policy))) == 0


def rule_ablation(ledger: DataFrame, policy: str) -> DataFrame:
    """What each rule of a policy does: rule, n_failed, and n_only (texts no other rule removes).

    Texts are first counted by their pattern of failed rules, of which there
    are few, so every rule's figures come from one small table.
    """
    mask = policy_mask(policy)
    patterns = (ledger.groupBy(F.col("failed_rules").bitwiseAND(F.lit(mask)).alias("pattern"))
                .agg(F.count("*").alias("texts")))
    rules = F.explode(F.array(*(F.struct(F.lit(rule).alias("rule"), F.lit(1 << i).cast("bigint").alias("bit"))
                                for i, rule in enumerate(RULES) if rule in POLICIES[policy]))).alias("r")
    return (patterns.select("*", rules).groupBy(F.col("r.rule").alias("rule"))
            .agg(F.sum(F.when(F.col("pattern").bitwiseAND(F.col("r.bit")) > 0, F.col("texts"))
                       .otherwise(0)).alias("n_failed"),
                 F.sum(F.when(F.col("pattern") == F.col("r.bit"), F.col("texts")).otherwise(0)).alias("n_only")))


def judged_texts(docs: DataFrame, policy: str = "v1") -> DataFrame:
    """The ledger with `base_failed` and `kept`, the verdict of `policy` on texts the base policy passes."""
    return (rule_ledger(docs).withColumn("base_failed", ~passes("base"))
            .withColumn("kept", passes("base") & passes(policy)))


def texts_that_pass(docs: DataFrame, policy: str = "v1") -> DataFrame:
    """The rows of `docs` that `policy` keeps, with their columns unchanged.

    The texts are judged where they are read, so nothing is shuffled.
    """
    judged = docs.select(F.struct("*").alias("doc"), _measured("text").alias("measured"))
    return (judged.select("doc", "measured.*").withColumn("failed_rules", _failed_rules())
            .where(passes(policy)).select("doc.*"))
